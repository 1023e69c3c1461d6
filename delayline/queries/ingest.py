"""Queries that ingest feeds and publish events."""

from pyspark.sql import DataFrame, SparkSession

from delayline.jobs.end_to_end import feeds_to_warehouse
from delayline.jobs.ingest import ingest_blobs, ingest_polls
from delayline.jobs.rollups import replay_minutes
from delayline.queries.places import scratch_topic, scratch_warehouse
from delayline.sources.scratch import scratch_database, scratch_path
from delayline.sources.tables import read_table, read_tables


def ingest_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one event for each stop prediction in a polled trip-update feed.

    Events are flat JSON, so consumers don't need to parse the nested feed format. A stop uses its
    arrival delay, falling back to its departure delay, and 0 is treated as unknown.
    """
    polls = read_table(spark, data_dir, "feed_polls")
    return ingest_polls(polls, "trip_updates", scratch_topic(spark))


def ingest_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one event for each vehicle in a polled position feed.

    Coordinates pass through unvalidated so that the topic preserves the raw data; the track jobs
    validate them downstream.
    """
    polls = read_table(spark, data_dir, "feed_polls")
    return ingest_polls(polls, "vehicle_positions", scratch_topic(spark))


def ingest_binary_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary feed messages and publish their events, quarantining malformed messages.

    An error page or truncated download affects only its own poll, and is kept in a quarantine table
    for inspection.
    """
    blobs = read_table(spark, data_dir, "feed_blobs")
    return ingest_blobs(blobs, scratch_topic(spark), scratch_path(spark, "quarantine"))


def minute_delays_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish each route's per-minute delays from the archive, including late-arriving events.

    This backfills the minute topic after a streaming outage, in the format that the nightly job
    reads.
    """
    return replay_minutes(
        read_table(spark, data_dir, "trip_updates"), scratch_topic(spark)
    )


def feed_to_daily_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from polled feeds to the registered daily table.

    Use it to rebuild a warehouse from captured feeds, or as an integration test of the stages.
    """
    polls, routes = read_tables(spark, data_dir, "feed_polls", "routes")
    return feeds_to_warehouse(
        polls, routes, scratch_warehouse(spark), scratch_database()
    )
