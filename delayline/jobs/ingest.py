"""Ingestion jobs that publish polled feeds as one JSON event per stop prediction or vehicle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.times import utc_date
from delayline.plans import feeds
from delayline.plans.call_delays import measure_delays
from delayline.sources.feed_wire import limit_arrow_batch_size, with_entities
from delayline.sources.partitioned import PartitionedTable
from delayline.sources.payloads import TRIP_UPDATE, encode_events
from delayline.sources.scratch import materialize
from delayline.sources.timetable_files import read_timetable_file
from delayline.sources.topics import Topic


def ingest_polls(
    feed_polls: DataFrame,
    feed_type: feeds.FeedType,
    destination: Topic,
    keep_zero_delay: bool = False,
) -> DataFrame:
    """Publish the events of one feed type from decoded polls, and return them."""
    if feed_type == "trip_updates":
        events = feeds.extract_trip_update_events(feed_polls, keep_zero_delay)
    elif feed_type == "vehicle_positions":
        events = feeds.extract_vehicle_position_events(feed_polls)
    else:
        raise ValueError(f"Unknown feed type: {feed_type!r}")
    destination.publish(encode_events(events))
    return events


def ingest_blobs(
    feed_blobs: DataFrame,
    destination: Topic,
    quarantine: str,
    keep_zero_delay: bool = False,
) -> DataFrame:
    """Decode binary feed messages of either type, then publish and return their events.

    A body that is even partly malformed, such as an error page or a truncated download, yields no
    events and is appended to the ``quarantine`` table. Failed or empty fetches are not quarantined.
    """
    malformed_body = F.when(F.col("entity").isNull(), F.col("body"))
    fetches = with_entities(feed_blobs).withColumn("body", malformed_body)
    with limit_arrow_batch_size(feed_blobs.sparkSession):
        decoded = materialize(fetches, "feeds")
    malformed = (
        decoded.filter(F.col("body").isNotNull())
        .drop("entity")
        .withColumn("poll_date", utc_date(F.col("poll_epoch")))
    )
    PartitionedTable(quarantine, malformed.schema, ("poll_date",)).append(malformed)
    events = feeds.extract_all_events(decoded, keep_zero_delay, poll_key="blob_id")
    destination.publish(encode_events(events))
    return events


def publish_position_delays(
    vehicle_positions: DataFrame,
    timetable: str,
    destination: Topic,
    multi_line: bool = False,
) -> DataFrame:
    """Derive stop delays from positions, publish them as trip-update events and return the delays.

    This lets agencies with position-only feeds use the minute-delay stream and downstream jobs.
    """
    stop_times, stops, trips = (
        read_timetable_file(
            vehicle_positions.sparkSession, timetable, table, multi_line
        )
        for table in ("stop_times", "stops", "trips")
    )
    delays = materialize(
        measure_delays(vehicle_positions, stop_times, stops, trips), "delays"
    )
    event_columns = {
        "event_type": F.lit(TRIP_UPDATE),
        "poll_epoch": F.col("observed_epoch"),
    }
    destination.publish(encode_events(delays.withColumns(event_columns)))
    return delays
