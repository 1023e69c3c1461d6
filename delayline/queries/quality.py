"""Data quality checks for feeds, topics, the timetable and the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from delayline.functions.times import HOUR
from delayline.jobs.timetable import export_timetable, load_timetable
from delayline.plans import feed_health, feeds, freshness, quality, rollups, upkeep
from delayline.queries import defaults
from delayline.queries.places import open_archive, read_archived_windows
from delayline.sources.payloads import decode_events
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import read_table, read_tables


def stage_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = defaults.HEALTH_CHECK_AT,
    look_back_seconds: int = HOUR,
) -> DataFrame:
    """Measure how far each feed, both topics and the warehouse lag behind ``now``.

    The first unhealthy stage shows where the pipeline has stalled. Each feed also gets its own
    row, so a healthy feed cannot mask a stalled one.
    """
    tables = ("feed_polls", "event_messages", "delay_messages", "route_delay_history")
    return freshness.stage_lags(
        *read_tables(spark, data_dir, *tables), now, look_back_seconds
    )


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed, empty and frozen poll counts and data age per feed and day.

    A frozen feed keeps responding with the same data, which makes stale delays look current.
    """
    return feed_health.daily_health(read_table(spark, data_dir, "feed_polls"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages, with their start and recovery times.

    Missing delay data during an outage says nothing about the transit service. Ongoing outages
    have a null ``recovered_epoch``.
    """
    return feed_health.find_outages(read_table(spark, data_dir, "feed_polls"))


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid raw messages per day, by failure reason.

    The stream silently skips invalid messages, so use this to detect a broken producer. Each
    invalid message is counted under the first check it fails.
    """
    messages = open_archive(data_dir, "event_messages").read(spark)
    return quality.daily_message_quality(decode_events(messages))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events dropped by the stream's watermark and by longer watermark delays.

    Events are replayed in arrival order with watermarks of 30 seconds, 2 minutes and 10 minutes.
    """
    return quality.count_watermark_drops(read_table(spark, data_dir, "trip_updates"))


def republished_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate route-minute windows, which are overweighted in the nightly mean.

    ``is_conflict`` flags windows whose messages report different means.
    """
    return quality.find_duplicate_windows(read_archived_windows(spark, data_dir))


def zero_delay_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each route's mean from treating zero delays as missing.

    Use it to decide whether a feed should be ingested with ``keep_zero_delay``.
    """
    return feeds.zero_delay_effect(read_table(spark, data_dir, "feed_polls"))


def weighted_daily_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean of per-minute means with the event-weighted mean per route and day.

    The warehouse stores the former. The two diverge when a route's delays differ between
    high-volume and low-volume minutes.
    """
    return rollups.compare_daily_weighting(read_table(spark, data_dir, "trip_updates"))


def unknown_realtime_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find realtime route, trip and stop ids that are missing from the timetable.

    Unmatched ids indicate an outdated timetable or a faulty feed. If an id differs only in case or
    surrounding spaces, the matching timetable id is suggested.
    """
    reference_tables = {
        entity: read_table(spark, data_dir, f"{entity}s")
        for entity in ("route", "trip", "stop")
    }
    return quality.find_unknown_ids(
        read_table(spark, data_dir, "trip_updates"), reference_tables
    )


def timetable_load_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timetable from CSV and return every line that fails validation.

    Missing or duplicate keys, broken foreign keys, out-of-range coordinates and invalid times
    would otherwise cause silent errors in joins.
    """
    timetable_dir = scratch_path(spark, "timetable")
    export_timetable(spark, data_dir, timetable_dir)
    return load_timetable(
        spark, timetable_dir, scratch_path(spark, "release"), multi_line=True
    )


def warehouse_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each route's daily history.

    Use the result to plan a backfill. ``empty_days`` counts the dates on which the table has no
    rows for any route.
    """
    return upkeep.find_route_date_gaps(
        read_table(spark, data_dir, "route_delay_history")
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse with the per-minute delay topic to find dates that need a rerun.

    Each date's routes are counted as matching, stale, missing or extra.
    """
    expected = rollups.daily_delays(read_archived_windows(spark, data_dir))
    return upkeep.reconcile(
        read_table(spark, data_dir, "route_delay_history"), expected
    )
