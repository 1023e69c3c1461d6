"""Event filters and event-time columns for delay statistics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.times import DAY, midnight_epoch, utc_date, utc_hour


def has_route_delay() -> Column:
    """Return whether an event has a route and a delay. Vehicle positions never have a delay."""
    return all_not_null("route_id", "delay_seconds")


def filter_route_delays(events: DataFrame) -> DataFrame:
    """Filter to events with a route and a delay, adding UTC ``event_date`` and ``hour_of_day``."""
    epoch = F.col("poll_epoch")
    return events.filter(has_route_delay()).withColumns(
        {"event_date": utc_date(epoch), "hour_of_day": utc_hour(epoch)}
    )


def filter_by_poll_time(
    events: DataFrame, day: date | None, start: int = 0, days: int = 1
) -> DataFrame:
    """Filter to a window of ``days`` days beginning ``start`` seconds after midnight on ``day``.

    All events are returned if ``day`` is None. The filter is a plain range on ``poll_epoch``, so
    predicate pushdown lets the scan skip the rest of an archive.
    """
    if day is None:
        return events
    start_epoch = midnight_epoch(F.lit(day)) + start
    return events.filter(
        F.col("poll_epoch").between(start_epoch, start_epoch + days * DAY - 1)
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the poll timestamp as ``event_time``, for windows and watermarks."""
    return events.withColumn("event_time", F.timestamp_seconds("poll_epoch"))


def mean_stop_delays(events: DataFrame) -> DataFrame:
    """Compute the mean reported delay for each stop."""
    return (
        events.filter(all_not_null("stop_id", "delay_seconds"))
        .groupBy("stop_id")
        .agg(F.avg("delay_seconds").alias("avg_delay_seconds"))
    )
