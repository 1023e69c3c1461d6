"""Route delay rollups by minute, hour and day.

Hourly and daily delays are unweighted averages of the minute means, so each minute counts equally
regardless of event volume. ``compare_daily_weighting`` compares this with the event-weighted mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline import schemas
from delayline.functions.times import MINUTE, local_date, period_index, utc_hour
from delayline.plans.events import has_route_delay, filter_route_delays, with_event_time
from delayline.plans.timetable import first_record_per_key


def aggregate_route_windows(
    events: DataFrame, window: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute the mean delay, event count and ``extra_aggs`` per time window and route.

    Supports batch and streaming input. The ``window`` column is kept for chained window aggregations.
    """
    return (
        events.groupBy(window, "route_id")
        .agg(
            F.avg("delay_seconds").alias("avg_delay_seconds"),
            F.count("*").alias("event_count"),
            *extra_aggs,
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
    )


def minute_delays(events: DataFrame) -> DataFrame:
    """Compute the mean delay per route and minute. Expects events with a route and a delay."""
    return aggregate_route_windows(events, F.window("event_time", "1 minute"))


def batch_minute_delays(events: DataFrame) -> DataFrame:
    """Compute minute delays for a complete batch, which has no late data or open windows."""
    return minute_delays(with_event_time(events).filter(has_route_delay())).drop(
        "window"
    )


def _mean_of_windows(windows: DataFrame, *keys: Column | str) -> DataFrame:
    return windows.groupBy(*keys, "route_id").agg(
        F.avg("avg_delay_seconds").alias("avg_delay_seconds"),
        F.count("avg_delay_seconds").alias("window_count"),
    )


def daily_delays(windows: DataFrame) -> DataFrame:
    """Average the minute means per route and UTC date."""
    return _mean_of_windows(windows, "event_date")


def hourly_delays(windows: DataFrame) -> DataFrame:
    """Average the minute means per route, UTC date and hour."""
    hour = utc_hour(F.unix_seconds("window_start")).alias("hour_of_day")
    return _mean_of_windows(windows, "event_date", hour)


def local_daily_delays(windows: DataFrame, time_zone: str) -> DataFrame:
    """Average the minute means per route and calendar date in the given IANA time zone."""
    return _mean_of_windows(
        windows, local_date(F.col("window_start"), time_zone).alias("local_date")
    )


def with_all_route_names(route_days: DataFrame, routes: DataFrame) -> DataFrame:
    """Add route names, producing one row for each distinct pair of names a route has.

    Names are joined after aggregation, when a route has one row per day regardless of event volume.
    """
    names = routes.select("route_id", *schemas.ROUTE_NAMES.names).distinct()
    return route_days.join(names, "route_id", "left")


def with_first_route_names(route_days: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the names from each route's first record."""
    names = first_record_per_key(routes, "route_id", *schemas.ROUTE_NAMES.names)
    return route_days.join(names, "route_id", "left")


def compare_daily_weighting(events: DataFrame) -> DataFrame:
    """Return the event-weighted mean delay and the mean of minute means for each route-day."""
    return (
        filter_route_delays(events)
        .groupBy("event_date", "route_id", period_index(F.col("poll_epoch"), MINUTE))
        .agg(F.count("*").alias("events"), F.sum("delay_seconds").alias("delay_sum"))
        .groupBy("event_date", "route_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("window_count"),
            (F.sum("delay_sum") / F.sum("events")).alias("event_mean"),
            F.avg(F.col("delay_sum") / F.col("events")).alias("window_mean"),
        )
    )
