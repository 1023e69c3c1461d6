"""Delay distributions by value, stop and location, computed from event-level data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.geo import map_cell
from delayline.functions.times import utc_hour
from delayline.operators.groups import top_per_key
from delayline.operators.joins import lookup_join
from delayline.operators.quantiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from delayline.plans.events import has_route_delay, filter_route_delays
from delayline.plans.timetable import first_record_per_key, stop_locations

PERCENTILES = (50, 90, 99)

# Delays are whole seconds, so this also caps the number of distinct values ranked per task.
_DELAY_BLOCK_WIDTH = 2**16


def daily_percentiles(
    events: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the exact minimum, maximum and percentile delays per route and UTC date."""
    group_keys = ["event_date", "route_id"]
    return (
        build_ranked_histogram(
            filter_route_delays(events), group_keys, "delay_seconds", _DELAY_BLOCK_WIDTH
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("event_count"),
            F.min("delay_seconds").alias("min_delay"),
            *(
                nearest_rank_percentile("delay_seconds", p).alias(f"p{p}_delay")
                for p in percentiles
            ),
            F.max("delay_seconds").alias("max_delay"),
        )
    )


def most_delayed_stops(
    events: DataFrame, stops: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` stops of each route by mean delay, with their names."""
    stop_means = (
        events.filter(has_route_delay() & all_not_null("stop_id"))
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("*").alias("event_count"),
            F.avg("delay_seconds").alias("avg_delay_seconds"),
        )
    )
    order_by = [F.desc("avg_delay_seconds"), "stop_id"]
    top_stops = top_per_key(stop_means, ["route_id"], order_by, top_n, "stop_rank")
    return lookup_join(
        top_stops, first_record_per_key(stops, "stop_id", "stop_name"), ["stop_id"]
    ).select(
        "route_id",
        "stop_rank",
        "stop_id",
        "stop_name",
        "event_count",
        "avg_delay_seconds",
    )


def delay_heatmap(events: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute mean delay by map cell and UTC hour, pre-aggregating per stop before the join."""
    hourly_stop_totals = (
        events.filter(all_not_null("stop_id", "delay_seconds"))
        .groupBy("stop_id", utc_hour(F.col("poll_epoch")).alias("hour_of_day"))
        .agg(F.count("*").alias("events"), F.sum("delay_seconds").alias("delay_sum"))
    )
    return (
        hourly_stop_totals.join(stop_locations(stops), "stop_id")
        .groupBy(*map_cell(F.col("latitude"), F.col("longitude")), "hour_of_day")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("stop_count"),
            (F.sum("delay_sum") / F.sum("events")).alias("avg_delay_seconds"),
        )
    )


def stratified_sample(
    events: DataFrame, samples_per_route: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``samples_per_route`` messages from each route, with sampling weights.

    Messages are ranked by a hash of their id, so the sample is independent of row order and retries.
    """
    columns = [
        "msg_id",
        "route_id",
        "trip_id",
        "stop_id",
        "delay_seconds",
        "poll_epoch",
    ]
    messages = events.filter(has_route_delay()).select(*columns).distinct()
    totals = messages.groupBy("route_id").agg(F.count("*").alias("route_total"))
    hash_order = [F.xxhash64(F.lit(seed), "msg_id"), "msg_id"]
    weight = F.col("route_total") / F.least("route_total", F.lit(samples_per_route))
    return (
        top_per_key(messages, ["route_id"], hash_order, samples_per_route, "draw")
        .join(totals, "route_id")
        .select(*columns, "route_total", weight.alias("sample_weight"))
    )
