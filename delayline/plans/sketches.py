"""Approximate statistics from mergeable sketches whose size is bounded regardless of event volume."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.delays import ON_TIME_SECONDS
from delayline.functions.times import utc_date
from delayline.plans.distributions import PERCENTILES
from delayline.plans.events import filter_route_delays

# 2**14 HyperLogLog registers give a standard error below 1 percent in about 16 KB.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch tracking m items over n rows has a count error below this factor * n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def hourly_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate delay percentiles per route and UTC hour of day, within ``rank_error`` in rank."""
    estimates = F.percentile_approx(
        "delay_seconds",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        filter_route_delays(events)
        .groupBy("route_id", "hour_of_day")
        .agg(F.count("*").alias("event_count"), estimates.alias("estimates"))
        .withColumns(
            {f"p{p}_delay": F.col("estimates")[i] for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Return the event count and HyperLogLog sketches of trip and stop ids for each UTC date."""

    def build_sketch(column: str) -> Column:
        # Hash the ids first: the sketch skips empty strings, which are valid ids here.
        return F.hll_sketch_agg(
            F.when(all_not_null(column), F.xxhash64(column)), _HLL_LG_CONFIG_K
        )

    return events.groupBy(utc_date(F.col("poll_epoch")).alias("event_date")).agg(
        F.count("*").alias("event_count"),
        build_sketch("trip_id").alias("trips"),
        build_sketch("stop_id").alias("stops"),
    )


def weekly_activity(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and stops for each input date and its trailing seven-day window."""
    is_same_day = F.col("days_back") == 0
    sketch_columns = ("trips", "stops")
    return (
        sketches.withColumn("days_back", F.explode(F.lit(list(range(7)))))
        .groupBy(F.date_add("event_date", "days_back").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("event_count"))).alias("event_count"),
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(c))).alias(f"{c}_day")
                for c in sketch_columns
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"{c}_week")
                for c in sketch_columns
            ),
        )
        .filter(all_not_null("event_count"))
    )


def frequent_late_routes(
    events: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the routes that account for at least ``min_share`` of a day's delayed events.

    There are no false negatives, and routes that fall ``error`` short of ``min_share`` are excluded.
    Estimated counts are accurate to within ``error / 2``, as a fraction of the day's total.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    top_k = math.ceil(1 / (min_share - error))
    top_routes = F.call_function(
        "approx_top_k", F.col("route_id"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        filter_route_delays(events)
        .filter(F.col("delay_seconds") > ON_TIME_SECONDS)
        .groupBy("event_date")
        .agg(top_routes.alias("leaders"), F.count("*").alias("day_total"))
        .select(
            "event_date",
            F.inline("leaders").alias("route_id", "late_estimate"),
            "day_total",
        )
        .filter(F.col("late_estimate") >= (min_share - error / 2) * F.col("day_total"))
    )
