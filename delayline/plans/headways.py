"""Headways between consecutive vehicles on a route, bunching and excess passenger wait time."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.times import HOUR, MINUTE, period_index
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import Ordering, apply_by_group_size, previous, scan
from delayline.plans.timetable import first_record_per_key
from delayline.sources.scratch import materialize

_ROUTE_STOP_KEY = ["route_id", "direction_id", "stop_id"]
_STOP_DAY_KEY = [*_ROUTE_STOP_KEY, "service_date"]


def stop_passes(timed_visits: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the stop visits that have a scheduled time, joined with their trip's direction."""
    directions = first_record_per_key(trips, "trip_id", "direction_id")
    passes = lookup_join(
        timed_visits.filter(all_not_null("scheduled")), directions, ["trip_id"]
    )
    return materialize(
        passes.select(*_STOP_DAY_KEY, "trip_id", "scheduled", "observed"), "stop-passes"
    )


def _pass_order(time_col: str, *keys: str) -> Ordering:
    blocks = [period_index(F.col(time_col), HOUR), F.col(time_col)]
    return Ordering([*_STOP_DAY_KEY, *keys], [time_col, "trip_id"], blocks)


def compute_headways(
    passes: DataFrame, max_planned_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Compute each pass's observed ``headway`` and ``planned`` headway to the preceding vehicle.

    Planned gaps longer than ``max_planned_seconds`` are treated as service breaks and excluded.
    """
    lag_columns = {
        "ahead_scheduled": previous("scheduled"),
        "ahead_observed": previous("observed"),
    }
    return (
        apply_by_group_size(
            passes, _pass_order("observed"), partial(scan, **lag_columns)
        )
        .select(
            "service_date",
            *_ROUTE_STOP_KEY,
            (F.col("observed") - F.col("ahead_observed")).alias("headway"),
            F.abs(F.col("scheduled") - F.col("ahead_scheduled")).alias("planned"),
        )
        .filter(F.col("planned").between(1, max_planned_seconds))
    )


def bunching(headways: DataFrame, bunching_ratio: float = 0.25) -> DataFrame:
    """Compute mean headways and the number of bunched pairs per route, direction and stop."""
    return headways.groupBy(*_ROUTE_STOP_KEY).agg(
        F.count("*").alias("pair_count"),
        F.count_if(F.col("headway") < bunching_ratio * F.col("planned")).alias(
            "bunched_count"
        ),
        F.avg("headway").alias("avg_headway"),
        F.avg("planned").alias("avg_planned_headway"),
    )


def excess_wait(
    passes: DataFrame,
    max_planned_seconds: int = 30 * MINUTE,
    suspect_gap_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Compute mean planned, actual and excess passenger wait times per route and service date.

    Passengers are assumed to arrive at random. More arrive during a long headway and each waits
    longer, so headways are squared. Planned headways use scheduled order and actual headways use
    observed order, since passengers board the first vehicle to arrive. A planned gap over
    ``max_planned_seconds`` is a service break, and each service period between breaks is measured
    separately. All actual headways are included; those over ``suspect_gap_seconds`` may be caused
    by clock errors and are also counted separately.
    """

    def with_service_periods(df: DataFrame, ordering: Ordering) -> DataFrame:
        gap = F.col("scheduled") - F.col("due_before")
        planned = (
            scan(df, ordering, due_before=previous("scheduled"))
            .withColumn("planned", F.when(gap <= max_planned_seconds, gap))
            .withColumn("opens", F.when(F.col("planned").isNull(), F.col("scheduled")))
        )
        period_start = F.coalesce("opens", "opened")
        return scan(planned, ordering, opened=previous("opens")).withColumn(
            "spell", period_start
        )

    def mean_wait(headway_col: str) -> Column:
        return F.try_divide(F.sum(F.pow(headway_col, 2)), 2 * F.sum(headway_col))

    service_periods = apply_by_group_size(
        passes, _pass_order("scheduled"), with_service_periods
    )
    with_previous_pass = partial(scan, ahead=previous("observed"))
    return (
        apply_by_group_size(
            materialize(service_periods, "spells"),
            _pass_order("observed", "spell"),
            with_previous_pass,
        )
        .withColumn("headway", F.col("observed") - F.col("ahead"))
        .groupBy("service_date", "route_id")
        .agg(
            F.count("headway").alias("headway_count"),
            mean_wait("planned").alias("planned_wait_seconds"),
            mean_wait("headway").alias("actual_wait_seconds"),
            (mean_wait("headway") - mean_wait("planned")).alias("excess_wait_seconds"),
            F.count_if(F.col("headway") > suspect_gap_seconds).alias(
                "suspect_gap_count"
            ),
        )
        .filter(F.col("headway_count") > 0)
    )
