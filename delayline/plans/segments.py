"""Delay gains and running times on the segments between consecutive stops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.operators.joins import lookup_join
from delayline.operators.quantiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from delayline.plans.timetable import valid_calls, with_next_call
from delayline.plans.visits import VISIT_KEY
from delayline.sources.scratch import materialize

_SEGMENT_KEY = ["from_stop_id", "to_stop_id"]
# Running times are whole seconds, so this also caps the distinct values ranked by one task.
_SECONDS_BLOCK_WIDTH = 2**16


def segment_traversals(
    visits: DataFrame, stop_times: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per run and segment, with visit ``columns`` in ``start`` and ``end`` structs.

    Stops that a trip serves more than once are excluded, since a visit could match any of the calls.
    """
    trip_stop_key = ["trip_id", "stop_id"]
    repeated_stops = (
        valid_calls(stop_times)
        .groupBy(*trip_stop_key)
        .count()
        .filter(F.col("count") > 1)
    )
    # Both ends of a segment use the visits, so materialize them to read the events only once.
    materialized_visits = materialize(
        visits.select(*VISIT_KEY, F.struct(*columns).alias("start")), "visits"
    )
    start_visits = materialized_visits.join(repeated_stops, trip_stop_key, "left_anti")
    end_visits = start_visits.withColumnsRenamed(
        {"stop_id": "to_stop_id", "start": "end"}
    )
    segments = with_next_call(valid_calls(stop_times), "stop_id").select(
        *trip_stop_key, F.col("next.stop_id").alias("to_stop_id")
    )
    return (
        lookup_join(segments, start_visits, trip_stop_key, "inner")
        .join(end_visits, ["trip_id", "to_stop_id", "service_date"])
        .withColumnRenamed("stop_id", "from_stop_id")
    )


def _segment_delta(field: str) -> Column:
    return F.col("end")[field].cast("long") - F.col("start")[field]


def delay_gains(visits: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute the mean and maximum delay that vehicles gain on each segment."""
    return (
        segment_traversals(visits, stop_times, "delay_seconds")
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.count("*").alias("passage_count"),
            F.avg(_segment_delta("delay_seconds")).alias("avg_gain_seconds"),
            F.max(_segment_delta("delay_seconds")).alias("max_gain_seconds"),
        )
    )


def running_times(
    timed_visits: DataFrame, stop_times: DataFrame, percentile: int = 85
) -> DataFrame:
    """Compare scheduled and observed arrival-to-arrival running times for each segment.

    ``typical_seconds`` is the observed median and ``reliable_seconds`` is the given ``percentile``.
    ``shortfall_seconds`` is the latter minus the mean scheduled time. Negative durations are data
    errors and are excluded.
    """
    traversals = materialize(
        segment_traversals(timed_visits, stop_times, "scheduled", "observed")
        .withColumns(
            {
                "planned": _segment_delta("scheduled"),
                "taken": _segment_delta("observed"),
            }
        )
        .filter((F.col("planned") >= 0) & (F.col("taken") >= 0))
        .select(*_SEGMENT_KEY, "planned", "taken"),
        "running-times",
    )
    scheduled_stats = traversals.groupBy(*_SEGMENT_KEY).agg(
        F.count("*").alias("passage_count"), F.avg("planned").alias("planned_seconds")
    )
    observed_stats = (
        build_ranked_histogram(traversals, _SEGMENT_KEY, "taken", _SECONDS_BLOCK_WIDTH)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            nearest_rank_percentile("taken", 50).alias("typical_seconds"),
            nearest_rank_percentile("taken", percentile).alias("reliable_seconds"),
        )
    )
    shortfall = F.col("reliable_seconds") - F.col("planned_seconds")
    return scheduled_stats.join(observed_stats, _SEGMENT_KEY).withColumn(
        "shortfall_seconds", shortfall
    )
