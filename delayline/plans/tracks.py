"""Vehicle position cleaning and movement metrics.

A GPS fix is the deduplicated position of a trip at a poll. Reported speeds are unreliable, so
movement is measured between fixes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.geo import distance_m, is_valid_position, map_cell
from delayline.functions.times import DAY, period_index, service_date, utc_hour
from delayline.operators.asof import asof_join
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import (
    Ordering,
    apply_by_group_size,
    next_non_null,
    previous,
    scan,
)
from delayline.operators.quantiles import median, build_ranked_histogram
from delayline.operators.spatial import find_nearest_site
from delayline.plans.runs import RUN_KEY, trip_reports
from delayline.plans.timetable import stop_locations

# Metres per second; anything faster is a GPS receiver error.
MAX_SPEED = 50.0

_SPEED_BLOCK_WIDTH = 1.0


def has_valid_position() -> Column:
    """Return whether a row's coordinates are valid."""
    return is_valid_position(F.col("latitude"), F.col("longitude"))


def extract_gps_fixes(positions: DataFrame) -> DataFrame:
    """Return the first valid position per trip and poll, both as columns and a ``fix`` struct."""
    return (
        positions.filter(all_not_null("trip_id") & has_valid_position())
        .groupBy("trip_id", "poll_epoch")
        .agg(
            F.min("msg_id").alias("fix_id"),
            F.min_by("latitude", "msg_id").alias("latitude"),
            F.min_by("longitude", "msg_id").alias("longitude"),
        )
        .withColumn("service_date", service_date(F.col("poll_epoch")))
        .withColumn("fix", F.struct("poll_epoch", "latitude", "longitude"))
    )


def distance_to_fix_m(other_fix: Column) -> Column:
    """Return the distance in metres from a row's coordinates to those of a fix struct."""
    return distance_m(
        other_fix["latitude"],
        other_fix["longitude"],
        F.col("latitude"),
        F.col("longitude"),
    )


def exceeds_max_speed(other_fix: Column) -> Column:
    """Return whether the implied speed between a row's fix and another exceeds ``MAX_SPEED``."""
    return (
        distance_to_fix_m(other_fix)
        / F.abs(F.col("poll_epoch") - other_fix["poll_epoch"])
        > MAX_SPEED
    )


def run_window() -> WindowSpec:
    """Return a time-ordered window over a run's fixes (at most one row per second of the day)."""
    return Window.partitionBy(*RUN_KEY).orderBy("poll_epoch")


def _scan_trip_fixes(
    positions: DataFrame, transform: Callable[[DataFrame, Ordering], DataFrame]
) -> DataFrame:
    """Apply a scan-based transform to each trip's fixes in time order, across all dates."""
    ordering = Ordering(
        ["trip_id"], ["poll_epoch"], [period_index(F.col("poll_epoch"), DAY)]
    )
    return apply_by_group_size(
        extract_gps_fixes(positions),
        ordering,
        transform,
        positions.filter(all_not_null("trip_id")),
    )


def classify_positions(positions: DataFrame) -> DataFrame:
    """Label each distinct message with a ``verdict``: "ok", or why it is excluded from tracks.

    A spike is a fix whose implied speed to both the previous and next fix exceeds ``MAX_SPEED``.
    """
    is_spike = exceeds_max_speed(F.col("before")) & exceeds_max_speed(F.col("after"))
    with_neighbours = _scan_trip_fixes(
        positions, partial(scan, before=previous("fix"), after=next_non_null("fix"))
    )
    join_keys = ["trip_id", "poll_epoch"]
    verdict = (
        F.when(F.col("trip_id").isNull(), "no_trip")
        .when(~has_valid_position(), "bad_position")
        .when(F.col("msg_id") != F.col("fix_id"), "repeat")
        .when(F.col("is_spike"), "spike")
        .otherwise("ok")
    )
    return lookup_join(
        positions.distinct(),
        with_neighbours.select(*join_keys, "fix_id", is_spike.alias("is_spike")),
        join_keys,
    ).select(*positions.columns, verdict.alias("verdict"))


def run_distances(positions: DataFrame) -> DataFrame:
    """Compute the distance, duration and mean speed of each run."""
    step_distance = F.coalesce(
        distance_to_fix_m(F.lag("fix").over(run_window())), F.lit(0.0)
    )
    return (
        extract_gps_fixes(positions)
        .withColumn("step", step_distance)
        .groupBy("service_date", "trip_id")
        .agg(
            F.count("*").alias("fix_count"),
            F.sum("step").alias("distance_m"),
            (F.max("poll_epoch") - F.min("poll_epoch")).alias("duration_seconds"),
        )
        .withColumn("avg_speed", F.try_divide("distance_m", "duration_seconds"))
    )


def find_standstills(
    positions: DataFrame,
    max_step_m: float = 30.0,
    max_gap_seconds: int = 90,
    min_seconds: int = 120,
) -> DataFrame:
    """Sessionize each trip's fixes into stationary periods lasting at least ``min_seconds``.

    A session continues while each fix is within ``max_step_m`` and ``max_gap_seconds`` of the
    previous one.
    """
    gap_seconds = F.col("poll_epoch") - F.col("before.poll_epoch")
    is_stationary = (gap_seconds <= max_gap_seconds) & (
        distance_to_fix_m(F.col("before")) <= max_step_m
    )
    session_start = F.when(is_stationary, None).otherwise(F.col("fix"))

    def sessionize(trip_fixes: DataFrame, ordering: Ordering) -> DataFrame:
        with_starts = scan(trip_fixes, ordering, before=previous("fix")).withColumn(
            "arrival", session_start
        )
        return (
            scan(with_starts, ordering, last_arrival=previous("arrival"))
            .groupBy("trip_id", F.coalesce("arrival", "last_arrival").alias("start"))
            .agg(
                F.max("poll_epoch").alias("end_epoch"), F.count("*").alias("fix_count")
            )
        )

    return (
        _scan_trip_fixes(positions, sessionize)
        .filter(F.col("end_epoch") - F.col("start.poll_epoch") >= min_seconds)
        .select(
            "trip_id",
            F.col("start.poll_epoch").alias("start_epoch"),
            "end_epoch",
            "fix_count",
            "start.latitude",
            "start.longitude",
        )
    )


def nearest_stops(
    positions: DataFrame, stops: DataFrame, radius_m: float = 200.0
) -> DataFrame:
    """Match each valid position to the nearest boarding stop in the radius, excluding stations."""
    is_boarding_stop = F.coalesce("location_type", F.lit(0)) == 0
    coord_columns = ["latitude", "longitude"]
    boarding_stops = stop_locations(stops, "location_type").filter(is_boarding_stop)
    return find_nearest_site(
        positions.filter(has_valid_position()).select(
            F.col("msg_id").alias("point_id"), *coord_columns
        ),
        boarding_stops.select(F.col("stop_id").alias("site_id"), *coord_columns),
        radius_m,
    ).withColumnsRenamed({"point_id": "msg_id", "site_id": "stop_id"})


def latest_delays(
    positions: DataFrame, events: DataFrame, max_age_seconds: int = 300
) -> DataFrame:
    """As-of join each distinct message to its trip's latest delay within ``max_age_seconds``."""
    messages = positions.select("msg_id", "trip_id", "poll_epoch").distinct()
    reports = trip_reports(events).select("trip_id", "poll_epoch", "delay")
    matched = asof_join(
        messages, reports, ["trip_id"], "poll_epoch", "report", max_age_seconds
    )
    return matched.select(
        *messages.columns,
        F.col("report.poll_epoch").alias("report_epoch"),
        F.col("report.delay").alias("avg_delay_seconds"),
    )


def speed_by_cell_and_hour(positions: DataFrame) -> DataFrame:
    """Compute the mean and exact median of plausible reported speeds by map cell and UTC hour."""
    speeds = positions.filter(
        has_valid_position() & F.col("speed").between(0, MAX_SPEED)
    ).select(
        *map_cell(F.col("latitude"), F.col("longitude")),
        utc_hour(F.col("poll_epoch")).alias("hour_of_day"),
        "speed",
    )
    group_keys = ["cell_lat", "cell_lon", "hour_of_day"]
    return (
        build_ranked_histogram(speeds, group_keys, "speed", _SPEED_BLOCK_WIDTH)
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("position_count"),
            (F.sum(F.col("speed") * F.col("copies")) / F.sum("copies")).alias(
                "avg_speed"
            ),
            median("speed").alias("median_speed"),
        )
    )
