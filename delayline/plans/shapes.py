"""Route shapes inferred from vehicle positions.

All runs of a pattern are resampled to the same number of evenly spaced points. Points with the
same index then lie close together, so their median filters out GPS noise, missed polls and
occasional detours. This avoids any pairwise comparison of runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.geo import to_cartesian, to_geographic
from delayline.operators.joins import lookup_join
from delayline.operators.spatial import AXES
from delayline.plans.runs import RUN_KEY
from delayline.plans.timetable import first_record_per_key
from delayline.plans.tracks import (
    run_window,
    extract_gps_fixes,
    exceeds_max_speed,
    distance_to_fix_m,
)
from delayline.sources.scratch import materialize

# A route has one path per direction and destination, since short-turn trips and branches differ.
PATTERN_KEY = ["route_id", "direction_id", "trip_headsign"]


def route_shapes(
    positions: DataFrame,
    trips: DataFrame,
    spacing_m: float = 100.0,
    length_tolerance: float = 0.1,
) -> DataFrame:
    """Infer each pattern's path as a numbered sequence of points about ``spacing_m`` apart.

    ``distance_m`` is a point's distance from the start and ``run_count`` is the number of runs that
    contributed to it. Runs whose length differs from the pattern's median by more than the relative
    tolerance are assumed to follow a different path and are excluded.
    """
    patterns = first_record_per_key(trips, "trip_id", *PATTERN_KEY).filter(
        all_not_null("route_id")
    )
    steps = materialize(
        lookup_join(_compute_run_steps(positions), patterns, ["trip_id"], "inner"),
        "run-steps",
    )
    median_lengths = (
        steps.filter(F.col("from_m") == 0)
        .groupBy(*PATTERN_KEY)
        .agg(F.percentile_approx("run_m", 0.5).alias("path_m"))
        .withColumn("pieces", F.ceil(F.col("path_m") / spacing_m))
    )
    inlier_steps = lookup_join(
        steps, median_lengths, PATTERN_KEY, "inner", nulls_match=True
    ).filter(
        F.abs(F.col("run_m") - F.col("path_m")) <= length_tolerance * F.col("path_m")
    )
    return (
        _resample_points(inlier_steps)
        .groupBy(*PATTERN_KEY, "point_no", "distance_m")
        .agg(
            *(F.percentile_approx(axis, 0.5).alias(axis) for axis in AXES),
            F.count("*").alias("run_count"),
        )
        .withColumns(to_geographic(*map(F.col, AXES)))
        .select(
            *PATTERN_KEY, "point_no", "latitude", "longitude", "distance_m", "run_count"
        )
    )


def _compute_run_steps(positions: DataFrame) -> DataFrame:
    """Return the steps between GPS fixes, with start and end distances and the total run length.

    Jumps at impossible speeds, such as when several vehicles share a trip id, are excluded.
    """
    window = run_window()
    is_jump_or_missing = [
        F.coalesce(exceeds_max_speed(offset_fn("fix").over(window)), F.lit(True))
        for offset_fn in (F.lag, F.lead)
    ]
    step_distance = F.when(
        ~exceeds_max_speed(F.col("before")), distance_to_fix_m(F.col("before"))
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        extract_gps_fixes(positions)
        .withColumn("is_spike", is_jump_or_missing[0] & is_jump_or_missing[1])
        .filter(~F.col("is_spike"))
        .withColumn("before", F.lag("fix").over(window))
        .withColumn("step_m", step_distance)
        .withColumn("to_m", F.sum("step_m").over(window))
        .select(
            *RUN_KEY,
            "before",
            "fix",
            F.coalesce(F.lag("to_m").over(window), F.lit(0.0)).alias("from_m"),
            "to_m",
            F.max("to_m").over(unbounded_window).alias("run_m"),
        )
        .filter(F.col("to_m") > F.col("from_m"))
    )


def _resample_points(steps: DataFrame) -> DataFrame:
    """Interpolate the points that divide each run into its pattern's number of equal ``pieces``."""
    start, end = (
        F.col(name) / F.col("run_m") * F.col("pieces") for name in ("from_m", "to_m")
    )
    first_index = F.when(start > 0, F.floor(start) + 1).otherwise(0)
    last_index = F.floor(end)
    fraction = (F.col("cut") - start) / (end - start)
    origin, target = (
        to_cartesian(F.col(f"{fix}.latitude"), F.col(f"{fix}.longitude"))
        for fix in ("before", "fix")
    )
    return (
        steps.filter(first_index <= last_index)
        .withColumn("cut", F.explode(F.sequence(first_index, last_index)))
        .select(
            *PATTERN_KEY,
            (F.col("cut") + 1).cast("int").alias("point_no"),
            (F.col("cut") * F.col("path_m") / F.col("pieces")).alias("distance_m"),
            *(
                (origin[axis] + fraction * (target[axis] - origin[axis])).alias(axis)
                for axis in AXES
            ),
        )
    )
