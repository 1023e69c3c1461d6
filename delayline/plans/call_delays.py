"""Infer unreported delays at scheduled calls, from vehicle positions or by forward-filling.

A trip may call at a stop more than once, so each observation is matched to the call with the
nearest scheduled time.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.geo import distance_m
from delayline.functions.times import (
    midnight_epoch,
    period_index,
    service_date,
    timetable_seconds,
)
from delayline.operators.asof import nearest_join
from delayline.operators.groups import first_per_key, last_per_key
from delayline.operators.joins import lookup_join, tiled_join
from delayline.operators.ordered import (
    Ordering,
    apply_by_group_size,
    build_group_filter,
    next_non_null,
    scan,
    task_rows,
)
from delayline.operators.spatial import (
    AXES,
    containing_cell_id,
    with_ecef_coordinates,
    explode_cells_within_radius,
)
from delayline.plans import timetable, tracks
from delayline.sources.scratch import materialize

_TRIP_LOCATION_KEY = ["trip_id", "stop_lat", "stop_lon"]
_FIX_COLUMNS = ["trip_id", "poll_epoch", "latitude", "longitude"]
_REPORT_KEY = ["trip_id", "poll_epoch"]
_CALLS_PER_PAGE = 256
# Sized so that a task's events stay in memory through three consecutive sorts.
_EVENTS_PER_TASK = 500_000


def _service_midnight_epoch() -> Column:
    return midnight_epoch(service_date(F.col("poll_epoch")))


def _get_timed_calls(stop_times: DataFrame) -> DataFrame:
    arrival_seconds = timetable_seconds(F.col("arrival_time")).cast("long")
    return stop_times.withColumn("due", arrival_seconds).filter(
        all_not_null("trip_id", "stop_id", "due")
    )


def measure_delays(
    positions: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    trips: DataFrame,
    radius_m: float = 50.0,
) -> DataFrame:
    """Compute the delay per call and service date from positions within ``radius_m`` of the stop.

    The earliest such position marks the arrival. At a trip's first call the vehicle waits to
    depart, so the latest position is used instead.
    """
    calls_with_location = lookup_join(
        _get_timed_calls(stop_times),
        timetable.stop_locations(stops),
        ["stop_id"],
        "inner",
    )
    calls = materialize(
        calls_with_location.select(
            "trip_id", "latitude", "longitude", "due", "line_no", "stop_id"
        ),
        "calls",
    )
    stop_renames = {"latitude": "stop_lat", "longitude": "stop_lon"}
    cell_size_m = 8 * radius_m
    locations = with_ecef_coordinates(calls.select("trip_id", *stop_renames).distinct())
    cells = (
        explode_cells_within_radius(locations, radius_m, cell_size_m)
        .drop(*AXES)
        .withColumnsRenamed(stop_renames)
    )
    gps_fixes = with_ecef_coordinates(
        positions.filter(all_not_null("trip_id") & tracks.has_valid_position())
    )
    fixes_at_stops = (
        tiled_join(
            gps_fixes.select(
                *_FIX_COLUMNS, containing_cell_id(cell_size_m).alias("cell")
            ),
            cells,
            ["trip_id", "cell"],
        )
        .filter(
            distance_m(*map(F.col, (*stop_renames, *stop_renames.values()))) <= radius_m
        )
        .select(
            *_FIX_COLUMNS,
            *stop_renames.values(),
            (F.col("poll_epoch") - _service_midnight_epoch()).alias("due"),
        )
    )
    calls_by_location = calls.withColumnsRenamed(stop_renames)
    nearest_calls = nearest_join(
        fixes_at_stops.distinct(),
        calls_by_location,
        _TRIP_LOCATION_KEY,
        "due",
        "line_no",
        "call",
    )
    candidates = nearest_calls.select(
        *_FIX_COLUMNS, F.abs(F.col("call.due") - F.col("due")).alias("apart"), "call.*"
    )
    observed_calls = (
        first_per_key(candidates, _FIX_COLUMNS, ["apart", "line_no"])
        .withColumn("service_date", service_date(F.col("poll_epoch")))
        .groupBy("service_date", "line_no", "trip_id", "stop_id", "due")
        .agg(F.min("poll_epoch").alias("came"), F.max("poll_epoch").alias("left"))
    )
    trip_starts = calls.groupBy("trip_id").agg(F.min("due").alias("starts"))
    routes = timetable.first_record_per_key(trips, "trip_id", "route_id")
    observed_epoch = F.when(F.col("due") == F.col("starts"), F.col("left")).otherwise(
        F.col("came")
    )
    delay = observed_epoch - midnight_epoch(F.col("service_date")) - F.col("due")
    return lookup_join(
        observed_calls, trip_starts.join(routes, "trip_id", "left"), ["trip_id"]
    ).select(
        "service_date",
        "line_no",
        "trip_id",
        "stop_id",
        "route_id",
        observed_epoch.alias("observed_epoch"),
        delay.cast("int").alias("delay_seconds"),
    )


def propagate_delays(events: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute expected arrivals per trip and poll, from the first reported call onwards.

    Each reported delay is forward-filled until the next call with its own report. Events are
    shuffled once, by trip, and all steps reuse that partitioning. Only trips with too many events
    for one task, or with more than one page of calls, are reshuffled at each step.
    """
    timed_calls = _get_timed_calls(timetable.valid_calls(stop_times))
    calls = materialize(
        timetable.with_call_numbers(timed_calls, "stop_id", "due"), "numbered-calls"
    )
    reports = events.filter(all_not_null("trip_id", "stop_id", "delay_seconds"))
    reports = reports.select(*_REPORT_KEY, "stop_id", "msg_id", "delay_seconds")
    trip_sizes = materialize(reports.groupBy("trip_id").count(), "trip-sizes")
    (event_count,) = trip_sizes.agg(F.sum("count")).first()
    min_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min_partitions, (event_count or 0) // _EVENTS_PER_TASK)

    def propagate_by_trip(trip_filter: Column) -> DataFrame:
        partitioned = (
            df.filter(trip_filter).repartition(num_partitions, "trip_id")
            for df in (reports, calls)
        )
        return _forward_fill_delays(*partitioned, fits_task=True)

    skewed_trips = trip_sizes.filter(F.col("count") > task_rows(reports)).select(
        "trip_id"
    )
    multi_page_trips = calls.filter(F.col("call_no") == _CALLS_PER_PAGE).select(
        "trip_id"
    )
    is_large = build_group_filter(skewed_trips.union(multi_page_trips))
    if is_large is None:
        return propagate_by_trip(F.lit(True))
    large_trip_delays = _forward_fill_delays(
        reports.filter(is_large), calls.filter(is_large), fits_task=False
    )
    return propagate_by_trip(~is_large).unionByName(large_trip_delays)


def _forward_fill_delays(
    reports: DataFrame, calls: DataFrame, fits_task: bool
) -> DataFrame:
    """Apply each reported delay to its own call and to subsequent calls without a report.

    Calls are joined in pages, so a delay is exploded to one row per call only after the last
    shuffle. With ``fits_task``, both inputs are partitioned by trip and each trip is a single page.
    """
    latest_reports = last_per_key(reports, [*_REPORT_KEY, "stop_id"], ["msg_id"]).drop(
        "msg_id"
    )
    timed_reports = latest_reports.withColumn(
        "due", F.col("poll_epoch") - F.col("delay_seconds") - _service_midnight_epoch()
    )
    stop_calls = calls.drop("line_no")
    matched_reports = nearest_join(
        timed_reports,
        stop_calls,
        ["trip_id", "stop_id"],
        "due",
        "call_no",
        "call",
        fits_task,
    ).select(
        *_REPORT_KEY,
        "delay_seconds",
        F.col("call.call_no").alias("first"),
        "call.call_count",
    )

    def page_index(call_no: Column) -> Column:
        return period_index(call_no, _CALLS_PER_PAGE)

    start = F.col("first")
    end = F.coalesce("next", "call_count")
    with_next = partial(scan, next=next_non_null("first"))
    pages = calls.groupBy("trip_id", page_index(F.col("call_no")).alias("page")).agg(
        F.collect_list(F.struct("call_no", "line_no", "stop_id", "due")).alias("calls")
    )
    if fits_task:
        fill_ranges = with_next(matched_reports, Ordering(_REPORT_KEY, ["first"]))
        with_calls = fill_ranges.join(pages, "trip_id")
    else:
        ordering = Ordering(_REPORT_KEY, ["first"], [page_index(start)])
        fill_ranges = apply_by_group_size(matched_reports, ordering, with_next, reports)
        paged_ranges = fill_ranges.withColumn(
            "page", F.explode(F.sequence(page_index(start), page_index(end - 1)))
        )
        with_calls = lookup_join(paged_ranges, pages, ["trip_id", "page"], "inner")
    return (
        with_calls.select(*fill_ranges.columns, F.inline("calls"))
        .filter((F.col("call_no") >= start) & (F.col("call_no") < end))
        .select(
            *_REPORT_KEY,
            "line_no",
            "stop_id",
            "delay_seconds",
            (F.col("call_no") == start).alias("is_reported"),
            (_service_midnight_epoch() + F.col("due") + F.col("delay_seconds")).alias(
                "expected_epoch"
            ),
        )
    )
