"""Timetable transformations for service dates, trips and their calls (scheduled stops).

The source files are not validated. Duplicate ids are resolved by keeping the first record.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline import schemas
from delayline.functions.columns import all_not_null
from delayline.functions.geo import is_valid_position
from delayline.functions.times import service_date, timetable_seconds
from delayline.operators.groups import first_per_key
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import (
    Ordering,
    apply_by_group_size,
    next_non_null,
    group_total,
    previous,
    scan,
    sum_before,
)


def first_record_per_key(lines: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate by non-null ``key``, keeping the ``columns`` of the first record in file order."""
    records = lines.filter(all_not_null(key)).select(key, "line_no", *columns)
    return first_per_key(records, [key], ["line_no"]).drop("line_no")


def stop_locations(stops: DataFrame, *columns: str) -> DataFrame:
    """Return ``latitude`` and ``longitude`` for stops whose first record has valid coordinates."""
    return (
        first_record_per_key(stops, "stop_id", "stop_lat", "stop_lon", *columns)
        .withColumnsRenamed({"stop_lat": "latitude", "stop_lon": "longitude"})
        .filter(is_valid_position(F.col("latitude"), F.col("longitude")))
    )


def valid_calls(stop_times: DataFrame) -> DataFrame:
    """Return the stop times with a non-null trip id, stop id and stop sequence."""
    return stop_times.filter(all_not_null("trip_id", "stop_id", "stop_sequence"))


def _call_order() -> Ordering:
    sequence = F.col("stop_sequence")
    line_no = F.col("line_no")
    blocks = [F.shiftright(sequence, 14), F.struct(sequence, F.shiftright(line_no, 18))]
    return Ordering(["trip_id"], ["stop_sequence", "line_no"], blocks)


def with_next_call(trip_calls: DataFrame, *columns: str) -> DataFrame:
    """Add a ``next`` struct with the following call's ``columns``, dropping each trip's last call."""
    with_struct = trip_calls.withColumn("call", F.struct(*columns))
    call_pairs = apply_by_group_size(
        with_struct, _call_order(), partial(scan, next=next_non_null("call"))
    )
    return call_pairs.filter(all_not_null("next")).drop("call")


def with_call_numbers(trip_calls: DataFrame, *columns: str) -> DataFrame:
    """Return each call's ``line_no``, ``columns``, zero-based ``call_no`` and trip ``call_count``."""
    order = _call_order()
    calls = trip_calls.select(
        *order.keys, *order.order, *columns, F.lit(1).alias("one")
    )
    number_calls = partial(
        scan, call_no=sum_before("one"), call_count=group_total("one")
    )
    return apply_by_group_size(calls, order, number_calls).drop("one", "stop_sequence")


def service_dates(calendars: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Return one row per ``service_id`` and active ``service_date`` in the inclusive date range."""
    start = F.greatest("start_date", F.lit(first_date))
    end = F.least("end_date", F.lit(last_date))
    is_active = F.array(*schemas.WEEKDAYS)[F.weekday("service_date")] == 1
    return (
        calendars.filter(
            all_not_null("service_id", "start_date", "end_date") & (start <= end)
        )
        .withColumn("day", F.explode(F.sequence(F.unix_date(start), F.unix_date(end))))
        .withColumn("service_date", F.date_from_unix_date("day"))
        .filter(is_active)
        .select("service_id", "service_date")
        .distinct()
    )


def running_trips(
    trips: DataFrame, calendars: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Return one row per trip and active service date in the range, with the trip's route."""
    unique_trips = first_record_per_key(trips, "trip_id", "route_id", "service_id")
    active_trips = lookup_join(
        unique_trips,
        service_dates(calendars, first_date, last_date),
        ["service_id"],
        "inner",
    )
    return active_trips.select("service_date", "trip_id", "route_id")


def interpolate_arrival_times(stop_times: DataFrame) -> DataFrame:
    """Return each call's ``arrival_seconds``, interpolating missing times by position in the trip."""
    scheduled_time = F.coalesce(
        *(timetable_seconds(F.col(name)) for name in ("arrival_time", "departure_time"))
    )
    calls = stop_times.filter(all_not_null("trip_id", "stop_sequence")).withColumns(
        {"given": scheduled_time, "one": F.lit(1)}
    )
    return apply_by_group_size(calls, _call_order(), _interpolate)


def _interpolate(lines: DataFrame, order: Ordering) -> DataFrame:
    timepoint = F.when(all_not_null("given"), F.struct("place", "given"))
    numbered_calls = scan(lines, order, place=sum_before("one")).withColumn(
        "timed", timepoint
    )
    numerator = (F.col("after.given") - F.col("before.given")) * (
        F.col("place") - F.col("before.place")
    )
    interpolated = F.col("before.given") + F.floor(
        numerator / (F.col("after.place") - F.col("before.place"))
    )
    time_source = F.when(all_not_null("given"), "given").when(
        interpolated.isNotNull(), "interpolated"
    )
    return scan(
        numbered_calls, order, before=previous("timed"), after=next_non_null("timed")
    ).select(
        "line_no",
        "trip_id",
        "stop_id",
        "stop_sequence",
        F.coalesce("given", interpolated).cast("int").alias("arrival_seconds"),
        time_source.otherwise("unknown").alias("time_source"),
    )


def scheduled_service(active_trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Compute trip count, service seconds and peak concurrent vehicles per route and service date.

    Starts and ends are aggregated to a net change per second before the running sum. Timetable times
    stay below 100 hours, which bounds each route-day's window partition regardless of trip count.
    """
    times = [
        timetable_seconds(F.col(name)) for name in ("arrival_time", "departure_time")
    ]
    trip_intervals = stop_times.groupBy("trip_id").agg(
        F.min(F.least(*times)).alias("starts"), F.max(F.greatest(*times)).alias("ends")
    )
    vehicle_deltas = [
        F.struct(
            F.coalesce(time_column, F.lit(0)).alias("second"),
            F.lit(delta).alias("change"),
        )
        for time_column, delta in (("starts", 1), ("ends", -1))
    ]
    route_day_key = ["service_date", "route_id"]
    return (
        active_trips.join(trip_intervals, "trip_id", "left")
        .select(*route_day_key, F.inline(F.array(*vehicle_deltas)))
        .groupBy(*route_day_key, "second")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("started"),
        )
        .withColumn(
            "out",
            F.sum("net").over(Window.partitionBy(*route_day_key).orderBy("second")),
        )
        .groupBy(*route_day_key)
        .agg(
            F.sum("started").alias("trip_count"),
            F.sum(-F.col("net") * F.col("second")).alias("service_seconds"),
            F.max("out").alias("peak_vehicles"),
        )
    )


def coverage(active_trips: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the fraction of each route-day's scheduled trips that appear in the realtime events."""
    observed_trips = events.select(
        service_date(F.col("poll_epoch")).alias("service_date"), "trip_id"
    )
    return (
        active_trips.join(
            observed_trips.distinct().withColumn("seen", F.lit(1)),
            observed_trips.columns,
            "left",
        )
        .groupBy("service_date", "route_id")
        .agg(
            F.count("*").alias("scheduled_trips"),
            F.count("seen").alias("observed_trips"),
        )
        .withColumn("coverage", F.col("observed_trips") / F.col("scheduled_trips"))
    )
