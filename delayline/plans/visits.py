"""Stop visits: the final prediction for each trip at each stop.

A feed updates its prediction for each upcoming stop at every poll. The latest prediction is the
best proxy for an observed arrival, and counting only that one avoids overweighting slow trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.delays import on_time_rate
from delayline.functions.times import (
    MINUTE,
    midnight_epoch,
    period_index,
    service_date,
    timetable_seconds,
)
from delayline.operators.groups import last_per_key
from delayline.operators.joins import lookup_join

VISIT_KEY = ["trip_id", "stop_id", "service_date"]


def _predictions(events: DataFrame) -> DataFrame:
    return (
        events.filter(all_not_null("route_id", "trip_id", "stop_id", "delay_seconds"))
        .withColumn("service_date", service_date(F.col("poll_epoch")))
        .select(*VISIT_KEY, "route_id", "delay_seconds", "poll_epoch", "msg_id")
    )


def stop_visits(events: DataFrame) -> DataFrame:
    """Return the latest prediction for each trip, stop and service date."""
    latest = last_per_key(
        _predictions(events), VISIT_KEY, ["poll_epoch", "msg_id"], in_chunks=True
    )
    return latest.drop("msg_id")


def with_arrival_times(visits: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add ``scheduled`` and ``observed`` arrivals in seconds since service-date midnight, if known.

    A loop trip visits a stop twice, and its latest prediction refers to the later arrival.
    """
    last_arrival = F.max(timetable_seconds(F.col("arrival_time"))).cast("long")
    schedule = stop_times.groupBy("trip_id", "stop_id").agg(
        last_arrival.alias("scheduled")
    )
    return visits.join(schedule, ["trip_id", "stop_id"], "left").withColumn(
        "observed", F.col("scheduled") + F.col("delay_seconds")
    )


def arrival_timestamps(timed_visits: DataFrame) -> DataFrame:
    """Convert each visit's scheduled and observed arrival times to timestamps."""
    midnight = midnight_epoch(F.col("service_date"))
    return timed_visits.select(
        "service_date",
        "trip_id",
        "stop_id",
        "route_id",
        "delay_seconds",
        F.timestamp_seconds(midnight + F.col("scheduled")).alias("scheduled_at"),
        F.timestamp_seconds(midnight + F.col("observed")).alias("observed_at"),
    )


def punctuality(visits: DataFrame) -> DataFrame:
    """Compute on-time rate and mean delay per route and service date, counting each visit once."""
    return visits.groupBy("service_date", "route_id").agg(
        F.count("*").alias("visit_count"),
        F.count_distinct("trip_id").alias("trip_count"),
        on_time_rate(F.col("delay_seconds")).alias("on_time_rate"),
        F.avg("delay_seconds").alias("avg_delay_seconds"),
    )


def prediction_errors(events: DataFrame) -> DataFrame:
    """Compute earlier predictions' error against the final delay, by route and lead minutes."""
    final_prediction = F.struct("route_id", "delay_seconds", "poll_epoch").alias(
        "final"
    )
    lead_minutes = period_index(
        F.col("final.poll_epoch") - F.col("poll_epoch"), MINUTE
    ).cast("int")
    error = F.col("delay_seconds").cast("long") - F.col("final.delay_seconds")
    return (
        lookup_join(
            _predictions(events),
            stop_visits(events).select(*VISIT_KEY, final_prediction),
            VISIT_KEY,
        )
        .filter(F.col("poll_epoch") < F.col("final.poll_epoch"))
        .groupBy(
            F.col("final.route_id").alias("route_id"),
            lead_minutes.alias("lead_minutes"),
        )
        .agg(
            F.count("*").alias("prediction_count"),
            F.avg(error).alias("mean_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )
