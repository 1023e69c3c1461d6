"""Aggregation of delay reports into runs. A run is one trip on one service date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.times import service_date

RUN_KEY = ["trip_id", "service_date"]


def trip_reports(events: DataFrame) -> DataFrame:
    """Compute the mean ``delay`` and the number of ``predictions`` per trip and poll.

    This limits each run to one row per second of its service day, regardless of event volume.
    """
    return (
        events.filter(all_not_null("trip_id", "delay_seconds"))
        .groupBy("trip_id", "poll_epoch")
        .agg(
            F.count("*").alias("predictions"),
            F.sum("delay_seconds").alias("delay_sum"),
            F.min(F.when(all_not_null("route_id"), F.xxhash64("route_id"))).alias(
                "route_key"
            ),
        )
        .withColumn("delay", F.col("delay_sum") / F.col("predictions"))
        .withColumn("service_date", service_date(F.col("poll_epoch")))
    )


def trip_runs(events: DataFrame) -> DataFrame:
    """Return each run's first poll time and its start, end and mean delay.

    ``route_key`` is the hash of the route id reported at the first poll.
    """
    return (
        trip_reports(events)
        .groupBy(*RUN_KEY)
        .agg(
            F.min("poll_epoch").alias("first_epoch"),
            F.min_by("route_key", "poll_epoch").alias("route_key"),
            F.min_by("delay", "poll_epoch").alias("start_delay"),
            F.max_by("delay", "poll_epoch").alias("end_delay"),
            (F.sum("delay_sum") / F.sum("predictions")).alias("mean_delay"),
        )
    )
