"""Flatten polled feed messages into events.

Events are timestamped with their poll time and are not deduplicated: a message that is polled
twice counts as two observations.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline import schemas
from delayline.functions.columns import blank_to_null
from delayline.functions.delays import stop_delay
from delayline.sources.payloads import TRIP_UPDATE, VEHICLE_POSITION

FeedType = Literal["trip_updates", "vehicle_positions"]


def _explode_entities(polls: DataFrame, feed_type: FeedType, field: str) -> DataFrame:
    """Explode polls of ``feed_type`` into one row per entity with a non-null ``field``."""
    return (
        polls.filter(F.col("feed_type") == feed_type)
        .withColumn(field, F.explode(f"entity.{field}"))
        .filter(F.col(field).isNotNull())
    )


def _trip_id_columns(trip: Column) -> list[Column]:
    return [blank_to_null(trip[name]).alias(name) for name in ("route_id", "trip_id")]


def _prediction_columns(update: Column, keep_zero_delay: bool) -> list[Column]:
    return [
        blank_to_null(update["stop_id"]).alias("stop_id"),
        stop_delay(update, keep_zero_delay).alias("delay_seconds"),
    ]


def _position_columns(position: Column) -> list[Column]:
    """Flatten a position. Missing fields of a non-null position get the format's default of 0."""
    default = F.when(position.isNotNull(), 0.0)
    names = schemas.POSITION.names
    return [
        F.coalesce(position[name].cast("double"), default).alias(name) for name in names
    ]


def extract_trip_update_events(
    polls: DataFrame, keep_zero_delay: bool = False
) -> DataFrame:
    """Return one event per stop time update, or one with null stop and delay if a trip has none."""
    return (
        _explode_entities(polls, "trip_updates", "trip_update")
        .withColumn("update", F.explode_outer("trip_update.stop_time_update"))
        .select(
            "poll_id",
            F.lit(TRIP_UPDATE).alias("event_type"),
            *_trip_id_columns(F.col("trip_update.trip")),
            *_prediction_columns(F.col("update"), keep_zero_delay),
            "poll_epoch",
        )
    )


def extract_vehicle_position_events(polls: DataFrame) -> DataFrame:
    """Return one event per vehicle, without validating the reported position."""
    return _explode_entities(polls, "vehicle_positions", "vehicle").select(
        "poll_id",
        F.lit(VEHICLE_POSITION).alias("event_type"),
        *_trip_id_columns(F.col("vehicle.trip")),
        *_position_columns(F.col("vehicle.position")),
        "poll_epoch",
    )


def extract_all_events(
    polls: DataFrame, keep_zero_delay: bool = False, poll_key: str = "poll_id"
) -> DataFrame:
    """Extract events of both feed types in one pass. Columns specific to the other type are null."""
    trip_update = F.when(
        F.col("feed_type") == "trip_updates", F.col("member.trip_update")
    )
    vehicle = F.when(F.col("feed_type") == "vehicle_positions", F.col("member.vehicle"))
    event_type = F.when(trip_update.isNotNull(), TRIP_UPDATE).when(
        vehicle.isNotNull(), VEHICLE_POSITION
    )
    return (
        polls.withColumn("member", F.explode("entity"))
        .filter(event_type.isNotNull())
        .withColumn("update", F.explode_outer(trip_update["stop_time_update"]))
        .select(
            poll_key,
            event_type.alias("event_type"),
            *_trip_id_columns(F.coalesce(trip_update["trip"], vehicle["trip"])),
            *_prediction_columns(F.col("update"), keep_zero_delay),
            *_position_columns(vehicle["position"]),
            "poll_epoch",
        )
    )


def zero_delay_effect(polls: DataFrame) -> DataFrame:
    """Compare each route's mean delay with zero delays excluded and included."""
    nonzero_delay = stop_delay(F.col("update"))
    reported_delay = stop_delay(F.col("update"), keep_zero=True)
    return (
        _explode_entities(polls, "trip_updates", "trip_update")
        .select(
            F.col("trip_update.trip.route_id"),
            F.explode("trip_update.stop_time_update").alias("update"),
        )
        .filter(F.col("route_id") != "")
        .groupBy("route_id")
        .agg(
            F.count("*").alias("update_count"),
            F.count(nonzero_delay).alias("nonzero_count"),
            F.count(reported_delay).alias("reported_count"),
            F.avg(nonzero_delay).alias("avg_nonzero_delay"),
            F.avg(reported_delay).alias("avg_reported_delay"),
        )
    )
