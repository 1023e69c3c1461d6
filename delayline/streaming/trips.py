"""Trip-level streaming jobs: sessionization, and joining vehicle positions to predictions."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delayline import schemas
from delayline.functions.columns import all_not_null
from delayline.functions.times import MINUTE, period_index
from delayline.operators.chunks import CHUNK_BYTES, per_chunk
from delayline.operators.groups import bundle
from delayline.plans.events import with_event_time
from delayline.streaming import runtime
from delayline.streaming.runtime import LATENESS, Stream

POSITION_PREDICTION = schemas.build_struct(
    position_id=schemas.LONG,
    update_id=schemas.LONG,
    trip_id=schemas.TEXT,
    position_epoch=schemas.LONG,
    latitude=schemas.DOUBLE,
    longitude=schemas.DOUBLE,
    stop_id=schemas.TEXT,
    delay_seconds=schemas.INT,
)

_SESSION_SEGMENT = schemas.build_struct(
    trip_id=schemas.TEXT,
    poll_epoch_min=schemas.LONG,
    poll_epoch_max=schemas.LONG,
    poll_epoch_count=schemas.LONG,
    delay_seconds_sum=schemas.LONG,
    delay_seconds_count=schemas.LONG,
    delay_seconds_max=schemas.INT,
)

# A single task explodes a matched pair of buckets into at most this many rows squared.
_MAX_BUCKET_ROWS = 2_000
# Longer time slots mean fewer state rows, but more polls to compare per matched pair of buckets.
_SLOT_SECONDS = 10 * MINUTE


def start_trip_sessions(
    trip_updates: Stream,
    destination: str,
    checkpoint: str,
    every: str | None = None,
    gap: str = "10 minutes",
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Write a summary of each trip session once it has been inactive for longer than ``gap``.

    Events are pre-aggregated because a session window would otherwise sort every poll of every
    trip that a task reads.
    """

    def sum_once_per_segment(value: Column) -> Column:
        return F.sum(F.when(F.col("poll_epoch") == F.col("poll_epoch_min"), value))

    endpoints = with_event_time(_aggregate_segment_endpoints(trip_updates, gap))
    delay_sum = sum_once_per_segment(F.col("delay_seconds_sum").cast("double"))
    sessions = (
        runtime.watermark_and_filter(endpoints, all_not_null("trip_id"), lateness)
        .groupBy("trip_id", F.session_window("event_time", gap))
        .agg(
            F.min("poll_epoch").alias("first_epoch"),
            F.max("poll_epoch").alias("last_epoch"),
            sum_once_per_segment(F.col("poll_epoch_count")).alias("event_count"),
            F.try_divide(
                delay_sum, sum_once_per_segment(F.col("delay_seconds_count"))
            ).alias("avg_delay_seconds"),
            F.max("delay_seconds_max").alias("max_delay_seconds"),
        )
        .drop("session_window")
    )
    return runtime.append_to_table(sessions, destination, checkpoint, every)


def _aggregate_segment_endpoints(trip_updates: Stream, gap: str) -> Stream:
    """Pre-aggregate by trip and time segment, emitting each at its first and last ``poll_epoch``.

    A segment is no longer than ``gap``, so it falls within one session, and its two endpoints
    extend that session and advance the watermark exactly as all of its events would.
    """
    aggregations = [tuple(name.rsplit("_", 1)) for name in _SESSION_SEGMENT.names[1:]]
    output_cols = _SESSION_SEGMENT.names

    def aggregate_chunk(chunk: pa.Table) -> pa.Table:
        segments = chunk.group_by(["trip_id", "stretch"], use_threads=False)
        return segments.aggregate(aggregations).select(output_cols)

    segment = F.floor(
        F.col("poll_epoch") / F.greatest(runtime.duration_to_seconds(gap), F.lit(1))
    )
    events = trip_updates.select(
        "trip_id", "poll_epoch", "delay_seconds", segment.alias("stretch")
    )
    endpoints = F.array_distinct(F.array("poll_epoch_min", "poll_epoch_max"))
    return per_chunk(events, aggregate_chunk, _SESSION_SEGMENT).withColumn(
        "poll_epoch", F.explode(endpoints)
    )


def start_position_predictions(
    vehicle_positions: Stream,
    trip_updates: Stream,
    destination: str,
    checkpoint: str,
    every: str | None = None,
    max_age_seconds: int = 29,
    lateness: str = "10 minutes",
    salts: int = 2,
) -> StreamingQuery:
    """Write each position joined to its trip's predictions from the preceding ``max_age_seconds``.

    The number of state rows drives the cost of the join, so events are packed into buckets by trip
    and time slot. A bucket's event time is that of its latest event. The slot is part of the join
    key, which distributes a skewed trip ID across all tasks. Within a slot, prediction buckets are
    salted across ``salts`` keys and positions are replicated to each; ``salts`` must not change for
    a given checkpoint. Matched buckets are repartitioned before being exploded into row pairs.
    """
    epoch = F.col("poll_epoch")
    slot_width = max(_SLOT_SECONDS, max_age_seconds + 1)
    position_cols = ["position_id", "position_epoch", "latitude", "longitude"]
    prediction_cols = ["update_id", "stop_id", "delay_seconds"]
    slots = F.sequence(
        period_index(epoch - max_age_seconds, slot_width),
        period_index(epoch, slot_width),
    )
    valid_positions = vehicle_positions.filter(
        all_not_null("trip_id", "latitude", "longitude")
    )
    positions = _bucket_events(
        valid_positions,
        "position",
        F.explode(slots),
        ["latitude", "longitude"],
        lateness,
    )
    positions = positions.withColumn(
        "position_salt", F.explode(F.lit(list(range(salts))))
    )
    valid_updates = trip_updates.filter(all_not_null("trip_id", "delay_seconds"))
    slot = period_index(epoch, slot_width)
    updates = _bucket_events(
        valid_updates, "update", slot, ["stop_id", "delay_seconds"], lateness
    )
    updates = updates.withColumn(
        "update_salt", F.pmod(F.hash("update_id"), F.lit(salts))
    )
    position_time = F.col("position_time")
    tolerance = F.expr(f"INTERVAL {slot_width + max_age_seconds:d} SECONDS")
    overlap_start = F.greatest(
        "update_first", F.col("position_first") - max_age_seconds
    )
    join_conditions = [
        *(
            F.col(f"position_{key}") == F.col(f"update_{key}")
            for key in ("trip", "slot", "salt")
        ),
        overlap_start <= F.least("update_last", "position_last"),
        # Always true within a slot, but Spark needs a time range condition to evict join state.
        F.col("update_time").between(
            position_time - tolerance, position_time + tolerance
        ),
    ]
    pairs = (
        positions.join(updates, join_conditions)
        .select(
            F.col("position_trip").alias("trip_id"),
            *position_cols,
            "update_epoch",
            *prediction_cols,
        )
        .repartition("position_id", "update_id")
        .select(
            "trip_id",
            "update_epoch",
            *prediction_cols,
            F.inline(F.arrays_zip(*position_cols)),
        )
        .select(
            "trip_id",
            *position_cols,
            *prediction_cols,
            F.posexplode("update_epoch").alias("at", "made"),
        )
        .filter((F.col("position_epoch") - F.col("made")).between(0, max_age_seconds))
        .withColumns({name: F.get(name, "at") for name in prediction_cols})
        .select(*POSITION_PREDICTION.names)
    )
    with runtime.disable_no_data_batches(pairs.sparkSession):
        return runtime.append_by_date(
            pairs, "position_epoch", destination, checkpoint, every
        )


def _bucket_events(
    events: Stream, prefix: str, slot: Column, value_cols: list[str], lateness: str
) -> Stream:
    """Pack events into watermarked buckets by trip and slot, prefixing all but ``value_cols``."""
    keys = [f"{prefix}_trip", f"{prefix}_slot"]
    epoch_col = f"{prefix}_epoch"
    keyed_events = events.select(
        F.col("trip_id").alias(f"{prefix}_trip"),
        slot.alias(f"{prefix}_slot"),
        F.col("msg_id").alias(f"{prefix}_id"),
        F.col("poll_epoch").alias(epoch_col),
        *value_cols,
    )
    return (
        bundle(keyed_events, keys, _MAX_BUCKET_ROWS, epoch_col, CHUNK_BYTES)
        .withColumns(
            {
                f"{prefix}_first": F.array_min(epoch_col),
                f"{prefix}_last": F.array_max(epoch_col),
            }
        )
        .withColumn(f"{prefix}_time", F.timestamp_seconds(f"{prefix}_last"))
        .withWatermark(f"{prefix}_time", lateness)
    )
