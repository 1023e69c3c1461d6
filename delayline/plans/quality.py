"""Data quality checks for the realtime topics: invalid, late or duplicate data and unknown ids."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import fold_id, all_not_null
from delayline.functions.times import DAY, MINUTE, period_index, utc_date
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import Ordering, max_before, scan
from delayline.plans.events import has_route_delay
from delayline.sources.payloads import TRIP_UPDATE, VEHICLE_POSITION
from delayline.sources.scratch import materialize

_QUALITY_CATEGORIES = ("broken", "bad_timestamp", "no_route", "no_delay", "usable")
_MICROSECONDS_PER_SECOND = 1_000_000


def with_outcome(decoded_events: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with each message's event type or the reason it is invalid."""
    event_type = F.col("event_type")
    return decoded_events.withColumn(
        "outcome",
        F.when(F.col("is_broken"), "broken")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .when(event_type.isin(TRIP_UPDATE, VEHICLE_POSITION), event_type)
        .otherwise("unknown_type"),
    )


def daily_message_quality(
    decoded_events: DataFrame, slow_seconds: int = 30
) -> DataFrame:
    """Count messages per received date by first failed check, plus slow and duplicate messages."""
    category = (
        F.when(F.col("is_broken"), "broken")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .when(F.col("route_id").isNull(), "no_route")
        .when(F.col("delay_seconds").isNull(), "no_delay")
        .otherwise("usable")
    )
    latency_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    is_slow = (F.col("grade") == "usable") & (
        latency_micros > slow_seconds * _MICROSECONDS_PER_SECOND
    )
    counts = {
        "message_count": F.count("*"),
        **{
            f"{name}_count": F.count_if(F.col("grade") == name)
            for name in _QUALITY_CATEGORIES
        },
        "slow_count": F.count_if(is_slow),
        "repeat_count": F.count("*") - F.count_distinct("msg_id"),
    }
    return (
        decoded_events.withColumn("grade", category)
        .groupBy(utc_date(F.unix_seconds("received_at")).alias("received_date"))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )


def count_watermark_drops(
    events: DataFrame, watermark_delays: Sequence[int] = (30, 120, 600)
) -> DataFrame:
    """Count the events each watermark delay would drop, by replaying them in arrival order.

    An event's ``front`` is the maximum poll time received before it. Events received together are
    scanned in ascending poll order, so they cannot cause each other to count as out of order.
    """
    arrival_key = ["received_at", "poll_epoch"]
    usable_count = F.count_if(has_route_delay()).alias("events")
    arrivals = materialize(events.groupBy(*arrival_key).agg(usable_count), "arrivals")
    # Use blocks as small as 100 ms so that a backlog arriving in one burst is also split.
    received_millis = F.unix_millis("received_at")
    blocks = [
        period_index(received_millis, length)
        for length in (1000 * DAY, 1000 * MINUTE, 100)
    ]
    order = Ordering([], arrival_key, blocks)
    epoch = F.col("poll_epoch")
    max_seen_epoch = F.col("front")
    is_window_closed = (
        period_index(epoch, MINUTE) + 1
    ) * MINUTE <= max_seen_epoch - F.col("wait_seconds")
    return (
        scan(arrivals, order, front=max_before("poll_epoch"))
        .filter(F.col("events") > 0)
        .withColumn("wait_seconds", F.explode(F.lit(list(watermark_delays))))
        .groupBy(utc_date(epoch).alias("event_date"), "wait_seconds")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum(F.when(epoch < max_seen_epoch, F.col("events")).otherwise(0)).alias(
                "out_of_order_count"
            ),
            F.sum(F.when(is_window_closed, F.col("events")).otherwise(0)).alias(
                "dropped_count"
            ),
        )
    )


def find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Find route-minute windows published in multiple messages, and flag conflicting delays."""
    return (
        windows.filter(all_not_null("route_id"))
        .groupBy("route_id", "window_start")
        .agg(
            F.count_distinct("msg_id").alias("message_count"),
            F.min("avg_delay_seconds").alias("min_delay"),
            F.max("avg_delay_seconds").alias("max_delay"),
        )
        .filter(F.col("message_count") > 1)
        .withColumn("is_conflict", ~F.col("min_delay").eqNullSafe(F.col("max_delay")))
    )


def find_unknown_ids(
    events: DataFrame, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find ids referenced by events but missing from the timetable, and suggest likely matches.

    ``reference_tables`` maps an id kind, such as "route", to the table containing its ``route_id``.
    """
    id_structs = [
        F.struct(F.lit(kind).alias("id_kind"), F.col(f"{kind}_id").alias("id_value"))
        for kind in reference_tables
    ]
    observed_ids = (
        events.select(F.inline(F.array(*id_structs)), "poll_epoch")
        .filter(all_not_null("id_value"))
        .groupBy("id_kind", "id_value")
        .agg(
            F.count("*").alias("event_count"),
            F.min("poll_epoch").alias("first_epoch"),
            F.max("poll_epoch").alias("last_epoch"),
        )
    )
    known_ids = reduce(
        DataFrame.unionByName,
        (
            table.select(F.inline(F.array(id_struct)))
            for table, id_struct in zip(reference_tables.values(), id_structs)
        ),
    )
    normalized_id = fold_id(F.col("id_value")).alias("folded")
    suggestions = known_ids.groupBy("id_kind", normalized_id).agg(
        F.min("id_value").alias("suggested_id")
    )
    unknown_ids = observed_ids.join(
        known_ids.distinct(), known_ids.columns, "left_anti"
    ).select("*", normalized_id)
    return lookup_join(unknown_ids, suggestions, ["id_kind", "folded"]).drop("folded")
