"""As-of joins: match each left row to the right row with the same key that is nearest in time."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.times import HOUR, period_index
from delayline.operators.groups import first_per_key
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import (
    Ordering,
    apply_by_group_size,
    next_non_null,
    previous,
    scan,
)
from delayline.sources.scratch import materialize

# A record spans up to two time slots and is shuffled twice only if they are in different buckets.
_SLOTS_PER_BUCKET = 16


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    before: int,
    after: int = 0,
    cost: Callable[[Column], Column] = F.abs,
) -> DataFrame:
    """Add the nearest right row as the struct ``output_col``, or null if none is within tolerance.

    The tolerance runs from ``before`` seconds before the left row's ``time_col`` to ``after``
    seconds after it. The nearest match minimizes ``cost``, a function of the right time minus the
    left time; ties go to the earlier row. ``right`` must have at most one row per key and second.
    Time is binned into slots as wide as the tolerance, which bounds each slot's candidate list and
    spreads a hot key over many slots. The key and time columns of ``left`` are read twice.
    """
    slot_width = max(before + after, 1)
    event_time = F.col(time_col)
    slotted_left = left.withColumn("_slot", period_index(event_time, slot_width))
    first_slot = period_index(event_time - after, slot_width)
    last_slot = period_index(event_time + before, slot_width)
    slotted_right = _records_by_slot(right, slotted_left, keys, first_slot, last_slot)
    candidates = F.filter(
        "_records",
        lambda record: (record[time_col] - event_time).between(-before, after),
    )
    ranked = F.transform(
        candidates,
        lambda record: F.struct(
            cost(record[time_col] - event_time),
            record[time_col],
            record.alias("record"),
        ),
    )
    return lookup_join(slotted_left, slotted_right, [*keys, "_slot"]).select(
        *left.columns, F.array_min(ranked)["record"].alias(output_col)
    )


def _records_by_slot(
    right: DataFrame,
    slotted_left: DataFrame,
    keys: Sequence[str],
    first_slot: Column,
    last_slot: Column,
) -> DataFrame:
    """Collect right rows into ``_records`` for every slot from ``first_slot`` to ``last_slot``.

    Rows are shuffled by buckets of slots and only then exploded into individual slots. A semi join
    drops buckets with no rows in ``slotted_left`` before any list is built.
    """

    def bucket_index(slot: Column) -> Column:
        return period_index(slot, _SLOTS_PER_BUCKET)

    slot_bucket = bucket_index(F.col("_slot"))
    # Deduplicating by slot keeps that aggregation out of the tasks that sort the right side.
    left_buckets = (
        slotted_left.select(*keys, "_slot")
        .distinct()
        .select(*keys, slot_bucket.alias("_stretch"))
    )
    record = F.struct(*(column for column in right.columns if column not in keys))
    return (
        right.withColumn(
            "_stretch",
            F.explode(F.sequence(bucket_index(first_slot), bucket_index(last_slot))),
        )
        .join(left_buckets, left_buckets.columns, "left_semi")
        .withColumn("_slot", F.explode(F.sequence(first_slot, last_slot)))
        .filter(slot_bucket == F.col("_stretch"))
        .groupBy(*keys, "_stretch", "_slot")
        .agg(F.collect_list(record).alias("_records"))
        .drop("_stretch")
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    output_col: str,
    fits_task: bool = False,
) -> DataFrame:
    """Add the nearest right row as the struct ``output_col``, with no limit on time distance.

    Ties go to the smallest ``tiebreak_col``, and left rows with no matching key are dropped. Both
    sides are unioned and sorted, so each left row only compares the previous and next right rows.
    Set ``fits_task`` if every key fits in one task. This skips materialization and the group size
    count, and avoids a shuffle for inputs that are co-partitioned on a subset of the keys.
    """
    value_cols = [column for column in right.columns if column not in keys]
    deduped_right = first_per_key(right, [*keys, time_col], [tiebreak_col]).select(
        *keys,
        time_col,
        F.struct(*value_cols).alias(output_col),
        F.lit(-1).alias("_share")
    )
    # Salt left rows so a skewed second can be split. They sort after that second's right row.
    salted_left = left.withColumn("_share", F.pmod(F.hash(*left.columns), F.lit(1024)))
    combined = salted_left.unionByName(deduped_right, allowMissingColumns=True)
    sort_cols = [time_col, "_share"]
    ordering = Ordering(
        keys, sort_cols, [period_index(F.col(time_col), HOUR), *map(F.col, sort_cols)]
    )
    neighbours = {"_before": previous(output_col), "_after": next_non_null(output_col)}
    if fits_task:
        scanned = scan(combined, Ordering(keys, sort_cols), **neighbours)
    else:
        scanned = apply_by_group_size(
            materialize(combined, "timeline"), ordering, partial(scan, **neighbours)
        )

    def build_candidate(record: Column) -> Column:
        time_diff = F.abs(record[time_col] - F.col(time_col)).alias("apart")
        candidate = F.struct(
            time_diff, record[tiebreak_col].alias("tie"), record.alias(output_col)
        )
        return F.when(record.isNotNull(), candidate)

    return (
        scanned.filter(F.col("_share") >= 0)
        .select(
            *left.columns,
            F.least(*map(build_candidate, map(F.col, neighbours)))[output_col].alias(
                output_col
            )
        )
        .filter(all_not_null(output_col))
    )
