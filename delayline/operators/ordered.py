"""Distributed lag, lead and running aggregates for groups that are too large for one task.

A standard window sorts each group in a single task. Here, each group is split into blocks of
consecutive rows, and each block is aggregated to one summary row. The summaries are scanned
recursively, and the results are added to each block as boundary rows representing the data before
and after it. A standard window over one block then gives the same result as over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Session config key for the maximum group size, in rows, that a single task may sort.
MAX_GROUP_ROWS_KEY = "spark.delayline.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = "500000"
# Maximum number of oversized groups in an IN filter. Above this, all groups are split into blocks.
_MOST_LISTED_GROUPS = 1000

_BEFORE, _ROW, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class Ordering:
    """Window definition: group by ``keys`` and sort ascending by the non-null ``order`` columns.

    ``blocks`` are expressions that split each group, from coarse to fine. As a tuple they must be
    non-decreasing in sort order, such as the day and hour of a timestamp.
    """

    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[Column] = ()


@dataclass(frozen=True)
class ScanStep:
    """Definition of one output column that ``scan`` computes from the ``source`` column.

    ``within_block`` is the window function, and ``summary`` aggregates a block for use by other
    blocks. ``margin`` sets whether the boundary row goes before or after the block.
    """

    source: str
    within_block: Callable[[str, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    margin: int = _BEFORE
    counts_own_block: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(source: str) -> ScanStep:
    """Return a step that finds the last non-null value before the current row."""
    return ScanStep(
        source,
        lambda value, window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    )


def next_non_null(source: str) -> ScanStep:
    """Return a step that finds the first non-null value after the current row."""
    return ScanStep(
        source,
        lambda value, window: F.expr(f"lead({value}) IGNORE NULLS").over(window),
        lambda value, sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        margin=_AFTER,
    )


def max_before(source: str) -> ScanStep:
    """Return a step that computes the running maximum, excluding the current row."""
    return ScanStep(
        source,
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        lambda value, _: F.max(value),
    )


def sum_before(source: str) -> ScanStep:
    """Return a step that computes the running sum of preceding rows (0 for the first row)."""
    return ScanStep(
        source,
        lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_frame(window)), F.lit(0)
        ),
        lambda value, _: F.sum(value),
    )


def group_total(source: str) -> ScanStep:
    """Return a step that sums all values in the row's group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return ScanStep(
        source,
        lambda value, window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        lambda value, _: F.sum(value),
        counts_own_block=True,
    )


def scan(rows: DataFrame, ordering: Ordering, **steps: ScanStep) -> DataFrame:
    """Add one column per step. A task holds at most one block of rows or summaries at a time."""
    block_cols = {
        f"_block_{level}": block for level, block in enumerate(ordering.blocks)
    }
    input_cols = {
        _input_column_name(name): F.col(step.source) for name, step in steps.items()
    }
    prepared = rows.withColumns({**block_cols, **input_cols})
    scanned = _scan_blocks(
        prepared, ordering.keys, list(block_cols), ordering.order, steps
    )
    return scanned.drop(*block_cols, *input_cols)


def apply_by_group_size(
    rows: DataFrame,
    ordering: Ordering,
    transform: Callable[[DataFrame, Ordering], DataFrame],
    count_source: DataFrame | None = None,
) -> DataFrame:
    """Apply a scan-based ``transform``, using blocks only for groups too large for one task.

    This requires an extra pass to count rows per group. It is worthwhile when most groups are too
    small to benefit from blocks: they use a standard window, and only oversized groups incur extra
    shuffles. ``count_source`` can be a table that is cheaper to count, provided its groups are at
    least as large.
    """
    group_hash = F.xxhash64(*ordering.keys)
    rows_to_count = rows if count_source is None else count_source
    oversized_groups = (
        rows_to_count.groupBy(group_hash)
        .count()
        .filter(F.col("count") > task_rows(rows))
    )
    oversized_hashes = [
        hash_value for hash_value, _ in oversized_groups.take(_MOST_LISTED_GROUPS + 1)
    ]
    if len(oversized_hashes) > _MOST_LISTED_GROUPS:
        return transform(rows, ordering)
    single_block_ordering = replace(ordering, blocks=())
    if not oversized_hashes:
        return transform(rows, single_block_ordering)
    small_group_results = transform(
        rows.filter(~group_hash.isin(oversized_hashes)), single_block_ordering
    )
    return small_group_results.unionByName(
        transform(rows.filter(group_hash.isin(oversized_hashes)), ordering)
    )


def task_rows(rows: DataFrame) -> int:
    """Return the configured maximum number of rows that a single task may sort."""
    return int(rows.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, _DEFAULT_MAX_GROUP_ROWS))


def build_group_filter(groups: DataFrame) -> Column | None:
    """Build a predicate matching every key in ``groups``, or return None if it is empty.

    False positives are possible, but a group is never partially matched. If there are too many
    groups to list, the predicate matches all rows.
    """
    group_hash = F.xxhash64(*groups.columns)
    hashes = [
        hash_value
        for (hash_value,) in groups.select(group_hash).take(_MOST_LISTED_GROUPS + 1)
    ]
    if len(hashes) > _MOST_LISTED_GROUPS:
        return F.lit(True)
    return group_hash.isin(hashes) if hashes else None


def _input_column_name(name: str) -> str:
    return f"_input_{name}"


def _scan_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    steps: Mapping[str, ScanStep],
) -> DataFrame:
    window_input = rows.withColumn("_side", F.lit(_ROW))
    if blocks:
        boundary_rows = _block_boundary_rows(rows, keys, blocks, order, steps)
        window_input = window_input.unionByName(boundary_rows, allowMissingColumns=True)
    window = Window.partitionBy(*keys, *blocks).orderBy("_side", *order)
    output_cols = {
        name: step.within_block(_input_column_name(name), window)
        for name, step in steps.items()
    }
    return (
        window_input.withColumns(output_cols)
        .filter(F.col("_side") == _ROW)
        .drop("_side")
    )


def _block_boundary_rows(
    rows: DataFrame,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    steps: Mapping[str, ScanStep],
) -> DataFrame:
    """Build the boundary rows that summarize the data before and after each block."""
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    summaries = rows.groupBy(*keys, *blocks).agg(
        *(
            step.summary(F.col(_input_column_name(name)), sort_key).alias(
                _input_column_name(name)
            )
            for name, step in steps.items()
        )
    )

    def build_boundary_column(name: str, step: ScanStep) -> Column:
        value = F.col(name)
        if step.counts_own_block:
            value -= F.coalesce(_input_column_name(name), F.lit(0))
        return F.when(F.col("_side") == step.margin, value).alias(
            _input_column_name(name)
        )

    sides = sorted({step.margin for step in steps.values()})
    return (
        _scan_blocks(summaries, keys, blocks[:-1], blocks[-1:], steps)
        .withColumn("_side", F.explode(F.lit(sides)))
        .select(
            *keys,
            *blocks,
            "_side",
            *(build_boundary_column(name, step) for name, step in steps.items()),
        )
    )
