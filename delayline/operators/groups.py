"""Per-key reductions that use map-side partial aggregation before any shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from delayline.operators.chunks import per_chunk
from delayline.schemas import build_struct


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order`` with nulls first."""
    return _select_row_per_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], in_chunks: bool = False
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order`` with nulls first.

    By default, each task sorts its entire input to deduplicate it. With ``in_chunks`` it buffers
    only a bounded chunk, which suits large table scans. All columns must then have types that
    Arrow and Spark sort identically: integers, strings, dates and timestamps.
    """
    if in_chunks:
        rows = _last_per_chunk(rows, keys, order).repartition(*keys)
    return _select_row_per_key(rows, keys, order, F.max)


def _last_per_chunk(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    sort_keys = [(name, "descending") for name in (*order, *value_cols)]

    def deduplicate_chunk(chunk: pa.Table) -> pa.Table:
        sorted_indices = pc.sort_indices(chunk, sort_keys)
        ranked = (
            chunk.select(keys)
            .take(sorted_indices)
            .append_column("_row", sorted_indices)
        )
        selected = ranked.group_by(list(keys), use_threads=False).aggregate(
            [("_row", "first")]
        )
        return chunk.take(selected["_row_first"])

    return per_chunk(rows, deduplicate_chunk, rows.schema)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    # This is a sort-based aggregation. A leading hash sorts faster than IDs with a common prefix.
    grouped = rows.groupBy(F.xxhash64(*keys), *keys)
    selected = grouped.agg(agg_func(F.struct(*order, *value_cols)).alias("_row"))
    return selected.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit map-side, for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def bundle(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int = 10_000,
    order: str | None = None,
    chunk_bytes: int = 0,
) -> DataFrame:
    """Group each Arrow batch by ``keys`` and collect the other columns into arrays.

    Stream joins and ``dropDuplicates`` have no partial aggregation: they send every row of a key to
    one task and its state store. Bundling first reduces a hot key's row count by a factor of up to
    ``max_rows``, which also caps the array length. It is stateless and needs no shuffle. Batches
    are buffered until they reach ``chunk_bytes``, and a key's rows are sorted by ``order``, if
    given, before being split into bundles.
    """
    keys = list(keys)
    value_cols = [name for name in rows.columns if name not in keys]
    array_types = {name: ArrayType(rows.schema[name].dataType) for name in value_cols}

    def bundle_chunk(chunk: pa.Table) -> pa.Table:
        ordered = chunk.sort_by(order) if order else chunk
        row_indices = np.arange(len(chunk))
        groups = ordered.append_column("_row", pa.array(row_indices)).group_by(
            keys, use_threads=False
        )
        indices_by_group = groups.aggregate([("_row", "list")])[
            "_row_list"
        ].combine_chunks()
        grouped = ordered.take(indices_by_group.flatten())
        sizes = indices_by_group.value_lengths().to_numpy()
        index_in_group = row_indices - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = np.flatnonzero(index_in_group % max_rows == 0)
        offsets = pa.array(np.append(starts, len(chunk)), pa.int32())
        values = [
            pa.ListArray.from_arrays(offsets, grouped[name].combine_chunks())
            for name in value_cols
        ]
        return pa.table(
            [*grouped.select(keys).take(starts).columns, *values], [*keys, *value_cols]
        )

    return per_chunk(
        rows,
        bundle_chunk,
        build_struct(rows.select(*keys).schema, **array_types),
        chunk_bytes,
    )
