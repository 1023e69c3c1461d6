"""DataFrame and column helpers shared by the corpus operators."""

import operator
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.session import default_settings
from delayline.sources.scratch import materialize, workspace

_STANDARD_COLUMNS = ("doc_id", "text", "lang", "source")
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpoint_to_storage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files, and read it back.

    A pipeline of checkpointed steps needs disk space for only one shuffle at a time, and losing an
    executor requires recomputing only part of one step.
    """
    with default_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        return materialize(df, label)


@contextmanager
def settling(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scratch workspace that cleans up its intermediate tables and shuffle files.

    Yields a function that persists a result beyond the ``with`` block.
    """
    with default_settings(spark, _LOW_FOOTPRINT_CONF), workspace(
        spark, label
    ) as persist_result:
        yield persist_result


def private_name(label: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct is passed through ``explode`` so the optimizer cannot inline it into every projection
    and filter that references one of its fields.
    """
    temp_name = private_name("record")
    exploded_df = df.withColumn(temp_name, F.explode(F.array(struct_col)))
    fields = exploded_df.schema[temp_name].dataType.names
    return exploded_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def select_preserving_columns(
    docs: DataFrame, select_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``select_fn`` to filter, duplicate or reorder rows, preserving the original columns.

    ``select_fn`` sees the standard columns under their own names and can safely set any others.
    """
    aliases = [
        name if name.lower() in _STANDARD_COLUMNS else private_name("own")
        for name in docs.columns
    ]
    return select_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array as the SQL type ``data_type``."""
    return F.aggregate(values, F.lit(0).cast(data_type), operator.add)


def array_cumsum(values: Column, data_type: str = "bigint") -> Column:
    """Return the inclusive cumulative sum of an array.

    ``aggregate`` copies its accumulator at every step, so the array is summed in about sqrt(n)
    chunks of sqrt(n) elements.
    """

    def scan(chunk: Column, initial: Column) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(F.element_at(acc, -1) + value))

        return F.aggregate(chunk, F.array(initial), append_sum)

    def split_into_chunks(array: Column) -> Column:
        chunk_size = F.ceil(F.sqrt(F.size(array) + 1)).cast("int")
        starts = F.sequence(F.lit(1), F.size(array) + 1, chunk_size)
        return F.transform(starts, lambda start: F.slice(array, start, chunk_size))

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: array_sum(chunk, data_type))
        offsets = F.slice(scan(totals, F.lit(0).cast(data_type)), 1, F.size(chunks))
        sums = F.zip_with(
            chunks,
            offsets,
            lambda chunk, offset: F.slice(scan(chunk, offset), 2, F.size(chunk)),
        )
        return F.flatten(sums)

    return let(let(values, split_into_chunks), scan_chunks)
