"""Batch and streaming readers for Parquet tables with declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delayline import schemas
from delayline.sources import files


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimizer prunes from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan by ``key`` if it has fewer partitions than the default parallelism.

    This is worthwhile before decoding, which costs far more per byte than a shuffle. Large inputs
    already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the ``schema`` columns from a Parquet path, regardless of partitioning."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a Parquet folder or file, optionally limited to ``max_files`` per micro-batch."""
    # Disable partition discovery: new partition folders would add columns and fail the stream.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if files.is_file(spark, path):
        # The file stream source only accepts folders and globs, so match a single file by glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single file or a folder."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from ``data_dir``. The first micro-batch contains all existing rows."""
    return stream_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])
