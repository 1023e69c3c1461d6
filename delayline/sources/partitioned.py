"""Parquet tables updated at the partition level, so that reruns are safe and cheap."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from delayline.operators.joins import lookup_join
from delayline.sources import files
from delayline.sources.scratch import ManagedFolder
from delayline.sources.tables import empty_dataframe

# Readers skip folders whose names start with an underscore.
_REWRITES_FOLDER = "_rewrites"
_APPLIED_MARKER = "_APPLIED"


@dataclass(frozen=True)
class PartitionedTable:
    """A Snappy Parquet table with Hive-style partitions. Supports one writer at a time."""

    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ("event_date",)

    def partition_path(self, value: object) -> str:
        """Return the folder path for a value of the first partition column."""
        return files.join(self.path, f"{self.partition_by[0]}={value}")

    def partitions(self, spark: SparkSession) -> list[str]:
        """List the stored values of the first partition column as strings."""
        prefix = f"{self.partition_by[0]}="
        names = files.children(spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct values of the first partition column in ``df``."""
        return [
            value for (value,) in df.select(self.partition_by[0]).distinct().collect()
        ]

    def read(
        self,
        spark: SparkSession,
        partitions: Iterable | None = None,
        written_at: bool = False,
    ) -> DataFrame:
        """Read the table, listing and scanning only the given ``partitions`` if specified.

        Columns missing from older files read as null, and a missing table reads as empty.
        ``written_at`` adds a column of that name with the source file's modification time.
        """
        if partitions is None:
            paths = [self.path] if files.exists(spark, self.path) else []
        else:
            paths = [
                path
                for path in map(self.partition_path, partitions)
                if files.exists(spark, path)
            ]
        if paths:
            df = (
                spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
            modified_at = F.col("_metadata.file_modification_time")
        else:
            df = empty_dataframe(spark, self.schema)
            modified_at = F.lit(None).cast("timestamp")
        metadata_cols = [modified_at.alias("written_at")] if written_at else []
        return df.select(*self.schema.names, *metadata_cols)

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not idempotent: repeating the call writes duplicates."""
        self.finish_interrupted(df.sparkSession)
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others untouched."""
        self.finish_interrupted(df.sparkSession)
        self._write(df, "overwrite")

    def replace_partition(self, value: object, df: DataFrame) -> None:
        """Overwrite the partition ``value`` with ``df``, even if ``df`` is empty."""
        spark = df.sparkSession
        folder = self.partition_path(value)
        old_files = files.children(spark, folder)
        self.replace_partitions(df)
        if old_files and files.children(spark, folder) == old_files:
            empty_df = empty_dataframe(spark, self.schema).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(folder)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like ``replace_partitions``, but safe for rows derived from ``read_for_update``.

        Spark overwrites a partition by deleting the old folder and then moving the new one in. A
        failure between those steps would lose data, so the rows are written to a staging folder
        first, from which the next writer can complete the rewrite.
        """
        spark = df.sparkSession
        if not self.partitions(spark):
            self._write(df, "overwrite")
            return
        staging = ManagedFolder(spark, files.join(self.path, _REWRITES_FOLDER), "rows")
        df.select(*self.schema.names).write.parquet(staging.path)
        self._apply(spark, staging.path)
        staging.remove()

    def read_for_update(
        self,
        spark: SparkSession,
        partitions: Iterable | None = None,
        written_at: bool = False,
    ) -> DataFrame:
        """Complete any interrupted rewrite, then ``read`` the table."""
        self.finish_interrupted(spark)
        return self.read(spark, partitions, written_at)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing stored rows that match on ``keys`` and inserting the rest.

        Key comparison is null-safe. Only partitions present in ``df`` are rewritten. ``df`` is
        evaluated several times, so it should be cached or materialized.
        """
        existing_df = self.read_for_update(df.sparkSession, self.partitions_of(df))
        unmatched_df = lookup_join(
            existing_df, df.select(*keys), keys, "left_anti", nulls_match=True
        )
        self.rewrite_partitions(unmatched_df.unionByName(df.select(*self.schema.names)))

    def finish_interrupted(self, spark: SparkSession) -> None:
        """Complete rewrites that were fully staged but not marked as applied."""
        for name in files.children(spark, files.join(self.path, _REWRITES_FOLDER)):
            staging_path = files.join(self.path, _REWRITES_FOLDER, name)
            is_applied = files.exists(spark, files.join(staging_path, _APPLIED_MARKER))
            if files.is_write_complete(spark, staging_path) and not is_applied:
                self._apply(spark, staging_path)

    def _apply(self, spark: SparkSession, staging_path: str) -> None:
        self._write(spark.read.schema(self.schema).parquet(staging_path), "overwrite")
        files.create_marker(spark, files.join(staging_path, _APPLIED_MARKER))

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        (
            df.select(*self.schema.names)
            .hint("rebalance", *self.partition_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "snappy")
            .partitionBy(*self.partition_by)
            .parquet(self.path)
        )


def write_partitions(df: DataFrame, path: str, *partition_by: str) -> PartitionedTable:
    """Write ``df`` to the table at ``path``, overwriting only the affected partitions."""
    table = PartitionedTable(path, df.schema, partition_by)
    table.replace_partitions(df)
    return table
