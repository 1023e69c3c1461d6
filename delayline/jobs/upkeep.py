"""Warehouse maintenance: load, register, inspect, repair and apply retention to the daily table."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.functions.times import utc_today
from delayline.plans import reports, upkeep
from delayline.sources import files
from delayline.sources.scratch import materialize
from delayline.sources.warehouse import (
    DEFAULT_DATABASE,
    Warehouse,
    run_catalog_script,
    qualified_table_name,
    warn_if_transient,
)

log = logging.getLogger(__name__)

_SAMPLE_ROWS = 5


def load_history(route_delay_history: DataFrame, warehouse: Warehouse) -> None:
    """Load exported daily rows into the warehouse, overwriting the matching date partitions.

    Raises ``ValueError`` if the export contains dates that have expired into the monthly archive.
    """
    spark = route_delay_history.sparkSession
    if warehouse.horizon(spark) and route_delay_history.filter(
        ~warehouse.is_live(spark)
    ).take(1):
        raise ValueError(f"The dates before {warehouse.horizon(spark)} have expired.")
    warehouse.daily.replace_partitions(route_delay_history)


def register_table(
    spark: SparkSession, warehouse: Warehouse, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Register the daily table, log sample rows and count rows and partitions via the catalog."""
    table_name = warehouse.register(spark, database)
    for row in spark.table(table_name).take(_SAMPLE_ROWS):
        log.info("%s: %s", table_name, row.asDict())
    partition_count = spark.sql(f"SHOW PARTITIONS {table_name}").count()
    return spark.table(table_name).select(
        F.lit("Table created successfully").alias("status"),
        F.count("*").alias("total_records"),
        F.lit(partition_count).cast("long").alias("partition_count"),
    )


def save_catalog_script(
    spark: SparkSession,
    warehouse: Warehouse,
    database: str = DEFAULT_DATABASE,
    destination: str | None = None,
) -> None:
    """Save or print the DDL that registers the daily table in any catalog."""
    warn_if_transient(spark)
    script = warehouse.catalog_script(spark, database)
    if destination:
        files.write_text(spark, destination, script)
    else:
        print(script, end="")


def restore_table(
    spark: SparkSession, script: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Run a saved DDL script and return the daily table's column metadata from the catalog.

    ``value_count`` is the column's non-null count when queried through the catalog table.
    """
    run_catalog_script(spark, files.read_text(spark, script))
    column_structs = [
        F.struct(
            F.lit(ordinal).alias("column_no"),
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType).alias("data_type"),
            F.lit(column.isPartition).alias("is_partition"),
            F.count(column.name).alias("value_count"),
        )
        for ordinal, column in enumerate(
            spark.catalog.listColumns(qualified_table_name(database)), 1
        )
    ]
    summary = spark.table(qualified_table_name(database)).agg(
        F.array(*column_structs).alias("columns")
    )
    return summary.select(F.inline("columns"))


def inspect_table(
    spark: SparkSession, warehouse: Warehouse, rows: int = _SAMPLE_ROWS
) -> DataFrame:
    """Log the daily table's record and file counts, and return its first and last rows."""
    daily = warehouse.read_daily(spark)
    stats = reports.table_size(daily).first()
    log.info("%s: %d records in %d files", warehouse.daily.path, *stats)
    return reports.first_and_last_rows(daily, stats.total_records, rows)


def compact(
    spark: SparkSession,
    warehouse: Warehouse,
    route_delay_history: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate to the latest row per route and date, and compact each partition's files.

    Recency is based on file modification time. Copying files loses those times, so an export with
    ``written_at`` can be used as the input instead. Returns retained rows with ``rows_removed``.
    """
    daily = route_delay_history
    if daily is None:
        daily = warehouse.daily.read_for_update(spark, written_at=True)
    live_rows = daily.filter(warehouse.is_live(spark))
    latest = materialize(upkeep.latest_route_days(live_rows), "latest-rows")
    warehouse.daily.rewrite_partitions(latest)
    return latest


def fill_names(
    spark: SparkSession,
    routes: DataFrame,
    warehouse: Warehouse,
    route_delay_history: DataFrame | None = None,
) -> DataFrame:
    """Backfill missing route names and rewrite the partitions with a consistent file layout.

    Names are missing from rows written without a routes file. Reads from the warehouse unless an
    export is given. Returns all unexpired rows with ``was_filled``.
    """
    daily = route_delay_history
    if daily is None:
        daily = warehouse.daily.read_for_update(spark)
    live_rows = daily.filter(warehouse.is_live(spark))
    enriched = materialize(upkeep.fill_missing_names(live_rows, routes), "named-rows")
    warehouse.daily.rewrite_partitions(enriched)
    return enriched


def apply_retention(
    spark: SparkSession,
    warehouse: Warehouse,
    today: date | None = None,
    keep_days: int = 90,
    database: str | None = None,
) -> DataFrame:
    """Roll up dates older than ``keep_days`` into the monthly archive and return both tiers.

    Dates expire when the archive write completes, so no row is lost or double-counted. After that,
    no job reads or writes them and, if ``database`` is given, the catalog table excludes them.
    The library never deletes stored data. Expired partition directories are listed in the table's
    ``_EXPIRED`` file for external cleanup; until deleted, direct reads of the path include them.
    """
    cutoff = (today or utc_today()) - timedelta(keep_days)
    horizon = warehouse.horizon(spark) or date.min
    warehouse.daily.finish_interrupted(spark)
    partition_dates = map(date.fromisoformat, warehouse.daily.partitions(spark))
    expiring_dates = [day for day in partition_dates if horizon <= day < cutoff]
    if expiring_dates:
        monthly_totals = upkeep.monthly_sums(
            warehouse.daily.read(spark, expiring_dates)
        )
        monthly_totals.write.mode("overwrite").parquet(warehouse.archive_path(cutoff))
    if warehouse.horizon(spark):
        expired_paths = [
            warehouse.daily.partition_path(day)
            for day in warehouse.expired_dates(spark)
        ]
        manifest_path = files.join(warehouse.daily.path, "_EXPIRED")
        files.write_text(
            spark, manifest_path, "".join(f"{path}\n" for path in expired_paths)
        )
        log.info(
            "%d archived folders can be deleted, as listed in %s.",
            len(expired_paths),
            manifest_path,
        )
    if database:
        warehouse.register(spark, database)
    return upkeep.union_retention_tiers(
        warehouse.read_daily(spark), warehouse.read_archive(spark)
    )
