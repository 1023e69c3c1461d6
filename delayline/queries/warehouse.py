"""Queries that build and maintain the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delayline.jobs import rollups, upkeep
from delayline.operators.joins import lookup_join
from delayline.queries import defaults
from delayline.queries.places import (
    open_archive,
    scratch_warehouse,
    export_timetable_csv,
)
from delayline.sources.scratch import scratch_database, scratch_path
from delayline.sources.tables import read_table, read_tables
from delayline.sources.warehouse import ROUTE_DAY_KEY, Warehouse


def _build_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = scratch_warehouse(spark)
    upkeep.load_history(read_table(spark, data_dir, "route_delay_history"), warehouse)
    return warehouse


def nightly_route_delay(
    spark: SparkSession, data_dir: str, run_date: date = defaults.WORKDAY
) -> DataFrame:
    """Run the nightly job to compute one date's mean delay per route, with route names.

    Minutes are weighted equally. Routes missing from the timetable are kept with null names, and a
    route listed under two names gets a row for each.
    """
    source = open_archive(data_dir, "delay_messages")
    timetable_dir = export_timetable_csv(spark, data_dir, "routes")
    return rollups.run_nightly(
        spark, source, timetable_dir, scratch_warehouse(spark), run_date
    )


def nightly_without_route_file(
    spark: SparkSession, data_dir: str, run_date: date = defaults.LAST_DATE
) -> DataFrame:
    """Run the nightly job with an empty timetable directory, leaving route names null.

    The routes file is optional, so the output schema must not depend on it.
    """
    source = open_archive(data_dir, "delay_messages")
    timetable_dir = scratch_path(spark, "timetable")
    return rollups.run_nightly(
        spark, source, timetable_dir, scratch_warehouse(spark), run_date
    )


def nightly_rerun_replace_date(
    spark: SparkSession,
    data_dir: str,
    run_date: date = defaults.HISTORY_END,
    runs: int = 2,
) -> DataFrame:
    """Rerun the nightly job for an existing date and return the full daily table.

    The job overwrites only that date's partition, so it is idempotent for any number of
    ``runs``.
    """
    source = open_archive(data_dir, "delay_messages")
    timetable_dir = export_timetable_csv(spark, data_dir, "routes")
    warehouse = _build_populated_warehouse(spark, data_dir)
    for _ in range(runs):
        rollups.run_nightly(spark, source, timetable_dir, warehouse, run_date)
    return warehouse.read_daily(spark)


def backfill_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily table and return all rows, marked as kept, updated or inserted.

    A single upsert covers all missed nightly runs. Route-days that are no longer in the topic are
    left unchanged.
    """
    source = open_archive(data_dir, "delay_messages")
    routes = read_table(spark, data_dir, "routes")
    warehouse = _build_populated_warehouse(spark, data_dir)
    outcomes = rollups.backfill(spark, source, routes, warehouse, scratch_database())
    with_outcomes = lookup_join(
        warehouse.read_daily(spark), outcomes, ROUTE_DAY_KEY, nulls_match=True
    )
    return with_outcomes.fillna({"outcome": "kept"})


def route_delay_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly table of mean delay per route, date and hour.

    This table feeds the heatmap, since the daily table is too coarse to show rush hours.
    """
    source = open_archive(data_dir, "delay_messages")
    return rollups.rebuild_hourly(spark, source, scratch_warehouse(spark))


def warehouse_table_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the daily table in the catalog, and count its rows and partitions.

    SQL users and dashboards can then query it by name. The counts confirm that all date partitions
    were discovered.
    """
    return upkeep.register_table(
        spark, _build_populated_warehouse(spark, data_dir), scratch_database()
    )


def warehouse_catalog_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the daily table using only a saved SQL script and return its columns.

    Without a metastore, registrations are session-scoped. The script is reusable across sessions,
    does not depend on this library, and discovers partitions added after it was written.
    """
    database = scratch_database()
    script_path = scratch_path(spark, "script")
    upkeep.save_catalog_script(
        spark, _build_populated_warehouse(spark, data_dir), database, script_path
    )
    return upkeep.restore_table(spark, script_path, database)


def warehouse_dedupe_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the daily table, keeping the latest row per route and date.

    Duplicates appended by reruns would be double-counted in every report. ``rows_removed`` is the
    number of duplicates dropped for each retained row.
    """
    history = read_table(spark, data_dir, "route_delay_history")
    return upkeep.compact(spark, scratch_warehouse(spark), history)


def warehouse_fill_route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing route names in stored rows.

    Existing names are preserved, so renaming a route does not alter historical rows.
    """
    history, routes = read_tables(spark, data_dir, "route_delay_history", "routes")
    return upkeep.fill_names(spark, routes, scratch_warehouse(spark), history)


def warehouse_retention(
    spark: SparkSession,
    data_dir: str,
    today: date = defaults.HISTORY_END,
    keep_days: int = 90,
) -> DataFrame:
    """Apply retention and return recent daily rows plus monthly rollups of expired rows.

    This bounds the size of the daily table, while the monthly archive preserves long-term trends.
    """
    warehouse = _build_populated_warehouse(spark, data_dir)
    return upkeep.apply_retention(
        spark, warehouse, today, keep_days, scratch_database()
    )
