"""Maintenance and audits of the daily table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline import schemas
from delayline.functions.columns import all_not_null
from delayline.operators.joins import lookup_join
from delayline.plans.timetable import first_record_per_key

_ROUTE_NAME_COLUMNS = schemas.ROUTE_NAMES.names


def latest_route_days(written_rows: DataFrame) -> DataFrame:
    """Deduplicate by route and date, keeping the latest ``written_at``, and count removed rows."""
    latest = F.max(F.struct("written_at", "avg_delay_seconds", *_ROUTE_NAME_COLUMNS))
    return (
        written_rows.groupBy("event_date", "route_id")
        .agg(latest.alias("latest"), (F.count("*") - 1).alias("rows_removed"))
        .select("event_date", "route_id", "latest.*", "rows_removed")
        .select(*schemas.DAILY.names, "rows_removed")
    )


def fill_missing_names(daily: DataFrame, routes: DataFrame) -> DataFrame:
    """Backfill all-null route names from the route's first record, and flag ``was_filled``."""
    route_names = first_record_per_key(routes, "route_id", *_ROUTE_NAME_COLUMNS)
    all_names_null = F.coalesce(*_ROUTE_NAME_COLUMNS).isNull()
    filled_columns = {
        name: F.when(all_names_null, F.col("listed")[name]).otherwise(F.col(name))
        for name in _ROUTE_NAME_COLUMNS
    }
    was_filled = all_names_null & F.coalesce(*filled_columns.values()).isNotNull()
    return (
        lookup_join(
            daily,
            route_names.select(
                "route_id", F.struct(*_ROUTE_NAME_COLUMNS).alias("listed")
            ),
            ["route_id"],
        )
        .withColumns({**filled_columns, "was_filled": was_filled})
        .select(*schemas.DAILY.names, "was_filled")
    )


def monthly_sums(daily: DataFrame) -> DataFrame:
    """Aggregate daily rows by month and route. Sums, unlike means, can be merged incrementally."""
    return daily.groupBy(
        F.trunc("event_date", "month").alias("period_start"), "route_id"
    ).agg(
        F.sum("avg_delay_seconds").alias("delay_sum"),
        F.count("*").alias("row_count"),
        F.count("avg_delay_seconds").alias("value_count"),
    )


def union_retention_tiers(daily: DataFrame, archive: DataFrame) -> DataFrame:
    """Union recent daily rows and archived monthly aggregates under a common schema."""
    recent = daily.select(
        F.lit("daily").alias("tier"),
        F.col("event_date").alias("period_start"),
        "route_id",
        "avg_delay_seconds",
        F.lit(1).cast("long").alias("row_count"),
        F.col("avg_delay_seconds").isNotNull().cast("long").alias("value_count"),
    )
    monthly = archive.groupBy(
        F.lit("monthly").alias("tier"), "period_start", "route_id"
    ).agg(
        F.try_divide(F.sum("delay_sum"), F.sum("value_count")).alias(
            "avg_delay_seconds"
        ),
        F.sum("row_count").alias("row_count"),
        F.sum("value_count").alias("value_count"),
    )
    return recent.unionByName(monthly)


def find_route_date_gaps(daily: DataFrame) -> DataFrame:
    """Find the missing date ranges between each route's first and last date.

    ``empty_days`` counts dates with no rows in the whole table, which suggests a missed nightly job
    rather than a route that didn't run. Both windows hold at most one row per calendar date.
    """
    stored_dates = (
        daily.select("event_date")
        .distinct()
        .withColumn("date_no", F.row_number().over(Window.orderBy("event_date")))
    )
    route_window = Window.partitionBy("route_id").orderBy("event_date")
    previous_date = F.lag("event_date").over(route_window)
    elapsed_days = F.datediff("event_date", previous_date)
    elapsed_stored_days = F.col("date_no") - F.lag("date_no").over(route_window)
    return (
        daily.filter(all_not_null("route_id", "avg_delay_seconds"))
        .select("route_id", "event_date")
        .distinct()
        .join(stored_dates, "event_date")
        .select(
            "route_id",
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub("event_date", 1).alias("gap_end"),
            (elapsed_days - 1).alias("missing_days"),
            (elapsed_days - elapsed_stored_days).alias("empty_days"),
        )
        .filter(F.col("missing_days") > 0)
    )


def reconcile(
    daily: DataFrame, expected: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare the daily table with ``expected`` and count routes by status for each expected date.

    A route is "missing" if absent from the table, "extra" if only in the table, "stale" if any
    stored mean differs by more than ``tolerance`` seconds, and "matching" otherwise.
    """
    delay = F.col("avg_delay_seconds")
    group_keys = ["event_date", "route_id"]
    stored_rows = daily.select(
        *group_keys, delay.alias("stored"), F.lit(True).alias("is_stored")
    )
    expected_rows = expected.select(
        *group_keys, delay.alias("wanted"), F.lit(False).alias("is_stored")
    )
    expected_mean = F.max("wanted")
    drift = F.greatest(F.max("stored") - expected_mean, expected_mean - F.min("stored"))
    expected_value_count = F.when(
        expected_mean.isNotNull(), F.count_if("is_stored")
    ).otherwise(0)
    status = (
        F.when(~F.bool_or("is_stored"), "missing")
        .when(F.bool_and("is_stored"), "extra")
        .when(
            (F.count("stored") != expected_value_count) | (drift > tolerance), "stale"
        )
        .otherwise("matching")
    )
    statuses = ("matching", "stale", "missing", "extra")
    return (
        stored_rows.unionByName(expected_rows, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(status.alias("state"), drift.alias("drift"))
        .groupBy("event_date")
        .agg(
            *(
                F.count_if(F.col("state") == name).alias(f"{name}_routes")
                for name in statuses
            ),
            F.max("drift").alias("max_drift_seconds"),
        )
        .filter(
            F.col("matching_routes") + F.col("stale_routes") + F.col("missing_routes")
            > 0
        )
    )
