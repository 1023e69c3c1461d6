"""Standard reports over the warehouse tables.

Rows are not deduplicated: a route-day that was written twice counts twice. "The last n days" means
today and the n preceding dates. The date filter enables partition pruning.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayline import schemas
from delayline.functions.delays import ON_TIME_SECONDS, on_time_rate
from delayline.functions.times import utc_today
from delayline.operators.joins import lookup_join
from delayline.plans.timetable import first_record_per_key

_ROW_ORDER = ["event_date", "route_id", "avg_delay_seconds", *schemas.ROUTE_NAMES.names]


def _filter_recent_days(df: DataFrame, today: date | None, days: int) -> DataFrame:
    return df.filter(F.col("event_date") >= (today or utc_today()) - timedelta(days))


def recent_delays(
    daily: DataFrame, today: date | None = None, days: int = 7
) -> DataFrame:
    """Return daily mean delays per route for the last ``days`` days, newest and highest first."""
    return (
        _filter_recent_days(daily, today, days)
        .select("event_date", "route_id", "avg_delay_seconds")
        .orderBy(F.desc("event_date"), F.desc("avg_delay_seconds"), "route_id")
    )


def most_delayed_routes(
    daily: DataFrame, today: date | None = None, days: int = 30, count: int = 5
) -> DataFrame:
    """Return the top ``count`` routes by average daily mean delay over the last ``days`` days."""
    avg_column = f"avg_delay_{days}d"
    return (
        _filter_recent_days(daily, today, days)
        .groupBy("route_id")
        .agg(F.avg("avg_delay_seconds").alias(avg_column))
        .orderBy(F.desc(avg_column), "route_id")
        .limit(count)
    )


def on_time_by_date(daily: DataFrame, threshold: float = ON_TIME_SECONDS) -> DataFrame:
    """Return the fraction of routes per date whose mean delay is at most ``threshold``."""
    rate = on_time_rate(F.col("avg_delay_seconds"), threshold).alias("on_time_rate")
    return daily.groupBy("event_date").agg(rate).orderBy("event_date")


def network_delay_by_date(daily: DataFrame) -> DataFrame:
    """Return the mean delay across all routes for each date."""
    avg_delay = F.avg("avg_delay_seconds").alias("avg_delay_seconds")
    return daily.groupBy("event_date").agg(avg_delay).orderBy("event_date")


def hour_heatmap(
    hourly: DataFrame, today: date | None = None, days: int = 7
) -> DataFrame:
    """Return the mean delay per route and UTC hour of day over the last ``days`` days."""
    return (
        _filter_recent_days(hourly, today, days)
        .filter(F.col("avg_delay_seconds").isNotNull())
        .groupBy("route_id", "hour_of_day")
        .agg(
            F.avg("avg_delay_seconds").alias("avg_delay"),
            F.count("*").alias("day_count"),
        )
        .orderBy("route_id", "hour_of_day")
    )


def monthly_scorecard(daily: DataFrame, routes: DataFrame) -> DataFrame:
    """Return monthly delay and on-time rate by agency and mode, with agency and network totals."""
    route_attributes = first_record_per_key(
        routes, "route_id", "agency_id", "route_type"
    )
    dimensions = ["month_start", "agency_id", "route_type"]
    grain = (
        F.when(F.grouping("agency_id") == 1, "network")
        .when(F.grouping("route_type") == 1, "agency")
        .otherwise("mode")
    )
    return (
        lookup_join(daily, route_attributes, ["route_id"])
        .withColumn("month_start", F.trunc("event_date", "month"))
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("row_count"),
            F.avg("avg_delay_seconds").alias("avg_delay_seconds"),
            on_time_rate(F.col("avg_delay_seconds")).alias("on_time_rate"),
        )
        .select(
            dimensions[0],
            "grain",
            *dimensions[1:],
            "row_count",
            "avg_delay_seconds",
            "on_time_rate",
        )
    )


def table_size(daily: DataFrame) -> DataFrame:
    """Count the table's records and the files that contain them."""
    return daily.select(F.input_file_name().alias("file")).agg(
        F.count("*").alias("total_records"),
        F.count_distinct("file").alias("file_count"),
    )


def first_and_last_rows(
    daily: DataFrame, total_records: int, count: int = 5
) -> DataFrame:
    """Return the first and last ``count`` rows by date and route, numbered, without a full sort."""
    total = F.lit(total_records).cast("long")

    def take_rows(side: str, order: list[Column], row_no: Column) -> DataFrame:
        return (
            daily.orderBy(*order)
            .limit(count)
            .withColumn("side", F.lit(side))
            .withColumn(
                "place", F.row_number().over(Window.partitionBy("side").orderBy(*order))
            )
            .select("side", row_no.cast("long").alias("row_no"), *schemas.DAILY.names)
        )

    head = take_rows("head", [F.asc(name) for name in _ROW_ORDER], F.col("place"))
    tail = take_rows(
        "tail", [F.desc(name) for name in _ROW_ORDER], total - F.col("place") + 1
    )
    return (
        head.unionByName(tail)
        .withColumn("total_records", total)
        .orderBy("side", "row_no")
    )
