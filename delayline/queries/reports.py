"""Standard reporting queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delayline.plans import reports, rollups
from delayline.queries import defaults
from delayline.queries.places import read_archived_windows
from delayline.sources.tables import read_table, read_tables


def daily_delays_last_7_days(
    spark: SparkSession, data_dir: str, today: date = defaults.HISTORY_END
) -> DataFrame:
    """Return the past week's daily route delays, sorted by date and delay descending.

    The range covers ``today`` and the seven preceding dates. Rows are returned as stored.
    """
    return reports.recent_delays(
        read_table(spark, data_dir, "route_delay_history"), today
    )


def top_delayed_routes_30_days(
    spark: SparkSession, data_dir: str, today: date = defaults.HISTORY_END
) -> DataFrame:
    """Return the five routes with the highest mean delay over the past 30 days.

    Stored days are weighted equally, and ties are broken by route id.
    """
    return reports.most_delayed_routes(
        read_table(spark, data_dir, "route_delay_history"), today
    )


def on_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of routes running within a minute of schedule, by date.

    Early routes count as on time; routes with a null mean do not.
    """
    return reports.on_time_by_date(read_table(spark, data_dir, "route_delay_history"))


def average_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide mean delay by date.

    Routes are weighted equally regardless of volume. Dates without rows are not filled in.
    """
    return reports.network_delay_by_date(
        read_table(spark, data_dir, "route_delay_history")
    )


def route_hour_heatmap(
    spark: SparkSession, data_dir: str, today: date = defaults.LAST_DATE
) -> DataFrame:
    """Aggregate delay by route and hour of day over the past week.

    This distinguishes peak-hour delays from all-day delays. Hours are in UTC.
    """
    return reports.hour_heatmap(
        rollups.hourly_delays(read_archived_windows(spark, data_dir)), today
    )


def agency_mode_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly delay and punctuality by agency and mode, with rollup totals.

    ``grain`` identifies each row's aggregation level: mode, agency or network.
    """
    return reports.monthly_scorecard(
        *read_tables(spark, data_dir, "route_delay_history", "routes")
    )


def local_day_route_delay(
    spark: SparkSession, data_dir: str, zone: str = defaults.LOCAL_ZONE
) -> DataFrame:
    """Aggregate route delay by calendar date in the given time zone.

    UTC midnight can fall in an agency's evening peak. Daylight saving transition days use their
    actual length.
    """
    return rollups.local_daily_delays(read_archived_windows(spark, data_dir), zone)
