"""Time series queries on each route's daily delay."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delayline.plans import history
from delayline.queries import defaults
from delayline.sources.tables import read_table


def _read_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_means(read_table(spark, data_dir, "route_delay_history"))


def route_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's 7-day and 30-day rolling mean delay for every date.

    The windows match those of the recurring reports. Dates without a value are skipped, and the
    counts give the number of dates with one.
    """
    return history.rolling_means(_read_daily_means(spark, data_dir))


def weekly_route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by weekly mean delay, including each route's rank in the previous week.

    Weeks start on Monday, rank 1 is the most delayed route, and ties share a rank.
    """
    return history.weekly_ranks(_read_daily_means(spark, data_dir))


def late_route_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that were late on three or more consecutive days.

    A streak suggests a persistent cause such as roadworks. A date without a value ends the streak.
    """
    return history.find_late_streaks(_read_daily_means(spark, data_dir))


def route_delay_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a route's delay was an outlier relative to its previous 30 days.

    Outliers differ by over three standard deviations, so consistent lateness is not flagged.
    """
    return history.detect_anomalies(_read_daily_means(spark, data_dir))


def route_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily delay between routes of the same agency.

    Routes with correlated delays probably share a cause. Each pair needs at least 30 dates in
    common.
    """
    routes = read_table(spark, data_dir, "routes")
    return history.agency_correlations(_read_daily_means(spark, data_dir), routes)


def route_delay_trend_fit(
    spark: SparkSession, data_dir: str, as_of: date = defaults.HISTORY_END
) -> DataFrame:
    """Fit a linear trend to each route's daily delay.

    The result includes the least-squares slope in seconds per day and the fitted value on
    ``as_of``.
    """
    return history.fit_trend_lines(_read_daily_means(spark, data_dir), as_of)
