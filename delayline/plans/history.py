"""Time series analysis of each route's daily delay.

All analyses start from ``daily_means``, which returns one row per route and calendar date. Window
partitions by route therefore stay small regardless of the input row count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.delays import ON_TIME_SECONDS
from delayline.functions.times import week_start
from delayline.operators.correlation import correlation_matrix
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import Ordering, scan, sum_before
from delayline.plans.timetable import first_record_per_key
from delayline.sources.scratch import materialize

# A baseline with a lower standard deviation is treated as constant and yields no anomalies.
_MIN_STDDEV = 0.001
_RANK_DECIMALS = 6


def daily_means(daily: DataFrame) -> DataFrame:
    """Average the stored rows into one ``day_delay`` per route and date."""
    delay = F.col("avg_delay_seconds")
    # Use the exact value if all rows are equal, as averaging could add floating-point error.
    mean = F.when(F.min(delay) == F.max(delay), F.min(delay)).otherwise(F.avg(delay))
    return (
        daily.filter(all_not_null("route_id", "avg_delay_seconds"))
        .groupBy("route_id", "event_date")
        .agg(mean.alias("day_delay"))
    )


def _route_date_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-route range window with bounds in calendar days relative to the current row."""
    window = Window.partitionBy("route_id").orderBy(F.unix_date("event_date"))
    return window.rangeBetween(start_offset, end_offset)


def rolling_means(
    daily_delays: DataFrame, lookback_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Add a rolling mean and count of daily delays over each lookback plus the current date."""
    columns = {}
    for days in lookback_days:
        columns[f"avg_delay_{days}d"] = F.avg("day_delay").over(
            _route_date_window(-days, 0)
        )
        columns[f"days_{days}d"] = F.count("day_delay").over(
            _route_date_window(-days, 0)
        )
    return daily_delays.withColumns(columns)


def weekly_ranks(daily_delays: DataFrame) -> DataFrame:
    """Rank routes by mean delay within each week, adding the previous week's delay and rank.

    Each week contains every route, so ranks are computed from route counts per distinct mean, in
    one-second blocks, to avoid sorting the whole week in a single task.
    """
    # Materialize because the means are a join key and recomputing them could round differently.
    weekly_means = materialize(
        daily_delays.groupBy(
            week_start(F.col("event_date")).alias("week_start"), "route_id"
        )
        .agg(F.avg("day_delay").alias("avg_delay_seconds"))
        .withColumn("earliness", -F.round("avg_delay_seconds", _RANK_DECIMALS)),
        "weekly-means",
    )
    ranks = scan(
        weekly_means.groupBy("week_start", "earliness").agg(
            F.count("*").alias("routes")
        ),
        Ordering(["week_start"], ["earliness"], [F.floor("earliness")]),
        later_routes=sum_before("routes"),
    ).withColumn("delay_rank", F.col("later_routes") + 1)
    previous_week = (
        Window.partitionBy("route_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return lookup_join(weekly_means, ranks, ["week_start", "earliness"]).select(
        "week_start",
        "route_id",
        "avg_delay_seconds",
        "delay_rank",
        F.max("avg_delay_seconds").over(previous_week).alias("previous_delay"),
        F.max("delay_rank").over(previous_week).alias("previous_rank"),
    )


def find_late_streaks(
    daily_delays: DataFrame, threshold: float = ON_TIME_SECONDS, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive dates on which a route's delay exceeded the threshold."""
    row_number = F.row_number().over(
        Window.partitionBy("route_id").orderBy("event_date")
    )
    return (
        daily_delays.filter(F.col("day_delay") > threshold)
        .withColumn("streak", F.unix_date("event_date") - row_number)
        .groupBy("route_id", "streak")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.avg("day_delay").alias("avg_delay_seconds"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("streak")
    )


def detect_anomalies(
    daily_delays: DataFrame,
    lookback_days: int = 30,
    min_days: int = 10,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Find days more than ``z_threshold`` standard deviations from the route's trailing mean."""
    baseline_window = _route_date_window(-lookback_days, -1)
    deviation = F.col("day_delay") - F.col("baseline_mean")
    return (
        daily_delays.withColumns(
            {
                "baseline_days": F.count("day_delay").over(baseline_window),
                "baseline_mean": F.avg("day_delay").over(baseline_window),
                "baseline_stddev": F.stddev_samp("day_delay").over(baseline_window),
            }
        )
        .withColumn("z_score", F.try_divide(deviation, F.col("baseline_stddev")))
        .filter(
            (F.col("baseline_days") >= min_days)
            & (F.col("baseline_stddev") > _MIN_STDDEV)
        )
        .filter(F.abs("z_score") > z_threshold)
    )


def agency_correlations(
    daily_delays: DataFrame, routes: DataFrame, min_days: int = 30
) -> DataFrame:
    """Correlate daily delays between an agency's routes that share at least ``min_days`` dates."""
    agencies = first_record_per_key(routes, "route_id", "agency_id").filter(
        all_not_null("agency_id")
    )
    observations = daily_delays.join(agencies, "route_id").select(
        F.col("agency_id").alias("group"),
        F.col("route_id").alias("series"),
        F.unix_date("event_date").alias("day"),
        F.col("day_delay").alias("value"),
    )
    return correlation_matrix(observations, min_days).withColumnsRenamed(
        {"group": "agency_id", "series_a": "route_a", "series_b": "route_b"}
    )


def fit_trend_lines(daily_delays: DataFrame, as_of: date) -> DataFrame:
    """Fit a least-squares line per route and return its slope and fitted value on ``as_of``."""
    day_offset = F.datediff("event_date", F.lit(as_of))
    return (
        daily_delays.groupBy("route_id")
        .agg(
            F.count("*").alias("day_count"),
            F.regr_slope("day_delay", day_offset).alias("slope_per_day"),
            F.regr_intercept("day_delay", day_offset).alias("fitted_delay"),
        )
        .filter(F.col("day_count") >= 2)
    )
