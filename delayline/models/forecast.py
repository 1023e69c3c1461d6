"""Forecast each route's daily delay as its day-of-week seasonal component plus recent drift.

Both components are medians, since isolated disrupted days are poor predictors of the next week.
They are computed per route from one value per calendar date.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline.plans.history import daily_means
from delayline.sources.scratch import materialize

log = logging.getLogger(__name__)


def forecast(
    daily_delays: DataFrame,
    last_day: date,
    horizon: int = 7,
    min_days: int = 28,
    recent_days: int = 14,
) -> DataFrame:
    """Compute ``forecast_delay`` for the dates after ``last_day`` from daily delays up to that day.

    Routes need at least ``min_days`` observations. ``mean_delay``, the route mean, is the baseline.
    """
    route_window = Window.partitionBy("route_id")
    weekday = F.weekday("event_date")
    delay = F.col("day_delay")
    weekday_medians = F.array(
        *(F.max(F.when(weekday == day, F.col("usual"))) for day in range(7))
    )
    recent_residual = F.when(F.col("recency") <= recent_days, delay - F.col("usual"))
    seasonal_delay = F.coalesce(
        F.col("usual")[F.weekday("forecast_date")], F.col("median_delay")
    )
    return (
        daily_delays.filter(F.col("event_date") <= last_day)
        .withColumn(
            "recency", F.row_number().over(route_window.orderBy(F.desc("event_date")))
        )
        .withColumn(
            "usual", F.median(delay).over(Window.partitionBy("route_id", weekday))
        )
        .groupBy("route_id")
        .agg(
            F.count("*").alias("day_count"),
            F.avg(delay).alias("mean_delay"),
            F.median(delay).alias("median_delay"),
            F.median(recent_residual).alias("drift"),
            weekday_medians.alias("usual"),
        )
        .filter(F.col("day_count") >= min_days)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("forecast_date", F.date_add(F.lit(last_day), "ahead"))
        .withColumn("forecast_delay", seasonal_delay + F.col("drift"))
        .select("route_id", "forecast_date", "forecast_delay", "mean_delay")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of the route-mean baseline."""
    return forecasts.agg(
        F.avg(F.abs(F.col("forecast_delay") - F.col("actual_delay"))).alias(
            "model_mae"
        ),
        F.avg(F.abs(F.col("mean_delay") - F.col("actual_delay"))).alias("baseline_mae"),
    )


def forecast_routes(daily: DataFrame, last_day: date, horizon: int = 7) -> DataFrame:
    """Forecast the dates after ``last_day`` and join ``actual_delay`` where it is available."""
    daily_delays = daily_means(daily)
    holdout = daily_delays.filter(F.col("event_date") > last_day)
    actuals = holdout.toDF("route_id", "forecast_date", "actual_delay")
    forecasts = materialize(
        forecast(daily_delays, last_day, horizon).join(
            actuals, ["route_id", "forecast_date"], "left"
        ),
        "forecasts",
    )
    log.info(
        "Forecast MAE: model %s s, baseline %s s", *forecast_errors(forecasts).first()
    )
    return forecasts.drop("mean_delay")
