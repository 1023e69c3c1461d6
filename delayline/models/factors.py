"""Estimate the seconds of delay added by peak hours, weekends and elapsed trip time."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayline import schemas
from delayline.functions.columns import all_not_null
from delayline.functions.times import MINUTE, midnight_epoch, service_date
from delayline.models.features import calendar_features, filter_valid_events
from delayline.plans.runs import RUN_KEY
from delayline.sources.tables import empty_dataframe

_FACTORS_SCHEMA = schemas.build_struct(
    term=schemas.TEXT, coefficient=schemas.DOUBLE, example_count=schemas.LONG
)


def fit_delay_factors(events: DataFrame) -> DataFrame:
    """Fit an ordinary least squares coefficient for each term, using each prediction as an example.

    Predictions are grouped by run and calendar features. Only time varies within a group, so its
    count, means and co-moments are sufficient statistics. Spark aggregates these into the normal
    equations, and only that small system is solved on the driver.
    """
    epoch = F.col("poll_epoch")
    second = F.col("second")
    indicators = {"intercept": F.lit(1.0), **calendar_features(epoch)}
    terms = [*indicators, "minutes_under_way"]
    run_start = F.min("first_second").over(Window.partitionBy(*RUN_KEY))
    group_stats = (
        filter_valid_events(events)
        .filter(all_not_null("trip_id"))
        .withColumns({**indicators, "service_date": service_date(epoch)})
        .withColumn("second", epoch - midnight_epoch(F.col("service_date")))
        .groupBy(*RUN_KEY, *indicators)
        .agg(
            F.count("*").alias("examples"),
            F.min(second).alias("first_second"),
            F.avg(second).alias("mean_second"),
            F.avg("delay_seconds").alias("delay"),
            F.var_pop(second / MINUTE).alias("time_variance"),
            F.covar_pop(second / MINUTE, "delay_seconds").alias("time_covariance"),
        )
        .withColumn("minutes_under_way", (F.col("mean_second") - run_start) / MINUTE)
    )
    example_count, gram, moments = group_stats.agg(
        F.sum("examples"),
        F.array(*(F.array(*(_product_sum(a, b) for b in terms)) for a in terms)),
        F.array(*(_product_sum(term, "delay") for term in terms)),
    ).first()
    if not example_count:
        return empty_dataframe(events.sparkSession, _FACTORS_SCHEMA)
    coefficients = _solve_normal_equations(np.array(gram), np.array(moments))
    table = pa.table(
        [terms, coefficients, [example_count] * len(terms)], names=_FACTORS_SCHEMA.names
    )
    return events.sparkSession.createDataFrame(table)


def _product_sum(left: str, right: str) -> Column:
    """Sum the product of two variables over all examples, using the per-group statistics."""
    group_covariance = {
        ("minutes_under_way", "minutes_under_way"): F.col("time_variance"),
        ("minutes_under_way", "delay"): F.col("time_covariance"),
    }.get((left, right), 0)
    return F.sum(F.col("examples") * (F.col(left) * F.col(right) + group_covariance))


def _solve_normal_equations(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve the normal equations, handling all-zero and collinear terms."""
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(gram / np.outer(scale, scale), moments / scale, rcond=1e-12)[0]
        / scale
    )
