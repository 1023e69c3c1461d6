"""Model queries. Predictive models are trained on earlier dates and evaluated on later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delayline.models.factors import fit_delay_factors
from delayline.models.forecast import forecast_routes
from delayline.models.trip_runs import train_end_delay, train_late_runs
from delayline.models.weekly_patterns import cluster_routes
from delayline.queries import defaults
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import read_table


def trip_end_delay_model(
    spark: SparkSession, data_dir: str, test_from: date = defaults.FIRST_TEST_RUN_DATE
) -> DataFrame:
    """Predict each run's final delay as of its first report.

    The model is saved and evaluated against a naive baseline in which the initial delay persists.
    """
    events = read_table(spark, data_dir, "trip_updates")
    return train_end_delay(events, scratch_path(spark, "model"), test_from)


def late_trip_classifier(
    spark: SparkSession, data_dir: str, test_from: date = defaults.FIRST_TEST_RUN_DATE
) -> DataFrame:
    """Predict the probability that each run will be late, before it reports a delay.

    The features are the time of day and the history of the trip and its route, so the model can
    warn before departure.
    """
    events = read_table(spark, data_dir, "trip_updates")
    return train_late_runs(events, scratch_path(spark, "model"), test_from)


def delay_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the seconds of delay attributable to peak hours, weekends and each minute of travel.

    A single least-squares fit over all predictions separates effects that a simple comparison of
    means would confound.
    """
    return fit_delay_factors(read_table(spark, data_dir, "trip_updates"))


def route_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    last_day: date = defaults.LAST_FORECAST_TRAINING_DATE,
) -> DataFrame:
    """Return each route's forecast and actual delay for the week after ``last_day``.

    Training uses only dates before that week. Routes with under 28 days of history get no forecast.
    """
    return forecast_routes(read_table(spark, data_dir, "route_delay_history"), last_day)


def route_weekday_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by their day-of-week delay profile.

    Each profile is centred first, so commuter and weekend routes cluster by pattern regardless of
    their overall delay.
    """
    history = read_table(spark, data_dir, "route_delay_history")
    return cluster_routes(history, scratch_path(spark, "weekly-patterns"))
