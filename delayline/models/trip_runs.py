"""Trip run models: end-delay regression and late-run classification.

Both are linear models over calendar features and target encodings of the run's route and trip.
There can be millions of routes and trips, so their statistics are joined from a table rather than
learned as coefficients. A saved model is a directory containing that table, the fitted Spark ML
model and its held-out metrics.
"""

import logging
from abc import ABC, abstractmethod
from datetime import date
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.delays import ON_TIME_SECONDS
from delayline.models import features
from delayline.operators.ordered import Ordering, scan, sum_before
from delayline.plans.runs import trip_runs
from delayline.sources import files
from delayline.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

# L2 regularization keeps the fit well-defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-3
# Floating-point sums depend on summation order; rounding makes results reproducible.
_DECIMALS = 6


class RunModel(ABC):
    """Base class for trip run models persisted at ``path``."""

    def __init__(self, path: str):
        self._records = files.join(path, "track_records")
        self._fitted = files.join(path, "fitted")

    @abstractmethod
    def _label(self) -> Column:
        """Return the label expression."""

    @abstractmethod
    def _estimator(self):
        """Return the unfitted Spark ML estimator."""

    @abstractmethod
    def _estimate(self, examples: DataFrame) -> DataFrame:
        """Add the saved model's prediction as the ``estimate`` column."""

    def _own_features(self) -> list[Column]:
        return []

    def _examples(self, runs: DataFrame, own_target: Column | None) -> DataFrame:
        target_stats = runs.sparkSession.read.parquet(self._records)
        global_mean = target_stats.agg(F.sum("total") / F.sum("runs")).first()[0]
        feature_cols = [
            *(F.col(f"{level}_record") for level in features.TARGET_ENCODING_LEVELS),
            *features.calendar_features(F.col("first_epoch")).values(),
            *self._own_features(),
        ]
        encoded = features.with_target_encoding(
            runs, target_stats, global_mean, own_target
        )
        return encoded.withColumn("features", array_to_vector(F.array(*feature_cols)))

    def train(self, runs: DataFrame) -> None:
        """Fit and save the model. If ``runs`` is empty, only write the empty statistics table."""
        features.compute_target_stats(runs, self._label()).write.parquet(self._records)
        if runs.isEmpty():
            return
        labelled = self._examples(runs, self._label()).withColumn(
            "label", self._label()
        )
        with cached(labelled.select("features", "label")) as examples:
            self._estimator().fit(examples).save(self._fitted)

    def _with_estimate(self, runs: DataFrame, untrained: float) -> DataFrame:
        spark = runs.sparkSession
        if (
            not files.exists(spark, self._fitted)
            and spark.read.parquet(self._records).isEmpty()
        ):
            return runs.withColumn("estimate", F.lit(untrained))
        return self._estimate(self._examples(runs, own_target=None))


class EndDelayModel(RunModel):
    """Predicts a run's end delay from the data available at its first poll."""

    def _label(self) -> Column:
        return F.col("end_delay") - F.col("start_delay")

    def _own_features(self) -> list[Column]:
        return [F.col("start_delay")]

    def _estimator(self):
        return LinearRegression(solver="normal", regParam=_RIDGE_PENALTY)

    def _estimate(self, examples: DataFrame) -> DataFrame:
        model = LinearRegressionModel.load(self._fitted)
        return model.transform(examples).withColumnRenamed("prediction", "estimate")

    def predict(self, runs: DataFrame) -> DataFrame:
        """Return each run with its ``predicted_delay``."""
        predicted_delay = F.round(F.col("start_delay") + F.col("estimate"), _DECIMALS)
        return (
            self._with_estimate(runs, untrained=0.0)
            .withColumn("predicted_delay", predicted_delay)
            .select(
                "service_date", "trip_id", "start_delay", "end_delay", "predicted_delay"
            )
        )


class LateRunModel(RunModel):
    """Predicts the probability that a run is late on average, before it reports any delay."""

    def _label(self) -> Column:
        return (F.col("mean_delay") > ON_TIME_SECONDS).cast("double")

    def _estimator(self):
        return LogisticRegression(regParam=_RIDGE_PENALTY)

    def _estimate(self, examples: DataFrame) -> DataFrame:
        model = LogisticRegressionModel.load(self._fitted)
        return model.transform(examples).withColumn(
            "estimate", vector_to_array("probability")[1]
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Return each run with its predicted ``late_probability`` and actual ``is_late`` label."""
        return self._with_estimate(runs, untrained=0.5).select(
            "service_date",
            "trip_id",
            self._label().cast("boolean").alias("is_late"),
            F.round("estimate", _DECIMALS).alias("late_probability"),
        )


def end_delay_errors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that predicts the start delay."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("end_delay"), 2)))

    return predictions.agg(
        rmse("predicted_delay").alias("model_rmse"),
        rmse("start_delay").alias("baseline_rmse"),
    )


def area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a late run scores higher than an on-time run.

    Ties in ``late_probability`` count as half, so random guessing gives 0.5. The result is null
    unless both classes are present.
    """
    positives = F.col("late")
    negatives = F.col("punctual")
    counts = predictions.groupBy("late_probability").agg(
        F.count_if("is_late").alias("late"),
        F.count_if(~F.col("is_late")).alias("punctual"),
    )
    ordering = Ordering(
        [], ["late_probability"], [F.floor(F.col("late_probability") * 100)]
    )
    u_statistic = F.sum(positives * (F.col("punctual_below") + negatives / 2))
    return scan(counts, ordering, punctual_below=sum_before("punctual")).agg(
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_area")
    )


def _train_and_test(
    model: EndDelayModel | LateRunModel, events: DataFrame, test_from: date
) -> DataFrame:
    runs = materialize(trip_runs(features.filter_valid_events(events)), "runs")
    is_test = F.col("service_date") >= test_from
    model.train(runs.filter(~is_test))
    return materialize(model.predict(runs.filter(is_test)), "predictions")


def _report_metrics(metrics: DataFrame, destination: str) -> None:
    """Save a single row of held-out metrics alongside the model and log it."""
    path = files.join(destination, "evaluation")
    metrics.write.json(path)
    saved_metrics = metrics.sparkSession.read.schema(metrics.schema).json(path)
    log.info("Held-out scores of %s: %s", destination, saved_metrics.first().asDict())


def train_end_delay(
    trip_updates: DataFrame, destination: str, test_from: date
) -> DataFrame:
    """Train and save the end-delay model; return its predictions for the held-out dates."""
    predictions = _train_and_test(EndDelayModel(destination), trip_updates, test_from)
    _report_metrics(end_delay_errors(predictions), destination)
    return predictions


def train_late_runs(
    trip_updates: DataFrame, destination: str, test_from: date
) -> DataFrame:
    """Train and save the late-run classifier; return its predictions for the held-out dates."""
    predictions = _train_and_test(LateRunModel(destination), trip_updates, test_from)
    _report_metrics(area_under_roc(predictions), destination)
    return predictions


def score_runs(
    trip_updates: DataFrame, kind: Literal["end-delay", "late-runs"], model: str
) -> DataFrame:
    """Score the runs in new events with a saved model."""
    saved_model = {"end-delay": EndDelayModel, "late-runs": LateRunModel}[kind](model)
    return saved_model.predict(trip_runs(features.filter_valid_events(trip_updates)))
