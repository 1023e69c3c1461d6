"""Tests for model accuracy on held-out dates, data leakage and degenerate inputs."""

from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayline import schemas
from delayline.models import trip_runs
from delayline.models.factors import fit_delay_factors
from delayline.models.forecast import forecast_routes
from delayline.models.weekly_patterns import cluster_routes
from delayline.queries import models
from delayline.sources.tables import read_table
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, read_rows

TEST_FROM = date(2024, 3, 11)
TRAINERS = [trip_runs.train_end_delay, trip_runs.train_late_runs]


def columns(df, *names: str) -> np.ndarray:
    return np.array(collect_rows(df, *names), float).T


def test_end_delay_model_beats_start_delay_baseline(spark, sample_dir):
    result_df = models.trip_end_delay_model(spark, sample_dir)
    start_delay, end_delay, predicted = columns(
        result_df, "start_delay", "end_delay", "predicted_delay"
    )
    assert len(end_delay) >= 300
    assert np.linalg.norm(predicted - end_delay) <= 0.9 * np.linalg.norm(
        start_delay - end_delay
    )


def test_late_trip_classifier_meets_auc_threshold(spark, sample_dir):
    result_df = models.late_trip_classifier(spark, sample_dir)
    is_late, probability = columns(result_df, "is_late", "late_probability")
    auc = (
        np.mean(
            np.sign(probability[is_late == 1][:, None] - probability[is_late == 0]) + 1
        )
        / 2
    )
    assert auc >= 0.68
    assert_rows(trip_runs.area_under_roc(result_df), [(auc,)])


def make_run_events(day: int, trip: str, route: str | None, *delays: int) -> list[dict]:
    start_epoch = MIDNIGHT + day * 86400 + 8 * 3600
    ids = {"trip_id": trip, "route_id": route}
    return [
        {**ids, "poll_epoch": start_epoch + 30 * poll, "delay_seconds": delay}
        for poll, delay in enumerate(delays)
    ]


@pytest.mark.parametrize("train", TRAINERS)
def test_held_out_end_delays_do_not_leak_into_predictions(table, tmp_path, train):
    def train_and_predict(end_delay: int) -> list[tuple]:
        events = []
        for day in range(5):
            events += make_run_events(day, "slow", "A", day, 300) + make_run_events(
                day, "fast", "B", 5, day
            )
        for trip, route in (
            ("slow", "A"),
            ("fast", "B"),
            ("new", "A"),
            ("stray", None),
        ):
            events += make_run_events(7, trip, route, 10, end_delay)
        result_df = train(
            table("trip_updates", events), str(tmp_path / str(end_delay)), TEST_FROM
        )
        return collect_rows(result_df, "trip_id", result_df.columns[-1])

    predicted = dict(train_and_predict(0))
    assert predicted["slow"] > predicted["new"] > predicted["stray"] > predicted["fast"]
    assert dict(train_and_predict(3000)) == predicted


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize("training_days", [0, 1, 3])
def test_handles_small_or_constant_training_sets(table, tmp_path, train, training_days):
    events = [
        e
        for day in (*range(training_days), 7)
        for e in make_run_events(day, "t", "A", 0, 0)
    ]
    (row,) = collect_rows(
        train(table("trip_updates", events), str(tmp_path), TEST_FROM)
    )
    assert 0 <= row[-1] <= 0.5


@pytest.mark.parametrize("kind, train", list(zip(["end-delay", "late-runs"], TRAINERS)))
def test_saved_model_reproduces_predictions(spark, awkward_dir, tmp_path, kind, train):
    events_df = read_table(spark, awkward_dir, "trip_updates")
    holdout_predictions = collect_rows(train(events_df, str(tmp_path), TEST_FROM))
    assert (
        holdout_predictions
        and np.isfinite([row[-1] for row in holdout_predictions]).all()
    )
    assert spark.read.json(str(tmp_path / "evaluation")).count() == 1
    scored_df = trip_runs.score_runs(events_df, kind, str(tmp_path))
    assert_rows(
        scored_df.where(F.col("service_date") >= TEST_FROM), holdout_predictions
    )


def test_factors_match_local_least_squares_fit(spark, data_dir):
    runs = defaultdict(list)
    for event in read_rows(data_dir, "trip_updates"):
        delay = event["delay_seconds"]
        poll_time = datetime.fromtimestamp(event["poll_epoch"], UTC)
        if None not in (event["trip_id"], delay) and abs(delay) <= 3600:
            runs[event["trip_id"], (poll_time - timedelta(hours=3)).date()].append(
                (poll_time, delay)
            )
    features, delays = [], []
    for (_, day), reports in runs.items():
        start_time = min(reports)[0]
        for poll_time, delay in reports:
            peak_flags = [7 <= poll_time.hour <= 9, 16 <= poll_time.hour <= 18]
            features.append(
                [
                    1,
                    *peak_flags,
                    day.weekday() >= 5,
                    (poll_time - start_time).total_seconds() / 60,
                ]
            )
            delays.append(delay)
    expected = np.linalg.lstsq(
        np.array(features, float), np.array(delays, float), rcond=None
    )[0]
    result_df = models.delay_factor_regression(spark, data_dir)
    coefficients, counts = columns(result_df, "coefficient", "example_count")
    assert coefficients == pytest.approx(expected) and set(counts) == {len(delays)}


def test_factors_handle_all_zero_and_collinear_features(table):
    result_df = fit_delay_factors(
        table("trip_updates", make_run_events(0, "t", "A", 10, 13, 16))
    )
    coefficients = dict(collect_rows(result_df, "term", "coefficient"))
    assert coefficients["intercept"] + coefficients["morning_peak"] == pytest.approx(10)
    assert (
        coefficients["minutes_under_way"],
        coefficients["weekend"],
    ) == pytest.approx((6, 0))


def test_forecast_beats_route_mean_baseline_without_leakage(spark, sample_dir):
    cutoff_date = date(2024, 2, 27)
    history_df = read_table(spark, sample_dir, "route_delay_history")
    train_df = history_df.where(F.col("event_date") <= cutoff_date)
    baseline_df = train_df.groupBy("route_id").agg(
        F.avg("avg_delay_seconds").alias("mean")
    )
    result_df = models.route_delay_forecast(spark, sample_dir)
    predicted, baseline, actual = columns(
        result_df.join(baseline_df, "route_id"),
        "forecast_delay",
        "mean",
        "actual_delay",
    )
    assert np.nanmean(abs(predicted - actual)) <= 0.6 * np.nanmean(
        abs(baseline - actual)
    )
    train_only_forecast_df = forecast_routes(train_df, cutoff_date)
    assert_rows(
        train_only_forecast_df.drop("actual_delay"),
        collect_rows(result_df.drop("actual_delay")),
    )


def test_forecast_covers_unseen_weekdays_and_skips_short_histories(table):
    sunday = date(2024, 3, 3)
    workdays = [
        day
        for days_ago in range(42)
        if (day := sunday - timedelta(days_ago)).weekday() < 5
    ]
    rows = [
        {
            "route_id": route,
            "event_date": day,
            "avg_delay_seconds": 10.0 * day.weekday(),
        }
        for route, count in (("long", 28), ("short", 27), ("short", 27), (None, 30))
        for day in workdays[:count]
    ]
    expected_delays = [0.0, 10.0, 20.0, 30.0, 40.0, 20.0, 20.0]
    assert_rows(
        forecast_routes(table("route_delay_history", rows), sunday),
        [
            ("long", sunday + timedelta(horizon), value, None)
            for horizon, value in enumerate(expected_delays, 1)
        ],
    )


def test_weekday_clusters_explain_most_variance(spark, sample_dir, tmp_path):
    history_df = read_table(spark, sample_dir, "route_delay_history")
    history_pdf = history_df.toArrow().to_pandas()
    daily_means = history_pdf.groupby(
        ["route_id", "event_date"]
    ).avg_delay_seconds.mean()
    weekday_means = (
        daily_means.groupby(lambda key: (key[0], key[1].weekday()))
        .mean()
        .dropna()
        .to_dict()
    )
    raw_profiles = {
        route: np.array([weekday_means[route, day] for day in range(7)])
        for route, _ in weekday_means
        if all((route, day) in weekday_means for day in range(7))
    }
    actual = collect_rows(
        cluster_routes(history_df.repartition(3), str(tmp_path / "groups"))
    )
    assert_rows(models.route_weekday_clusters(spark, sample_dir), actual)

    labels = np.array([row[2] for row in actual])
    profiles = np.array(
        [raw_profiles[row[0]] - raw_profiles[row[0]].mean() for row in actual]
    )
    centroids = {
        label: profiles[labels == label].mean(axis=0) for label in set(labels.tolist())
    }
    distances = np.linalg.norm(
        profiles - [centroids[label] for label in labels], axis=1
    )
    assert len(actual) == len(raw_profiles) and set(centroids) == {0, 1, 2, 3}
    assert [row[3] for row in actual] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.1 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert_rows(
        spark.read.parquet(str(tmp_path / "groups")),
        [
            (label, int((labels == label).sum()), *centroid)
            for label, centroid in centroids.items()
        ],
    )


def test_identical_centred_profiles_share_a_cluster(table, tmp_path):
    rows = [
        {
            "route_id": route,
            "event_date": date(2024, 3, day),
            "avg_delay_seconds": base_delay + day,
        }
        for route, base_delay in (("a", 0.0), ("b", 100.0))
        for day in range(1, 1 + len(schemas.WEEKDAYS))
    ]
    result_df = cluster_routes(
        table("route_delay_history", rows), str(tmp_path / "groups")
    )
    assert_rows(result_df, [("a", 4.0, 0, 0.0), ("b", 104.0, 0, 0.0)])
