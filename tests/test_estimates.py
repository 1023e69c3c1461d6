"""Tests that compare sketch estimates and samples with exact counts."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

from pyspark.sql import functions as F

from delayline.jobs.derived import sketch_activity
from delayline.plans import distributions, sketches
from delayline.queries import delays
from delayline.sources.tables import read_table
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, read_rows


def poll_time(event: dict) -> datetime:
    return datetime.fromtimestamp(event["poll_epoch"], UTC)


def read_route_delay_events(data_dir: str) -> list[dict]:
    events = read_rows(data_dir, "trip_updates")
    return [
        event
        for event in events
        if None not in (event["route_id"], event["delay_seconds"])
    ]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    groups = defaultdict(list)
    for event in read_route_delay_events(data_dir):
        groups[event["route_id"], poll_time(event).hour].append(event["delay_seconds"])
    actual = collect_rows(delays.approx_delay_quantiles(spark, data_dir))
    assert_rows(
        [row[:3] for row in actual],
        [(*key, len(group)) for key, group in groups.items()],
    )
    for route, hour, count, *estimates in actual:
        values = groups[route, hour]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * count
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    events_by_day = defaultdict(list)
    for event in read_rows(data_dir, "trip_updates"):
        events_by_day[poll_time(event).date()].append(event)
    actual = collect_rows(delays.approx_active_trips_stops(spark, data_dir))
    assert_rows(
        [row[:2] for row in actual],
        [(day, len(events)) for day, events in events_by_day.items()],
    )
    for day, _, *estimates in actual:
        week_events = [
            e
            for other, events in events_by_day.items()
            if 0 <= (day - other).days < 7
            for e in events
        ]
        exact_counts = [
            len({event[name] for event in events} - {None})
            for events in (events_by_day[day], week_events)
            for name in ("trip_id", "stop_id")
        ]
        for estimate, count in zip(estimates, exact_counts, strict=True):
            assert abs(estimate - count) <= 0.05 * count


def test_weekly_counts_merge_stored_daily_sketches(table, tmp_path):
    def sketch_day(day_offset: int, trips: list[str]):
        epoch = MIDNIGHT + day_offset * 86400
        events = table(
            "trip_updates", [{"trip_id": trip, "poll_epoch": epoch} for trip in trips]
        )
        return sketch_activity(events, str(tmp_path))

    sketch_day(0, ["a", ""])
    sketch_day(6, ["a", "b"])
    activity_df = sketch_day(7, ["b"]).orderBy("event_date")
    actual = collect_rows(activity_df, "trips_day", "trips_week", "stops_week")
    assert actual == [(2, 2, 0), (2, 3, 0), (1, 2, 0)]


def assert_heavy_hitters(estimates: dict[str, int], exact: dict[str, int]) -> None:
    total = sum(exact.values())
    assert {
        route for route, count in exact.items() if count >= 0.005 * total
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert (
            exact[route] >= 0.004 * total
            and abs(estimate - exact[route]) <= 0.001 * total
        )


def test_late_route_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts_by_day = defaultdict(Counter)
    for event in read_route_delay_events(data_dir):
        if event["delay_seconds"] > 60:
            counts_by_day[poll_time(event).date()][event["route_id"]] += 1
    actual = collect_rows(delays.approx_heavy_late_routes(spark, data_dir))
    assert {(row[0], row[3]) for row in actual} == {
        (day, n.total()) for day, n in counts_by_day.items()
    }
    for day, exact_counts in counts_by_day.items():
        assert_heavy_hitters(
            {row[1]: row[2] for row in actual if row[0] == day}, exact_counts
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    route = F.when(F.col("id") % 3 == 0, F.floor(F.sqrt("id") / 6)).otherwise(
        F.col("id") + 1000
    )
    events = spark.range(0, 300_000, 1, 4).select(
        route.cast("string").alias("route_id"),
        F.lit(61).alias("delay_seconds"),
        F.lit(MIDNIGHT).alias("poll_epoch"),
    )
    estimates = dict(
        collect_rows(sketches.frequent_late_routes(events), "route_id", "late_estimate")
    )
    assert len(estimates) > 10
    assert_heavy_hitters(
        estimates, dict(collect_rows(events.groupBy("route_id").count()))
    )


def test_stratified_sample_is_complete_and_deterministic(spark, data_dir):
    messages = {event["msg_id"]: event for event in read_route_delay_events(data_dir)}
    totals = Counter(event["route_id"] for event in messages.values())
    sample = delays.route_stratified_sample(spark, data_dir)
    actual = collect_rows(sample)
    assert len({row[0] for row in actual}) == len(actual)
    assert Counter(row[1] for row in actual) == {
        route: min(n, 100) for route, n in totals.items()
    }
    for *values, total, weight in actual:
        assert values == [messages[values[0]][name] for name in sample.columns[:-2]]
        assert (total, weight) == (totals[values[1]], total / min(total, 100))
    repartitioned_df = read_table(spark, data_dir, "trip_updates").repartition(5)
    assert_rows(distributions.stratified_sample(repartitioned_df), actual)


def test_stratified_sample_has_no_temporal_bias(spark, sample_dir):
    timelines = defaultdict(set)
    for event in read_route_delay_events(sample_dir):
        timelines[event["route_id"]].add((event["poll_epoch"], event["msg_id"]))
    medians = {route: sorted(keys)[len(keys) // 2] for route, keys in timelines.items()}
    sample = delays.route_stratified_sample(spark, sample_dir).filter(
        "route_total > 100"
    )
    sampled_rows = collect_rows(sample, "route_id", "poll_epoch", "msg_id")
    early_count = sum(
        (epoch, msg_id) < medians[route] for route, epoch, msg_id in sampled_rows
    )
    assert 0.45 < early_count / len(sampled_rows) < 0.55
