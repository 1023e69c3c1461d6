"""Tests for route shape inference and trip matching, evaluated against held-out data."""

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayline import schemas
from delayline.plans.shapes import PATTERN_KEY, route_shapes
from delayline.plans.trip_matching import match_trips
from delayline.queries import vehicles
from delayline.sources.tables import read_table, read_tables
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, read_rows

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def distance_to_line_metres(points, line) -> np.ndarray:
    scale = METRES_PER_DEGREE * np.array([1, math.cos(math.radians(points[0][0]))])
    points = np.array(points)[:, None] * scale
    line = np.array(line) * scale
    segments = np.diff(line, axis=0)
    fractions = ((points - line[:-1]) * segments).sum(axis=2) / np.maximum(
        (segments**2).sum(axis=1), 1e-9
    )
    nearest = line[:-1] + fractions.clip(0, 1)[..., None] * segments
    return np.linalg.norm(points - nearest, axis=2).min(axis=1)


def test_inferred_shapes_pass_near_held_out_stops(spark, sample_dir):
    shapes = defaultdict(list)
    result_df = vehicles.infer_route_shapes(spark, sample_dir).orderBy("point_no")
    for *pattern, point_no, latitude, longitude, _, _ in collect_rows(result_df):
        shapes[tuple(pattern)].append((latitude, longitude))
        assert point_no == len(shapes[tuple(pattern)])
    stops = brute_force.first_line_by_key(read_rows(sample_dir, "stops"), "stop_id")
    calls = brute_force.calls_by_trip(read_rows(sample_dir, "stop_times"))
    coords_by_pattern = defaultdict(set)
    for trip, row in brute_force.first_line_by_key(
        read_rows(sample_dir, "trips"), "trip_id"
    ).items():
        trip_stops = [
            stops[call["stop_id"]] for call in calls[trip] if call["stop_id"] in stops
        ]
        coords = {(stop["stop_lat"], stop["stop_lon"]) for stop in trip_stops}
        coords_by_pattern[tuple(row[name] for name in PATTERN_KEY)] |= set(
            filter(all, coords)
        )
    errors_m = np.concatenate(
        [
            distance_to_line_metres(list(coords_by_pattern[key]), line)
            for key, line in shapes.items()
            if coords_by_pattern[key]
        ]
    )
    assert len(shapes) > 20
    assert np.median(errors_m) < 25 and np.quantile(errors_m, 0.9) < 80


def test_shape_crosses_antimeridian_and_ignores_outliers_and_partial_runs(table):
    rng, rows = random.Random(5), []
    for day, poll_count in enumerate([21, 21, 21, 21, 8]):
        for poll in range(poll_count):
            latitude = 10 + rng.gauss(0, 3e-5) + (0.5 if poll == 5 * day else 0)
            longitude = (359.98 + 0.002 * poll) % 360 - 180
            epoch = MIDNIGHT + day * 86400 + 40_000 + 30 * poll
            coords = {"latitude": latitude, "longitude": longitude}
            rows.append({"trip_id": "t", "poll_epoch": epoch, **coords})
    rows += [{**rows[3], "latitude": None}, {**rows[3], "trip_id": "unlisted"}]
    trips_df = table("trips", [{"trip_id": "t", "route_id": "A"}])
    shape_df = route_shapes(table("vehicle_positions", rows), trips_df).orderBy(
        "point_no"
    )
    latitudes, longitudes = np.array(collect_rows(shape_df, "latitude", "longitude")).T
    unwrapped_longitudes = longitudes % 360
    assert latitudes == pytest.approx(10, abs=1e-4)
    assert (np.diff(unwrapped_longitudes) > 0).all()
    assert unwrapped_longitudes[[0, -1]] == pytest.approx([179.98, 180.02], abs=1e-4)


def test_shape_is_not_interpolated_between_distant_vehicles_sharing_a_trip_id(table):
    rows = [
        {
            "trip_id": "shared",
            "poll_epoch": MIDNIGHT + 40_000 + 30 * poll,
            "latitude": 10 + 40 * (poll // 2 % 2) + 0.002 * poll,
            "longitude": 8.0,
        }
        for poll in range(40)
    ]
    trips_df = table("trips", [{"trip_id": "shared", "route_id": "A"}])
    shape = collect_rows(
        route_shapes(table("vehicle_positions", rows), trips_df), "latitude"
    )
    assert {round(latitude) for (latitude,) in shape} == {10, 50}
    assert len(shape) < 100


def test_sparse_run_is_resampled_at_target_spacing(table):
    rows = [
        {
            "trip_id": "t",
            "poll_epoch": MIDNIGHT + 40_000 + 120 * poll,
            "latitude": 50 + 4000 * poll / METRES_PER_DEGREE,
            "longitude": 8.0,
        }
        for poll in range(11)
    ]
    trips_df = table("trips", [{"trip_id": "t", "route_id": "A"}])
    shape_df = route_shapes(table("vehicle_positions", rows), trips_df).orderBy(
        "point_no"
    )
    spacings_m = (
        np.diff(np.ravel(collect_rows(shape_df, "latitude"))) * METRES_PER_DEGREE
    )
    assert len(spacings_m) >= 400 and spacings_m == pytest.approx(100, abs=1)


def evaluate_holdout_matching(
    spark, data_dir: str, *holdout_keys: str
) -> tuple[int, int, int]:
    """Mask trip IDs for 10% of keys and return the masked, matched and correct position counts."""
    positions_df = read_table(spark, data_dir, "vehicle_positions")
    timetable_dfs = read_tables(
        spark, data_dir, "trips", "stop_times", "stops", "calendars"
    )
    hash_bucket = F.pmod(F.xxhash64(*holdout_keys), F.lit(20))
    keep_conditions = {"trip_id": hash_bucket > 1, "route_id": hash_bucket > 0}
    masked_df = positions_df.withColumns(
        {name: F.when(keep_conditions[name], F.col(name)) for name in keep_conditions}
    )
    labelled_df = positions_df.join(timetable_dfs[0], "trip_id", "left_semi")
    ground_truth = dict(collect_rows(labelled_df, "msg_id", "trip_id"))
    matches = collect_rows(match_trips(masked_df, *timetable_dfs), "msg_id", "trip_id")
    pairs = [
        (predicted, ground_truth[msg_id])
        for msg_id, predicted in matches
        if msg_id in ground_truth
    ]
    matched_count = sum(predicted is not None for predicted, _ in pairs)
    return (
        len(pairs),
        matched_count,
        sum(predicted == actual for predicted, actual in pairs),
    )


def test_recovers_trip_ids_masked_at_single_polls(spark, sample_dir):
    masked_count, matched_count, correct_count = evaluate_holdout_matching(
        spark, sample_dir, "trip_id", "poll_epoch"
    )
    assert masked_count > 500
    assert correct_count >= 0.95 * masked_count
    assert correct_count >= 0.97 * matched_count


def test_recovers_trip_ids_masked_for_entire_trips(spark, sample_dir):
    masked_count, matched_count, correct_count = evaluate_holdout_matching(
        spark, sample_dir, "trip_id"
    )
    assert masked_count > 500
    assert correct_count >= 0.8 * masked_count
    assert correct_count >= 0.85 * matched_count


def test_fills_track_gap_across_antimeridian(table):
    def make_position(
        second: int, longitude: float, trip: str | None = None, **fields
    ) -> dict:
        coords = {"latitude": -16.8, "longitude": longitude}
        return {
            "trip_id": trip,
            "poll_epoch": MIDNIGHT + 40_000 + second,
            **coords,
            **fields,
        }

    positions = [
        make_position(32, 180.0),
        make_position(32, 179.9),
        make_position(32, 180.0, route_id="other"),
    ]
    positions += [
        make_position(0, 179.99, "holed"),
        make_position(60, -179.99, "holed"),
    ]
    positions += [make_position(second, 180.0, "complete") for second in (0, 30, 60)]
    timetable_dfs = [
        table(name, []) for name in ("trips", "stop_times", "stops", "calendars")
    ]
    matched_df = match_trips(table("vehicle_positions", positions), *timetable_dfs)
    actual = collect_rows(matched_df, "msg_id", "trip_id", "matched_by")
    assert_rows(actual, [(1, "holed", "track"), (2, None, None), (3, None, None)])


def test_matching_respects_time_calendar_and_known_trip_positions(table):
    start_hours = {"morning": 8, "expired": 8, "twin": 8, "night": 25}
    trips = [
        {"trip_id": trip, "route_id": trip, "service_id": "daily"}
        for trip in start_hours
    ]
    trips[1]["service_id"] = "old"
    stop_times = [
        {
            "trip_id": trip,
            "stop_id": stop,
            "stop_sequence": n,
            "arrival_time": f"{hour}:{n}0:00",
        }
        for trip, hour in start_hours.items()
        for n, stop in enumerate("ab")
    ]
    stops = [
        {"stop_id": stop, "stop_lat": latitude, "stop_lon": 8.0}
        for stop, latitude in (("a", 50.0), ("b", 50.04))
    ]
    service_period = {"start_date": date(2024, 3, 1), "end_date": date(2024, 3, 31)}
    calendars = [
        {"service_id": "daily", **dict.fromkeys(schemas.WEEKDAYS, 1), **service_period}
    ]

    def make_midpoint_position(hour: int, **fields) -> dict:
        epoch = MIDNIGHT + hour * 3600 + 360
        return {"latitude": 50.02, "longitude": 8.0, "poll_epoch": epoch, **fields}

    positions = [
        make_midpoint_position(8),
        make_midpoint_position(25),
        make_midpoint_position(32, route_id="TWIN "),
        make_midpoint_position(12),
        make_midpoint_position(8, longitude=8.1),
        make_midpoint_position(8, latitude=None),
        make_midpoint_position(8, msg_id=1),
        make_midpoint_position(8, trip_id="twin"),
    ]
    table_names = ("vehicle_positions", "trips", "stop_times", "stops", "calendars")
    matched_df = match_trips(
        *map(table, table_names, (positions, trips, stop_times, stops, calendars))
    )
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    assert_rows(
        collect_rows(matched_df, "msg_id", "trip_id", "service_date", "delay_seconds"),
        [(1, "morning", monday, 60), (2, "night", monday, 60), (3, "twin", tuesday, 60)]
        + [(msg_id, None, None, None) for msg_id in (4, 5, 6)],
    )


def match_on_one_hop(
    table, length_m: int, departures: list[int], observations: list[tuple]
):
    """Match (distance fraction, minutes after 08:00) observations on a 20-minute northbound hop."""

    def interpolate_latitude(fraction: float) -> float:
        return 50 + fraction * length_m / METRES_PER_DEGREE

    positions = [
        {
            "latitude": interpolate_latitude(fraction),
            "longitude": 8.0,
            "poll_epoch": MIDNIGHT + 28_800 + 60 * m,
        }
        for fraction, m in observations
    ]
    trips = [
        {"trip_id": str(m), "route_id": "A", "service_id": "daily"} for m in departures
    ]
    stop_times = [
        {
            "trip_id": str(m),
            "stop_id": str(n),
            "stop_sequence": n,
            "arrival_time": f"8:{arrival_minute:02}:00",
        }
        for m in departures
        for n, arrival_minute in enumerate([m, m + 20])
    ]
    stops = [
        {"stop_id": str(n), "stop_lat": interpolate_latitude(n), "stop_lon": 8.0}
        for n in (0, 1)
    ]
    service_period = {"start_date": date(2024, 3, 1), "end_date": date(2024, 3, 31)}
    calendars = [
        {"service_id": "daily", **dict.fromkeys(schemas.WEEKDAYS, 1), **service_period}
    ]
    table_names = ("vehicle_positions", "trips", "stop_times", "stops", "calendars")
    matched_df = match_trips(
        *map(table, table_names, (positions, trips, stop_times, stops, calendars))
    )
    return collect_rows(matched_df.orderBy("msg_id"), "trip_id", "delay_seconds")


@pytest.mark.parametrize("length_m", [22_000, 400_000])
def test_matches_vehicle_on_long_hop(table, length_m):
    assert match_on_one_hop(table, length_m, [0], [(0, 0), (0.5, 10)]) == [
        ("0", 0),
        ("0", 0),
    ]


def test_late_vehicle_is_not_matched_to_next_trip(table):
    actual = match_on_one_hop(table, 4000, [0, 10, 20], [(0.5, 16), (0.5, 19)])
    assert actual == [("0", 360), ("10", -60)]


def test_handles_edge_case_rows(spark, awkward_dir):
    positions = read_rows(awkward_dir, "vehicle_positions")
    ids_without_trip = {(row["msg_id"],) for row in positions if row["trip_id"] is None}
    assert_rows(
        collect_rows(vehicles.recover_missing_trip_ids(spark, awkward_dir), "msg_id"),
        ids_without_trip,
    )
    points = collect_rows(
        vehicles.infer_route_shapes(spark, awkward_dir), "latitude", "longitude"
    )
    assert (np.abs(points) <= [90, 180]).all()
