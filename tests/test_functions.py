"""Edge-case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from delayline.functions import geo, times
from delayline.functions.columns import fold_id
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, timestamp_at


def assert_maps(frame, data_type: str, function, cases: dict) -> None:
    input_df = frame(f"value {data_type}", [(value,) for value in cases])
    assert_rows(
        input_df.select("value", function(F.col("value")).alias("result")),
        cases.items(),
    )


def test_parse_instant_defaults_to_utc_without_offset(frame):
    equivalent = [
        "2024-03-04 00:01:00Z",
        "2024-03-04T00:01:00.000Z",
        "2024-03-04T00:01:00",
        "2024-03-04T00:01",
        "2024-03-04T00:01Z",
        "2024-03-04T00:01:00,0",
        "2024-03-04T09:01:00+09:00",
        "2024-03-04T09:01:00+0900",
        "2024-03-03T16:01:00-08",
    ]
    invalid = [
        "2024",
        "2024-03-04",
        "00:01:00",
        "2024-02-31 08:00:00Z",
        "now",
        "",
        None,
    ]
    cases = {**dict.fromkeys(equivalent, timestamp_at(60)), **dict.fromkeys(invalid)}
    assert_maps(frame, "string", times.parse_instant, cases)


def test_timetable_seconds_accepts_times_past_midnight(frame):
    invalid = [
        "8:60:00",
        "8:00:60",
        "100:00:00",
        " 8:00:00",
        "8:00:00\n",
        "8:00",
        "٨:00:00",
        None,
    ]
    cases = {
        "8:05:09": 29109,
        "08:05:09": 29109,
        "25:00:00": 90000,
        **dict.fromkeys(invalid),
    }
    assert_maps(frame, "string", times.timetable_seconds, cases)


def test_service_day_starts_at_3am(frame):
    cases = {MIDNIGHT + 10799: date(2024, 3, 3), MIDNIGHT + 10800: date(2024, 3, 4)}
    assert_maps(frame, "long", times.service_date, cases)


@pytest.mark.parametrize("unit, factor", [("s", 1), ("ms", 1000)])
def test_epoch_in_wrong_unit_returns_null(frame, unit, factor):
    cases = {
        MIDNIGHT: None,
        MIDNIGHT * 1000: None,
        2**63 - 1: None,
        MIDNIGHT * factor: timestamp_at(0),
    }
    assert_maps(
        frame, "long", lambda epoch: times.epoch_to_timestamp(epoch, unit), cases
    )


def test_local_day_is_23_hours_at_dst_start(frame):
    start = 6 * times.DAY + 5 * times.HOUR
    end = start + 23 * times.HOUR
    days = {start - 1: 9, start: 10, end - 1: 10, end: 11}
    cases = {timestamp_at(second): date(2024, 3, day) for second, day in days.items()}
    assert_maps(
        frame, "timestamp", lambda t: times.local_date(t, "America/New_York"), cases
    )


def test_fold_id_lowercases_only_ascii_letters(frame):
    assert_maps(frame, "string", fold_id, {" 7A ": "7a", "É B": "É b", "\tX": "\tx"})


def test_great_circle_distances(frame):
    degree_m = geo.EARTH_RADIUS_M * math.pi / 180
    pairs = frame(
        "a double, b double, c double, d double",
        [
            (0, 179.5, 0, -179.5),
            (89.5, 0, 89.5, 180),
            (10, 20, -10, -160),
            (1, 1, None, 1),
        ],
    )
    distances = collect_rows(
        pairs.select(geo.distance_m(*map(F.col, "abcd")).alias("metres"))
    )
    assert [row[0] for row in distances] == pytest.approx(
        [degree_m, degree_m, 180 * degree_m, None]
    )


def test_valid_positions(frame):
    valid = [(90, 180), (-90, -180), (0, 1)]
    invalid = [(0, 0), (-0.0, 0), (90.1, 0), (1, 181), (None, 1), (math.nan, 1)]
    positions = frame("a double, b double", valid + invalid)
    assert_rows(positions.filter(geo.is_valid_position(F.col("a"), F.col("b"))), valid)
    assert positions.filter(
        ~geo.is_valid_position(F.col("a"), F.col("b"))
    ).count() == len(invalid)
