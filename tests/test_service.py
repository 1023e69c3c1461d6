"""Tests for wait times, transfers and stop-level delays on small, hand-checkable inputs."""

import random
import re
from collections import Counter
from datetime import date

import pytest

from delayline.jobs.ingest import publish_position_delays
from delayline.plans import call_delays, headways, knock_on
from delayline.sources.payloads import decode_events
from delayline.sources.topics import FolderTopic
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT
from tests.measuring import measured

MONDAY = date(2024, 3, 4)
EIGHT = MIDNIGHT + 8 * 3600
STOP_PASS_SCHEMA = (
    "route_id string, trip_id string, scheduled long, observed long,"
    " stop_id string, service_date date, direction_id int"
)


def passes(frame, rows):
    """Build a DataFrame of visits to a single stop from (route, scheduled, delay) tuples."""
    return frame(
        STOP_PASS_SCHEMA,
        [(r, str(n), s, s + d, "s", MONDAY, 0) for n, (r, s, d) in enumerate(rows)],
    )


def test_excess_wait_matches_hand_computed_values(frame):
    delay_minutes_by_route = {
        "even": {0: 7, 10: 7, 20: 7, 30: 7},
        "bunched": {0: 0, 10: 9, 20: 0, 30: 0},
        "overtaken": {0: 0, 10: 11, 20: 0, 30: 0},
        "broken down": {0: 0, 10: 0, 20: 130, 30: 130},
        "with a break": {0: 0, 10: 0, 300: 0, 310: 0},
    }
    rows = [
        (r, 60 * scheduled, 60 * delay)
        for r, delays in delay_minutes_by_route.items()
        for scheduled, delay in delays.items()
    ]
    result_df = headways.excess_wait(passes(frame, rows))
    assert_rows(
        result_df.drop("service_date", "headway_count", "actual_wait_seconds"),
        [
            ("even", 300.0, 0.0, 0),
            ("bunched", 300.0, 162.0, 0),
            ("overtaken", 300.0, 182.0, 0),
            ("broken down", 300.0, 3412.5, 1),
            ("with a break", 300.0, 0.0, 0),
        ],
    )


@pytest.mark.parametrize("least, most", [(60, 900), (5, 40), (0, 2000)])
def test_transfer_counts_at_high_volume_stop_match_brute_force(frame, least, most):
    rng = random.Random(least)
    routes = rng.choices("AAB2", k=700)
    rows = [
        (route, rng.randrange(2500), rng.randrange(-60, 900, 30)) for route in routes
    ]
    connections, missed = Counter(), Counter()
    for route, scheduled, delay in rows:
        for onward_route, onward_scheduled, onward_delay in rows:
            if route != onward_route and least <= onward_scheduled - scheduled <= most:
                connections[route, onward_route] += 1
                missed[route, onward_route] += (
                    onward_scheduled + onward_delay < scheduled + delay + least
                )
    expected = [
        ("s", *pair, count, missed[pair]) for pair, count in connections.items()
    ]
    assert_rows(knock_on.count_transfers(passes(frame, rows), least, most), expected)


def test_low_volume_stop_visits_are_not_replicated_in_shuffle(spark, frame, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [("AB"[n % 2], 600 * n, 0) for n in range(100)]
    with measured(spark) as metrics:
        actual = collect_rows(knock_on.count_transfers(passes(frame, rows)))
    assert_rows(actual, [("s", "A", "B", 50, 0), ("s", "B", "A", 49, 0)])
    assert 0 < metrics.shuffled_rows < 5 * len(rows)


def test_nulls_and_duplicates_are_handled_consistently_on_low_and_high_volume_days(
    frame,
):
    feeders = [("A", 0, 30), ("A", 0, 30), (None, 0, 0), ("A", None, None)]
    onward = [
        ("B", 59, 59),
        ("B", 60, 89),
        ("B", 60, 90),
        ("B", 900, None),
        ("B", 901, 0),
    ]
    copies_by_date = {MONDAY: 1, date(2024, 3, 5): 100, None: 100}
    rows = [
        (route, "t", scheduled, observed, stop, day, 0)
        for stop in ("s", None)
        for day, copies in copies_by_date.items()
        for route, scheduled, observed in (feeders + onward) * copies
    ]
    assert_rows(
        knock_on.count_transfers(frame(STOP_PASS_SCHEMA, rows)),
        [("s", "A", "B", 60_006, 20_002)],
    )


def test_delay_propagates_along_loop_route_until_next_report(table):
    loop_calls = [
        {
            "trip_id": "t",
            "stop_id": stop,
            "stop_sequence": n,
            "arrival_time": f"8:{n}0:00",
        }
        for n, stop in enumerate("abcda")
    ]
    reports = [("c", 999), ("c", 60), ("a", 120), ("elsewhere", 5)]
    events = [
        {
            "trip_id": "t",
            "poll_epoch": EIGHT + 1400,
            "stop_id": stop,
            "delay_seconds": delay,
        }
        for stop, delay in reports
    ]
    result_df = call_delays.propagate_delays(
        table("trip_updates", events), table("stop_times", loop_calls)
    )
    assert_rows(
        result_df.select(
            "line_no", "delay_seconds", "is_reported", result_df.expected_epoch - EIGHT
        ),
        [(3, 60, True, 1260), (4, 60, False, 1860), (5, 120, True, 2520)],
    )


def get_propagated_delays(table, call_counts: dict[str, int]):
    """Return propagated delays for trips reporting 10s at the second stop and 20s at the last."""
    calls = [
        {
            "trip_id": trip,
            "stop_id": str(n),
            "stop_sequence": n,
            "arrival_time": "8:00:00",
        }
        for trip, count in call_counts.items()
        for n in range(count)
    ]
    events = [
        {
            "trip_id": trip,
            "poll_epoch": EIGHT,
            "stop_id": str(n),
            "delay_seconds": delay,
        }
        for trip, count in call_counts.items()
        for n, delay in ((1, 10), (count - 1, 20))
    ]
    return call_delays.propagate_delays(
        table("trip_updates", events), table("stop_times", calls)
    )


def test_typical_trip_delays_are_shuffled_once_and_not_materialized(
    table, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    get_propagated_delays(table, {"t": 5, "u": 9}).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*delay_seconds", plan)) == 1
    assert not re.search("ReadSchema: .*delay_seconds", plan)


def test_delays_propagate_along_trips_of_any_length(table):
    call_counts = {"short": 3, "one page": 256, "two pages": 257, "three pages": 600}
    expected = [
        (trip, str(n), 20 if n == count - 1 else 10)
        for trip, count in call_counts.items()
        for n in range(1, count)
    ]
    assert_rows(
        get_propagated_delays(table, call_counts).select(
            "trip_id", "stop_id", "delay_seconds"
        ),
        expected,
    )


def test_publishes_delay_events_from_positions(spark, table, tmp_path):
    stop_times_csv = "t,8:00:00,a,1\nt,8:10:00,b,2\nt,8:20:00,a,3\n"
    (tmp_path / "stop_times.txt").write_text(
        f"trip_id,arrival_time,stop_id,stop_sequence\n{stop_times_csv}"
    )
    (tmp_path / "stops.txt").write_text(
        "stop_id,stop_lat,stop_lon\na,50,8\nb,50.01,8\n"
    )
    latitudes = {
        -300: 50,
        0: 50,
        600: 50.009,
        630: 50.0097,
        660: 50.01,
        1290: 50,
        1320: 50,
    }
    positions = [
        {
            "trip_id": "t",
            "poll_epoch": EIGHT + second,
            "latitude": latitude,
            "longitude": 8,
        }
        for second, latitude in latitudes.items()
    ]
    topic = FolderTopic(str(tmp_path / "events"))
    publish_position_delays(table("vehicle_positions", positions), str(tmp_path), topic)
    events_df = decode_events(topic.read(spark))
    assert_rows(
        events_df.select("stop_id", "delay_seconds", events_df.poll_epoch - EIGHT),
        [("a", 0, 0), ("b", 30, 630), ("a", 90, 1290)],
    )
    assert all(
        '"trip_update","route_id":null' in payload
        for (payload,) in collect_rows(events_df, "payload")
    )
