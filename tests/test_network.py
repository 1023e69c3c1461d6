"""Tests comparing the network queries with brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from statistics import fmean

from delayline.queries import network
from tests import brute_force
from tests.comparing import assert_rows
from tests.datasets import read_rows


def mean_delay_by_stop(data_dir: str) -> dict[str, float]:
    delays = defaultdict(list)
    for event in read_rows(data_dir, "trip_updates"):
        if event["delay_seconds"] is not None:
            delays[event["stop_id"]].append(event["delay_seconds"])
    return {stop: fmean(values) for stop, values in delays.items()}


def test_stop_network_components(spark, data_dir):
    edges = [
        (("stop", row["stop_id"]), ("trip", row["trip_id"]))
        for row in read_rows(data_dir, "stop_times")
        if None not in (row["stop_id"], row["trip_id"])
    ]
    expected = []
    for members in brute_force.components(edges):
        stops = [node_id for node_type, node_id in members if node_type == "stop"]
        expected += [
            (stop, min(stops), len(stops), len(members) - len(stops)) for stop in stops
        ]
    assert_rows(network.stop_network_components(spark, data_dir), expected)


def test_delay_hotspot_clusters(spark, data_dir):
    delays = mean_delay_by_stop(data_dir)
    coords_by_stop = {}
    for stop, row in brute_force.first_line_by_key(
        read_rows(data_dir, "stops"), "stop_id"
    ).items():
        coords = row["stop_lat"], row["stop_lon"]
        is_valid = (
            None not in coords
            and abs(coords[0]) <= 90
            and abs(coords[1]) <= 180
            and any(coords)
        )
        if is_valid and delays.get(stop, 0) > 60:
            coords_by_stop[stop] = coords
    expected = [
        (stop, delays[stop], min(members), len(members))
        for members in brute_force.cluster_by_distance(coords_by_stop, 500)
        for stop in members
    ]
    assert expected
    assert_rows(network.delay_hotspot_clusters(spark, data_dir), expected)


def test_stop_importance(spark, data_dir):
    trips = brute_force.calls_by_trip(read_rows(data_dir, "stop_times"))
    paths = [[call["stop_id"] for call in calls] for calls in trips.values()]
    weights = Counter((a, b) for path in paths for a, b in pairwise(path) if a != b)
    scores = brute_force.pagerank(
        {stop for path in paths for stop in path}, weights, 20
    )
    delays = mean_delay_by_stop(data_dir)
    expected = [(stop, score, delays.get(stop)) for stop, score in scores.items()]
    assert_rows(network.stop_importance_rank(spark, data_dir), expected)


def test_earliest_arrivals(spark, data_dir):
    tuesday = date(2024, 3, 12)
    active_services = {
        row["service_id"]
        for row in read_rows(data_dir, "calendars")
        if row["tuesday"] == 1
        and (row["start_date"] or date.max) <= tuesday <= (row["end_date"] or date.min)
    } - {None}
    trips = brute_force.first_line_by_key(read_rows(data_dir, "trips"), "trip_id")
    hops = []
    for trip, calls in brute_force.calls_by_trip(
        read_rows(data_dir, "stop_times")
    ).items():
        if trip in trips and trips[trip]["service_id"] in active_services:
            to_seconds = brute_force.clock_seconds
            call_times = [
                (
                    to_seconds(call["arrival_time"]),
                    call["stop_id"],
                    to_seconds(call["departure_time"]),
                )
                for call in calls
            ]
            legs = pairwise(call for call in call_times if None not in call)
            hops += [(a[1], a[2], b[1], b[0]) for a, b in legs if b[0] >= a[2]]
    stops = read_rows(data_dir, "stops")
    platforms = [
        row["stop_id"] for row in stops if row["stop_id"] and row["parent_station"]
    ]
    start_times = dict.fromkeys(platforms, 25200)
    expected = brute_force.earliest_arrivals(hops, start_times)
    assert len(expected) > len(start_times)
    assert_rows(
        network.earliest_arrival_from_stations(spark, data_dir), expected.items()
    )
