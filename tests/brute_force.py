"""Brute-force reference implementations of the distributed algorithms."""

import math
import re
from collections import Counter, defaultdict


def haversine_metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for u, v in edges:
        first = component_by_node.setdefault(u, {u})
        second = component_by_node.setdefault(v, {v})
        if first is not second:
            first |= second
            component_by_node.update(dict.fromkeys(second, first))
    return {
        frozenset(members)
        for members in {id(c): c for c in component_by_node.values()}.values()
    }


def cluster_by_distance(points: dict, radius_m: float) -> set[frozenset]:
    return components(
        (a, b)
        for a in points
        for b in points
        if haversine_metres(points[a], points[b]) <= radius_m
    )


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    members = defaultdict(set)
    for member, label in pairs:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def pagerank(nodes, weights: dict[tuple, int], iterations: int) -> dict:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * total
            for node, total in contributions.items()
        }
    return scores


def earliest_arrivals(connections: list[tuple], start_times: dict) -> dict:
    """Compute the earliest arrival per stop from (stop, departure, next stop, arrival) tuples."""
    earliest, previous = dict(start_times), None
    while earliest != previous:
        previous = dict(earliest)
        for stop, departure, target, arrival in connections:
            if earliest.get(stop, math.inf) <= departure and arrival < earliest.get(
                target, math.inf
            ):
                earliest[target] = arrival
    return earliest


def clock_seconds(text: str | None) -> int | None:
    parts = re.fullmatch(r"(\d\d?):([0-5]\d):([0-5]\d)", text or "", re.ASCII)
    return parts and int(parts[1]) * 3600 + int(parts[2]) * 60 + int(parts[3])


def first_line_by_key(rows: list[dict], key: str) -> dict:
    descending_rows = sorted(rows, key=lambda row: -row["line_no"])
    return {row[key]: row for row in descending_rows if row[key] is not None}


def calls_by_trip(stop_times: list[dict]) -> dict[str, list[dict]]:
    required_cols = ("trip_id", "stop_id", "stop_sequence")
    valid_rows = [
        row
        for row in stop_times
        if all(row[name] is not None for name in required_cols)
    ]
    trips = defaultdict(list)
    for row in sorted(
        valid_rows, key=lambda row: (row["stop_sequence"], row["line_no"])
    ):
        trips[row["trip_id"]].append(row)
    return trips
