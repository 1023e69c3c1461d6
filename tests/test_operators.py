"""Tests comparing generic operators with brute force, using low limits to force group splitting."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from delayline.operators import ordered, quantiles, spatial
from delayline.operators.asof import asof_join, nearest_join
from delayline.operators.components import connected_components
from delayline.operators.correlation import correlation_matrix
from delayline.operators.groups import bundle
from delayline.operators.joins import lookup_join, tiled_join
from delayline.operators.journeys import earliest_arrivals
from delayline.operators.pagerank import pagerank
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.measuring import measured


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


@pytest.mark.parametrize("block_sizes", [(), (1,), (7,), (40, 4)])
def test_scans_cross_block_boundaries(frame, chance, block_sizes):
    rows, expected = [], []
    for key, size in (("busy", 120), ("single", 1), (None, 30)):
        positions = sorted(chance.sample(range(-150, 150), size))
        values = [chance.choice([None, None, chance.randint(-9, 9)]) for _ in positions]
        for index, (position, value) in enumerate(zip(positions, values)):
            before = [v for v in values[:index] if v is not None]
            after = [v for v in values[index + 1 :] if v is not None]
            non_null = [v for v in values if v is not None]
            neighbours = (before[-1] if before else None, after[0] if after else None)
            aggregates = (
                max(before, default=None),
                sum(before),
                sum(non_null) if non_null else None,
            )
            rows.append((key, position, value))
            expected.append((*rows[-1], *neighbours, *aggregates))
    blocks = [F.floor(F.col("place") / size) for size in block_sizes]
    scanned_df = ordered.scan(
        frame("key string, place int, value int", rows),
        ordered.Ordering(["key"], ["place"], blocks),
        previous=ordered.previous("value"),
        following=ordered.next_non_null("value"),
        highest=ordered.max_before("value"),
        so_far=ordered.sum_before("value"),
        total=ordered.group_total("value"),
    )
    assert_rows(scanned_df, expected)


@pytest.mark.parametrize(
    "limit, most_listed, with_blocks",
    [(3, 9, set()), (2, 9, {1, None}), (2, 1, {1, 2, None})],
)
def test_blocks_are_kept_only_for_oversized_groups(
    frame, settings, monkeypatch, limit, most_listed, with_blocks
):
    settings({ordered.MAX_GROUP_ROWS_KEY: str(limit)})
    monkeypatch.setattr(ordered, "_MOST_LISTED_GROUPS", most_listed)
    rows = [
        (key, position)
        for key, size in ((1, 3), (2, 1), (None, 3))
        for position in range(size)
    ]
    labelled_df = ordered.apply_by_group_size(
        frame("key int, place int", rows),
        ordered.Ordering(["key"], ["place"], [F.col("place")]),
        lambda df, ordering: df.withColumn("has_blocks", F.lit(bool(ordering.blocks))),
    )
    assert_rows(
        labelled_df, [(key, position, key in with_blocks) for key, position in rows]
    )


@pytest.mark.parametrize("nulls_match, null_name", [(False, None), (True, "none")])
def test_lookup_join_with_null_keys(frame, nulls_match, null_name):
    df = frame("key string", [("a",), ("b",), (None,)])
    lookup_df = frame("key string, name string", [("a", "first"), (None, "none")])
    joined_df = lookup_join(df, lookup_df, ["key"], nulls_match=nulls_match)
    assert_rows(joined_df, [("a", "first"), ("b", None), (None, null_name)])


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 100_000, 1, 8).withColumn("key", skewed_key)
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.max("id"), F.max("count")
    )
    assert tuple(joined_df.collect()[0]) == (99_999, 75_001)
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_spreads_skewed_key_across_partitions(frame):
    left = [(0, n) for n in range(30)] + [(1, 0), (2, 0), (None, 0)]
    right = [(0, n // 2) for n in range(40)] + [(1, 5), (3, 5), (None, 5)]
    joined_df = tiled_join(
        frame("key int, a int", left), frame("key int, b int", right), ["key"], 4
    )
    actual = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
    expected = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key is not None
    ]
    assert_rows([row[:3] for row in actual], expected)
    assert len({partition_id for key, _, _, partition_id in actual if key == 0}) > 1


def test_bundle_preserves_rows_and_respects_batch_size(frame, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rows = [("busy", n % 3 or None) for n in range(95)] + [
        (None, 1),
        (None, 1),
        ("rare", None),
    ]
    bundles = collect_rows(
        bundle(frame("key string, value int", rows).coalesce(1), ["key"])
    )
    assert_rows([(key, value) for key, values in bundles for value in values], rows)
    assert len(bundles) == 12 and max(len(values) for _, values in bundles) == 10


@pytest.mark.parametrize("before, after", [(10, 0), (4, 7), (0, 0)])
def test_asof_join(frame, chance, before, after):
    right = {(chance.choice("ab"), chance.randint(-60, 60)) for _ in range(20)}
    left = [(key, time) for key in ("a", "b", "c", None) for time in range(-70, 70)]

    def find_nearest_time(key, time):
        candidates = [t for k, t in right if k == key and -before <= t - time <= after]
        return min(candidates, key=lambda t: (abs(t - time), t), default=None)

    schema = "key string, time long"
    joined_df = asof_join(
        frame(schema, left),
        frame(schema, right),
        ["key"],
        "time",
        "found",
        before,
        after,
    )
    result_df = joined_df.select("key", "time", F.col("found.time").alias("found"))
    assert_rows(result_df, [(*row, find_nearest_time(*row)) for row in left])


@pytest.mark.parametrize("before, after", [(2, 0), (1, 2)])
def test_asof_join_matches_across_time_buckets_and_preserves_nulls_and_duplicates(
    frame, before, after
):
    offsets = range(-before - 1, after + 2)
    cases = [
        (f"{time} {offset}", time, offset)
        for time in range(-50, 50)
        for offset in offsets
    ]
    null_rows = [(None, 0), ("untimed", None), (None, None)]
    left = [(key, time) for key, time, _ in cases] + null_rows
    right = [(key, time + offset) for key, time, offset in cases] + null_rows
    schema = "key string, time long"
    joined_df = asof_join(
        frame(schema, left * 2),
        frame(schema, right),
        ["key"],
        "time",
        "found",
        before,
        after,
    )
    expected = [
        (key, t, t + offset if -before <= offset <= after else None)
        for key, t, offset in cases
    ]
    expected += [(*row, None) for row in null_rows]
    assert_rows(
        joined_df.select("key", "time", F.col("found.time").alias("found")),
        expected * 2,
    )


@pytest.mark.parametrize(
    "times, most_per_record", [(range(0, 5000, 100), 1.3), ([2500], 1.1)]
)
def test_asof_join_shuffles_each_right_row_about_once(
    spark, frame, settings, times, most_per_record
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Put consecutive timestamps in different partitions, as they would be after an aggregation.
    right_df = spark.range(0, 5000, 1, 20).selectExpr(
        "'a' key", "id % 250 * 20 + id div 250 time"
    )
    left_df = frame("key string, time long", [("a", time) for time in times])
    with measured(spark) as metrics:
        actual = collect_rows(
            asof_join(left_df, right_df, ["key"], "time", "found", 10).select(
                "found.time"
            )
        )
    assert_rows(actual, zip(times))
    assert 5000 <= metrics.shuffled_rows < 5000 * most_per_record


@pytest.mark.parametrize("task_rows", ["1", "1000"])
def test_nearest_join(frame, chance, settings, task_rows):
    settings({ordered.MAX_GROUP_ROWS_KEY: task_rows})
    right = [
        (chance.choice("ab"), 1000 * chance.randint(-9, 9), 99 - n) for n in range(20)
    ]
    left = [(key, time) for key in "aabc" for time in range(-12_000, 12_000, 500)]
    joined_df = nearest_join(
        frame("key string, time long", left),
        frame("key string, time long, id int", right),
        ["key"],
        "time",
        "id",
        "found",
    )
    expected = [
        (key, time, min((abs(t - time), n) for k, t, n in right if k == key)[1])
        for key, time in left
        if key != "c"
    ]
    assert_rows(joined_df.select("key", "time", "found.id"), expected)


def test_exact_quantiles(frame, chance):
    groups = {
        n: sorted(chance.randint(-20, 20) for _ in range(n))
        for n in (1, 2, 10, 100, 101)
    }
    df = frame(
        "size int, value int", [(n, v) for n, values in groups.items() for v in values]
    )
    grouped_histogram = quantiles.build_ranked_histogram(
        df, ["size"], "value", 3
    ).groupBy("size")
    assert_rows(
        grouped_histogram.agg(
            quantiles.nearest_rank_percentile("value", 90), quantiles.median("value")
        ),
        [
            (n, v[-(-90 * n // 100) - 1], statistics.median(v))
            for n, v in groups.items()
        ],
    )


@pytest.mark.parametrize("chunk_edges", [40, 10_000])
def test_connected_components_of_path_star_and_random_graphs(
    frame, chance, chunk_edges
):
    edges = [(n, n + 1) for n in range(400)] + [(1000, 1000 + n) for n in range(300)]
    edges += [
        (chance.randint(2000, 2200), chance.randint(2000, 2200)) for _ in range(120)
    ]
    chance.shuffle(edges)
    actual = collect_rows(
        connected_components(frame("src long, dst long", edges), chunk_edges)
    )
    assert len(actual) == len({node for edge in edges for node in edge})
    assert brute_force.group_by_label(actual) == brute_force.components(edges)


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_with_dangling_nodes_and_hub(frame, chance, iterations):
    nodes = list(range(30))
    weights = Counter(
        (chance.choice([0, *nodes[:20]]), chance.randrange(28)) for _ in range(70)
    )
    edges_df = frame(
        "src int, dst int, weight long", [(*edge, w) for edge, w in weights.items()]
    )
    scores_df = pagerank(frame("node int", zip(nodes)), edges_df, iterations)
    assert_rows(scores_df, brute_force.pagerank(nodes, weights, iterations).items())


@pytest.mark.parametrize("block_hops", [25, 10_000])
def test_earliest_arrivals_across_blocks(frame, chance, block_hops):
    hops = [("0", 5, "x", 5), ("y", 5, "z", 5), ("x", 5, "y", 5), ("z", 4, "missed", 9)]
    for _ in range(150):
        departure, (stop, next_stop) = chance.randrange(40), chance.choices(
            range(30), k=2
        )
        hops.append(
            (str(stop), departure, str(next_stop), departure + chance.randrange(8))
        )
    schema = (
        "stop_id string, departs int, next_stop_id string, arrives int, trip_id int"
    )
    start_times = {"0": 5, "1": 0, "alone": 3}
    result_df = earliest_arrivals(
        frame(schema, [(*hop, chance.randrange(9)) for hop in hops]),
        frame("stop_id string, arrival_seconds int", [*start_times.items(), ("0", 30)]),
        block_hops,
    )
    assert_rows(result_df, brute_force.earliest_arrivals(hops, start_times).items())


def generate_edge_case_coordinates(rng, count: int) -> list[tuple[float, float]]:
    """Generate polar, antimeridian, densely clustered and duplicate coordinates."""
    samplers = [
        lambda: (90 - rng.uniform(0, 0.006), rng.uniform(-180, 180)),
        lambda: (rng.uniform(-0.01, 0.01), (rng.uniform(-0.01, 0.01) % 360) - 180),
        lambda: (45 + rng.gauss(0, 1e-5), 7 + rng.gauss(0, 1e-5)),
        lambda: (45 + rng.gauss(0, 0.003), 7 + rng.gauss(0, 0.003)),
        lambda: (45.001, 7.0),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


def create_places_df(frame, id_col: str, coords):
    rows = [(index, *point) for index, point in enumerate(coords)]
    return frame(f"{id_col} int, latitude double, longitude double", rows)


@pytest.mark.parametrize("crowd", [25, spatial.DENSE_CELL_THRESHOLD])
def test_nearest_site(frame, chance, crowd):
    points = generate_edge_case_coordinates(chance, 300)
    sites = generate_edge_case_coordinates(chance, 200)

    def find_nearest(point):
        distance, site = min(
            (brute_force.haversine_metres(point, s), n) for n, s in enumerate(sites)
        )
        return (site, distance) if distance <= 200 else (None, None)

    result_df = spatial.find_nearest_site(
        create_places_df(frame, "point_id", points),
        create_places_df(frame, "site_id", sites),
        200,
        crowd,
    )
    expected = [
        pytest.approx((n, *find_nearest(point)), abs=1e-6)
        for n, point in enumerate(points)
    ]
    assert sorted(collect_rows(result_df)) == expected


def test_nearest_site_respects_join_keys_for_coincident_points(frame):
    points_df = create_places_df(frame, "point_id", [(45.0, 7.0)] * 30)
    sites_df = create_places_df(
        frame, "site_id", [(45 + 1e-5 * n, 7.0) for n in range(40)]
    )
    result_df = spatial.find_nearest_site(
        points_df.withColumn("line", F.col("point_id") % 3),
        sites_df.withColumn("line", F.col("site_id") % 2),
        radius_m=200,
        crowd=4,
        keys=["line"],
    )
    expected = [(n, [0, 1, None][n % 3]) for n in range(30)]
    assert_rows(collect_rows(result_df, "point_id", "site_id"), expected)


@pytest.mark.parametrize("crowd", [25, spatial.DENSE_CELL_THRESHOLD])
def test_spatial_clustering(frame, chance, crowd):
    coords = generate_edge_case_coordinates(chance, 250)
    result_df = spatial.with_cluster(create_places_df(frame, "id", coords), 150, crowd)
    expected = brute_force.cluster_by_distance(dict(enumerate(coords)), 150)
    assert (
        brute_force.group_by_label(collect_rows(result_df, "id", "cluster")) == expected
    )


@pytest.mark.parametrize("tile_series", [3, 256])
def test_correlation_matrix(frame, chance, tile_series):
    series = {
        f"s{n:02}": {
            day: 1e6 + chance.random() for day in chance.sample(range(20), 4 + n)
        }
        for n in range(14)
    }
    series["s14"] = {**dict.fromkeys(range(20), 0.1), 99: 5.0}
    expected = []
    for a, b in combinations(series, 2):
        common_days = series[a].keys() & series[b].keys()
        if len(common_days) >= 5:
            x, y = ([series[name][day] for day in common_days] for name in (a, b))
            correlation = None if b == "s14" else statistics.correlation(x, y)
            expected.append(("g", a, b, len(common_days), correlation))
    rows = [
        ("g", name, *point)
        for name, points in series.items()
        for point in points.items()
    ]
    rows += [("alone", "x", day, float(day)) for day in range(20)]
    points = frame("group string, series string, day int, value double", rows)
    assert_rows(correlation_matrix(points, 5, tile_series), expected)
