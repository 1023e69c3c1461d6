"""Exact distance searches implemented as equi-joins on grid cells.

The grid is cubic and Earth-centred (ECEF), so the antimeridian and poles need no special handling.
A cell with many points and many candidates is split, and each subcell keeps only the candidates
that can be the nearest neighbour of one of its points (the filtering rule of Kanungo et al., "An
Efficient k-Means Clustering Algorithm", 2002). Dense cells therefore cost extra passes rather than
an all-pairs comparison.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import sum_of
from delayline.functions.geo import EARTH_RADIUS_M, to_cartesian, distance_m
from delayline.operators.components import connected_components
from delayline.operators.joins import lookup_join, repartition_by_keys
from delayline.sources.scratch import materialize

AXES = ("x", "y", "z")
# A subcell is dense if its candidate count exceeds this value and its pair count exceeds its square.
DENSE_CELL_THRESHOLD = 128

# Number of splits along each axis of a dense subcell.
_SPLITS_PER_AXIS = 6
_AXIS_BITS = 21
_SUBCELL_KEY = ["cell", "part"]
# Allows for floating-point error in ECEF coordinates, so that no valid candidate is dropped.
_TOLERANCE_M = 1e-6


def with_ecef_coordinates(df: DataFrame) -> DataFrame:
    """Add ECEF ``x``, ``y`` and ``z`` columns computed from ``latitude`` and ``longitude``."""
    return df.withColumns(to_cartesian(F.col("latitude"), F.col("longitude")))


def cell_id(indexes: Sequence[Column], cell_size_m: float) -> Column:
    """Pack a cell's three axis indexes into a single id."""
    if EARTH_RADIUS_M / cell_size_m >= 2 ** (_AXIS_BITS - 1):
        raise ValueError(f"Cells of {cell_size_m:.1f} m are too small to number.")
    return sum_of(index * 2 ** (_AXIS_BITS * dim) for dim, index in enumerate(indexes))


def containing_cell_id(cell_size_m: float) -> Column:
    """Return the id of the cell containing a row's ``x``, ``y`` and ``z``."""
    return cell_id([F.floor(F.col(axis) / cell_size_m) for axis in AXES], cell_size_m)


def explode_cells_within_radius(
    df: DataFrame, radius_m: float, cell_size_m: float
) -> DataFrame:
    """Explode each row into one per ``cell`` within ``radius_m`` of its ``x``, ``y`` and ``z``."""
    search_radius = radius_m + _TOLERANCE_M
    indexes, axis_distances, exploded = [], [], df
    for axis in AXES:
        coord = F.col(axis)
        index = F.col(f"_index_{axis}")
        index_range = F.sequence(
            F.floor((coord - search_radius) / cell_size_m),
            F.floor((coord + search_radius) / cell_size_m),
        )
        exploded = exploded.withColumn(f"_index_{axis}", F.explode(index_range))
        indexes.append(index)
        axis_distances.append(
            F.greatest(
                F.abs(coord - (index + 0.5) * cell_size_m) - cell_size_m / 2, F.lit(0.0)
            )
        )
    within_radius = sum_of(dist * dist for dist in axis_distances) <= search_radius**2
    return exploded.filter(within_radius).select(
        *df.columns, cell_id(indexes, cell_size_m).alias("cell")
    )


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    crowd: int = DENSE_CELL_THRESHOLD,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest ``site_id`` in the radius and its ``distance_m`` for each ``point_id``.

    Both inputs must have valid ``latitude`` and ``longitude``. Only sites that match a point on
    ``keys`` are considered. Ties are broken by lowest site id, and unmatched points get nulls.
    """
    cell_size_m = 2 * radius_m
    unique_sites = sites.groupBy(*keys, "latitude", "longitude").agg(
        F.min("site_id").alias("site_id")
    )
    points, candidates = _split_dense_cells(
        with_ecef_coordinates(points).withColumn(
            "cell", containing_cell_id(cell_size_m)
        ),
        explode_cells_within_radius(
            with_ecef_coordinates(unique_sites), radius_m, cell_size_m
        ),
        crowd,
        keys,
    )
    match = F.struct(_site_distance().alias("distance_m"), "site_id")
    return (
        _join_within(points, candidates, radius_m, "left")
        .groupBy("point_id")
        .agg(F.min(F.when(F.col("site_id").isNotNull(), match)).alias("match"))
        .select("point_id", "match.site_id", "match.distance_m")
    )


def with_cluster(
    points: DataFrame, radius_m: float, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Add a ``cluster`` id using single-linkage clustering with ``radius_m`` as the threshold.

    Cells are sized so that all points in a cell are within the radius of each other, so one pair
    within the radius is enough to connect two cells. ``points`` is read multiple times.
    """
    cell_size_m = 0.999 * radius_m / math.sqrt(len(AXES))
    indexed_points = with_ecef_coordinates(points).withColumn(
        "node", containing_cell_id(cell_size_m)
    )
    locations = indexed_points.select("latitude", "longitude", *AXES, "node").distinct()
    probes, candidates = _split_dense_cells(
        explode_cells_within_radius(locations, radius_m, cell_size_m).filter(
            F.col("cell") > F.col("node")
        ),
        locations.withColumnRenamed("node", "cell"),
        crowd,
    )
    matched_probes = _join_within(probes, candidates, radius_m, "left_semi")
    edges = matched_probes.select(
        F.col("node").alias("src"), F.col("cell").alias("dst")
    )
    return lookup_join(indexed_points, connected_components(edges), ["node"]).select(
        *points.columns, F.coalesce("component", "node").alias("cluster")
    )


def _site_distance() -> Column:
    return distance_m(
        *map(F.col, ("latitude", "longitude", "site_latitude", "site_longitude"))
    )


def _join_within(
    points: DataFrame, candidates: DataFrame, radius_m: float, how: str
) -> DataFrame:
    renames = {
        name: f"site_{name}" for name in (*_SUBCELL_KEY, "latitude", "longitude")
    }
    same_subcell = [F.col(name) == F.col(renames[name]) for name in _SUBCELL_KEY]
    sites = candidates.drop(*AXES).withColumnsRenamed(renames)
    return points.join(sites, [*same_subcell, _site_distance() <= radius_m], how)


def _split_dense_cells(
    points: DataFrame, candidates: DataFrame, crowd: int, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Assign both inputs to subcells (``part``) of each ``cell``, splitting until none is dense.

    Each point stays in the same subcell as the nearest candidate in its cell with equal ``keys``.
    """
    root_subcell = F.xxhash64(F.lit(0), *keys)
    points = points.withColumn("part", root_subcell)
    candidates = candidates.withColumn("part", root_subcell)
    leaf_points, leaf_candidates = [], []
    is_splittable = F.lit(True)
    while True:
        over_threshold = (
            candidates.groupBy(*_SUBCELL_KEY).count().filter(F.col("count") > crowd)
        )
        if over_threshold.isEmpty():
            break
        exceeds_pair_limit = F.col("points") > crowd**2 / F.col("count")
        boxes = (
            _bounding_boxes(points)
            .join(over_threshold, _SUBCELL_KEY)
            .filter(exceeds_pair_limit & is_splittable)
        )
        dense_subcells = materialize(boxes.drop("count"), "crowded-cells")
        if dense_subcells.isEmpty():
            break
        leaf_points.append(points.join(dense_subcells, _SUBCELL_KEY, "left_anti"))
        leaf_candidates.append(
            candidates.join(dense_subcells, _SUBCELL_KEY, "left_anti")
        )
        points, candidates = _split_subcells(points, candidates, dense_subcells)
        # After pruning, coincident points have only equidistant candidates, so stop splitting them.
        is_splittable = sum_of(F.col(f"half_{axis}") for axis in AXES) > _TOLERANCE_M
    return (
        reduce(DataFrame.unionByName, leaf_points, points),
        reduce(DataFrame.unionByName, leaf_candidates, candidates),
    )


def _bounding_boxes(points: DataFrame, *extra_keys: str) -> DataFrame:
    return points.groupBy(*_SUBCELL_KEY, *extra_keys).agg(
        F.count("*").alias("points"),
        *(((F.max(axis) + F.min(axis)) / 2).alias(f"mid_{axis}") for axis in AXES),
        *(((F.max(axis) - F.min(axis)) / 2).alias(f"half_{axis}") for axis in AXES),
    )


def _split_subcells(
    points: DataFrame, candidates: DataFrame, dense_subcells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each dense subcell's points into smaller boxes and prune the candidates per box."""
    box_size = 2 * F.greatest(*(f"half_{axis}" for axis in AXES)) / _SPLITS_PER_AXIS
    indexes = [
        F.floor(F.try_divide(F.col(axis) - F.col(f"mid_{axis}"), box_size))
        for axis in AXES
    ]
    box_id = F.xxhash64("part", *indexes)
    split_points = materialize(
        points.join(dense_subcells, _SUBCELL_KEY).select(
            *points.columns, box_id.alias("box")
        ),
        "cell-points",
    )
    squared_distance = sum_of(
        F.pow(F.col(axis) - F.col(f"mid_{axis}"), 2) for axis in AXES
    )
    boxes = _bounding_boxes(split_points, "box")
    box_candidates = lookup_join(
        repartition_by_keys(candidates, AXES), boxes, _SUBCELL_KEY, "inner"
    ).withColumns({"part": F.col("box"), "squared": squared_distance})
    nearest_to_centre = box_candidates.groupBy(*_SUBCELL_KEY).agg(
        *(
            F.min_by(name, "squared").alias(f"best_{name}")
            for name in ("squared", *AXES)
        )
    )
    # Prune a candidate if the one nearest the box centre is closer at every corner of the box.
    pruning_bound = sum_of(
        2 * F.col(f"half_{axis}") * F.abs(F.col(axis) - F.col(f"best_{axis}"))
        for axis in AXES
    )
    tolerance = (
        2
        * _TOLERANCE_M
        * (F.sqrt("squared") + sum_of(F.col(f"half_{a}") for a in AXES))
    )
    remaining_candidates = lookup_join(
        box_candidates, nearest_to_centre, _SUBCELL_KEY, "inner"
    ).filter(F.col("squared") - F.col("best_squared") <= pruning_bound + tolerance)
    return (
        split_points.withColumn("part", F.col("box")).drop("box"),
        materialize(
            remaining_candidates.select(*candidates.columns), "cell-candidates"
        ),
    )
