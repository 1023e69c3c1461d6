"""Tiled computation of a correlation matrix for each group of series.

The result has one entry per pair of series in a group, without building a row per pair and day.
Groups of any size are hash-partitioned into tiles, and a task processes two tiles at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.operators.joins import lookup_join, repartition_by_keys
from delayline.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CORRELATION_SCHEMA = (
    "group string, one string, other string, day_count long, correlation double"
)

# A variance below this fraction of its sum of squares has lost too much precision to cancellation.
_MIN_VARIANCE_RATIO = 1e-3


def correlation_matrix(
    points: DataFrame, min_days: int, tile_series: int = 256
) -> DataFrame:
    """Compute Pearson correlations from rows of ``group``, ``series``, ``day`` and ``value``.

    Returns ``group``, ``series_a`` < ``series_b``, ``day_count`` and ``correlation`` for series
    that share at least ``min_days`` days. The correlation is null if either series is constant
    over the shared days.
    """

    def correlate(tiles: pa.Table) -> pa.Table:
        return _correlate_tiles(tiles, max(min_days, 1))

    series = points.groupBy("group", "series").agg(
        F.collect_list(F.struct("day", "value")).alias("points")
    )
    tile_counts = series.groupBy("group").agg(
        F.ceil(F.count("*") / tile_series).alias("tiles")
    )
    tile_pair_keys = ["group", "low", "high"]
    tiled = (
        lookup_join(series, tile_counts, ["group"], "inner")
        .filter(F.size("points") >= min_days)
        .withColumn("tile", F.pmod(F.xxhash64("series"), F.col("tiles")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    return (
        repartition_by_keys(tiled, tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .applyInArrow(correlate, _CORRELATION_SCHEMA)
        .select(
            "group",
            F.least("one", "other").alias("series_a"),
            F.greatest("one", "other").alias("series_b"),
            "day_count",
            "correlation",
        )
    )


def _correlate_tiles(series: pa.Table, min_days: int) -> pa.Table:
    """Compute pairwise correlations between two tiles, or within a single tile."""
    points = pc.list_flatten(series["points"]).combine_chunks()
    days, day_idx = np.unique(points.field("day").to_numpy(), return_inverse=True)
    values = np.full((len(series), len(days)), np.nan)
    values[pc.list_parent_indices(series["points"]).to_numpy(), day_idx] = points.field(
        "value"
    )

    tile_ids = series["tile"].to_numpy()
    low_tile = series["low"][0].as_py()
    high_tile = series["high"][0].as_py()
    observed = (~np.isnan(values)).astype(float)
    shared_days = (observed @ observed.T).astype(np.int64)
    pair_mask = np.outer(tile_ids == low_tile, tile_ids == high_tile) & (
        shared_days >= min_days
    )
    if low_tile == high_tile:
        pair_mask = np.triu(pair_mask, 1)
    left_idx, right_idx = np.nonzero(pair_mask)
    matrix = _pearson_from_sums(values, observed)
    needs_recompute = pair_mask & np.isnan(matrix)
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        matrix[row, needs_recompute[row]] = _pearson(
            values[row], values[needs_recompute[row]]
        )
    correlation = matrix[left_idx, right_idx]
    return pa.table(
        {
            "group": series["group"].take(left_idx),
            "one": series["series"].take(left_idx),
            "other": series["series"].take(right_idx),
            "day_count": shared_days[left_idx, right_idx],
            "correlation": pa.array(correlation, mask=np.isnan(correlation)),
        }
    )


def _pearson_from_sums(values: np.ndarray, observed: np.ndarray) -> np.ndarray:
    """Compute all correlations by matrix products; NaN where shared-day variance is too small."""
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    shared_days = np.maximum(observed @ observed.T, 1)
    sums = centred @ observed.T
    sum_squares = (centred * centred) @ observed.T
    variance = sum_squares - sums * sums / shared_days
    variance[variance <= _MIN_VARIANCE_RATIO * sum_squares] = np.nan
    covariance = centred @ centred.T - sums * sums.T / shared_days
    return np.clip(covariance / np.sqrt(variance * variance.T), -1, 1)


def _pearson(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Correlate ``series`` with each of ``others``, centring each pair over its shared days."""
    shared_mask = ~np.isnan(series) & ~np.isnan(others)
    pairs = np.where(
        shared_mask, [np.broadcast_to(series, others.shape), others], np.nan
    )
    has_variance = (np.fmin.reduce(pairs, axis=2) < np.fmax.reduce(pairs, axis=2)).all(
        axis=0
    )
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.clip((x * y).sum(axis=1) / np.where(has_variance, scale, np.nan), -1, 1)
