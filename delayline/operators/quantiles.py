"""Exact order statistics without collecting a group's values into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.operators.ordered import Ordering, group_total, scan, sum_before


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Add a count (``copies``), rows ``below`` and group ``total`` to each key's distinct values.

    Duplicate values are aggregated before the shuffle, and distinct values are ranked in blocks
    of width ``block_width``.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    ordering = Ordering(keys, [value_col], [F.floor(F.col(value_col) / block_width)])
    return scan(
        histogram, ordering, below=sum_before("copies"), total=group_total("copies")
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate a ranked histogram to the value at the given 1-based rank."""
    return F.max(F.when(F.col("below") < rank, F.col(value_col)))


def nearest_rank_percentile(value_col: str, percentile: int) -> Column:
    """Aggregate a ranked histogram to the given percentile, using the nearest-rank method."""
    return value_at_rank(value_col, F.expr(f"(total * {percentile} + 99) div 100"))


def median(value_col: str) -> Column:
    """Aggregate a ranked histogram to its median, averaging the middle pair for even counts."""
    lower_rank = F.expr("(total + 1) div 2")
    upper_rank = F.expr("total div 2 + 1")
    return (
        value_at_rank(value_col, lower_rank) + value_at_rank(value_col, upper_rank)
    ) / 2
