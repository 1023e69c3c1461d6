"""Skew-resistant joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_of


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions
    of ``rows``. Skew join optimization only applies when the join itself shuffles both sides, which
    is not the case if the lookup table was just aggregated by the same keys. Adding the key hash
    to the join condition forces a separate shuffle.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*key_aliases.values())
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases),
        all_of([hash_condition, *key_conditions]),
        how,
    )
    return joined.drop(*key_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = 2_000
) -> DataFrame:
    """Run a salted inner join for keys that may be skewed on both sides.

    Such a key can be too small in bytes to trigger Spark's skew handling, yet produce many matches.
    Its right rows are salted into tiles of about ``tile_rows``, and its left rows are replicated
    to every tile. ``right`` is read more than once.
    """
    tile_count_agg = F.ceil(F.count("*") / tile_rows).alias("_tiles")
    skewed_keys = right.groupBy(*keys).agg(tile_count_agg).filter(F.col("_tiles") > 1)
    if skewed_keys.isEmpty():
        return left.join(right, list(keys))
    num_tiles = F.coalesce("_tiles", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    salt = F.pmod(F.xxhash64(*right.columns), num_tiles)
    replicated_left = (
        lookup_join(left, skewed_keys, keys)
        .withColumn("_tile", all_salts)
        .drop("_tiles")
    )
    salted_right = (
        lookup_join(right, skewed_keys, keys).withColumn("_tile", salt).drop("_tiles")
    )
    join_keys = [*keys, "_tile"]
    return (
        repartition_by_keys(replicated_left, join_keys)
        .join(repartition_by_keys(salted_right, join_keys), join_keys)
        .drop("_tile")
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work on a small input.

    The explicit partition count stops adaptive query execution from coalescing the small
    partitions into one task.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
