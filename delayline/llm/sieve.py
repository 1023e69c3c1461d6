"""A Bloom filter for dropping rows with no possible join match before they are shuffled."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHIFTS = (40, 46, 52, 58)
_MAX_WORDS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """Membership filter for 64-bit hashes, with no false negatives and few false positives.

    Size is capped at 32 MB. False positives rise on very large inputs, so an exact join must follow.
    """

    words: np.ndarray

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self.words.take(hashes & (len(self.words) - 1))
        indices = np.flatnonzero(words != 0)
        for shift in _SHIFTS:
            indices = indices.compress(
                words[indices] >> (hashes[indices] >> shift & 63) & 1
            )
        return indices

    def passes(self, hashes: Column) -> Column:
        """Check whether each hash may be in the filter. Only the hash column is sent to Python."""

        def might_contain(batch: pa.Array) -> pa.Array:
            mask = np.zeros(len(batch), bool)
            mask[self.passing(batch.to_numpy())] = True
            return pa.array(mask)

        return F.arrow_udf(might_contain, "boolean")(hashes)


def build_bloom_filter(df: DataFrame, hashes: Column) -> BloomFilter:
    """Build a Bloom filter from a column of hashes. ``df`` is scanned twice."""
    words = np.zeros(min(1 << (4 * df.count()).bit_length(), _MAX_WORDS), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in _SHIFTS
    )
    nonzero_words = (
        df.select(hashes.alias("hash"))
        .groupBy(F.col("hash").bitwiseAND(len(words) - 1).alias("word"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(words)
