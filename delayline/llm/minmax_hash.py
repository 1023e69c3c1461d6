"""Word shingle sets and their min-max hash signatures.

Based on Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Under a random permutation, the
probability that two sets have the same minimum equals their Jaccard similarity, and the same holds
for the maximum. Using both halves the number of permutations and slightly lowers the variance.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from delayline.llm.text import (
    Words,
    as_blobs,
    as_lists,
    chain,
    newline_terminated_bytes,
    is_space,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sorted_distinct,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, signature binary"
)

_MAX_BANDS = 48
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Each text is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing;
    a shorter text forms a single shingle. Two sets are similar if their Jaccard similarity is at
    least ``min_percent`` percent. The LSH bands are sized so that a pair exactly at the threshold
    shares no band with probability at most ``miss_rate``, which drops steeply above the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range.")

    @property
    def layout(self) -> tuple[int, int]:
        """The LSH layout: an even band count and the most rows per band that ``_MAX_BANDS`` allows."""

        def required_bands(rows: int) -> int:
            band_miss_rate = max(1 - (self.min_percent / 100) ** rows, self.miss_rate)
            return 2 * math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)

        rows = max(
            (rows for rows in range(2, 9) if required_bands(rows) <= _MAX_BANDS),
            default=1,
        )
        return required_bands(rows), rows

    @property
    def signature_bytes(self) -> int:
        """The size of a sketch's signature in bytes."""
        return 2 * math.ceil(math.prod(self.layout) / 8)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        data, offsets = newline_terminated_bytes(pc.ascii_lower(texts))
        words = Words.find(data, offsets, ~is_space(data))
        shingles, bounds = words.grams(self.shingle_words)
        sets = [
            sorted_distinct(shingles[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]
        for short_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.shingle_words)
        ):
            word_hashes = words.hashes[
                words.offsets[short_idx] : words.offsets[short_idx + 1]
            ]
            sets[short_idx] = reduce(chain, word_hashes[:, None])
        return sets

    def extremes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its minimum under each permutation, followed by its maxima.

        Each permutation multiplies the 32-bit hashes by an odd number.
        """
        bands, rows = self.layout
        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=(bands * rows // 2, 1), dtype=np.uint32) | 1
        )
        minima = np.full((len(sets), len(multipliers)), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for shingles, set_minima, set_maxima in zip(sets, minima, maxima):
            for start in range(0, len(shingles), _CHUNK_SIZE):
                permuted = multipliers * shingles[start : start + _CHUNK_SIZE].astype(
                    np.uint32
                )
                np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
                np.maximum(set_maxima, permuted.max(axis=1), out=set_maxima)
        return np.hstack([minima, maxima])

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute a ``SKETCH_SCHEMA`` struct for each text.

        Equal sets have equal digests. Each band holds only minima or only maxima, so its values
        are independent. The signature stores two bits of each value, in two bit planes.
        """
        sets = self.shingle_sets(texts)
        hash_values = self.extremes(sets).astype(np.uint64)
        bands, rows = self.layout
        band_seeds = mix64(np.arange(1, bands + 1, dtype=np.uint64))
        band_keys = reduce(
            chain, np.moveaxis(hash_values.reshape(-1, bands, rows), 2, 0), band_seeds
        )
        mixed = mix64(hash_values)
        bit_planes = np.hstack(
            [np.packbits(mixed & bit != 0, axis=1) for bit in (1, 2)]
        )
        row_offsets = np.arange(len(sets) + 1)
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, sets), pa.int64()),
                pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                as_lists(band_keys.ravel().view(np.int64), row_offsets * bands),
                as_blobs(bit_planes, row_offsets),
            ],
            ["n_shingles", "digest", "bands", "signature"],
        )

    def by_signatures(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build an approximate similarity predicate from signatures.

        A pair is rejected only if it is more than five standard deviations below the threshold.
        """
        num_hashes = math.prod(self.layout)
        mismatch_rate = 0.75 * (1 - self.min_percent / 100)
        max_mismatches = num_hashes * mismatch_rate + 5 * math.sqrt(
            num_hashes * mismatch_rate * (1 - mismatch_rate)
        )
        packed = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8)
        bit_planes = packed.reshape(len(signatures), 2, -1)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            diff_bits = bit_planes[candidates] ^ bit_planes[query]
            return (
                np.bitwise_count(diff_bits[:, 0] | diff_bits[:, 1]).sum(axis=1)
                <= max_mismatches
            )

        return is_similar

    def by_sets(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build an exact Jaccard predicate from full shingle sets. Every text must contain a word."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        starts = lengths_to_offsets(sizes)

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            probes = shingles[concat_ranges(starts[candidates], sizes[candidates])]
            is_match = (
                sets[query].take(np.searchsorted(sets[query], probes), mode="clip")
                == probes
            )
            overlap = np.add.reduceat(
                is_match, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            return 100 * overlap >= self.min_percent * (
                sizes[query] + sizes[candidates] - overlap
            )

        return is_similar
