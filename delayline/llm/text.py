"""Vectorised text utilities that process batches of documents as flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# This batch size keeps a task's working arrays small and mostly within the CPU cache.
_BATCH_BYTES = 1 << 19
_ROW_BYTES = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, emitting each as soon as ``column`` reaches ``max_bytes``.

    The column holds either the values to measure or their sizes in bytes. Rows are never split.
    """
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        values = batch[column]
        sizes = values if pa.types.is_integer(values.type) else pc.binary_length(values)
        offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy() + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.concat_batches(pending)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF of SQL type ``return_type`` that applies ``func`` to small text batches."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = rebatch([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return F.arrow_udf(apply_in_batches, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values.compress(is_first)


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``as_lists``, but return binary values, which Spark transfers without deserialising."""
    values = np.ascontiguousarray(values)
    row_bytes = values.nbytes // max(len(values), 1)
    byte_offsets = pa.array(offsets * row_bytes, pa.int32())
    data_buffer = pa.py_buffer(values.reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], data_buffer],
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    blobs = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(blobs) + 1, 4 * blobs.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``raw_bytes``, but append a newline to each text so that no word spans two texts."""
    return raw_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters. ``data`` must be lowercased UTF-8.

    All non-ASCII characters count as letters, except Latin-1 symbols and general punctuation.
    """
    mask = in_range(data, "a", "z") | (data >= 0x80)
    symbol_idx = np.flatnonzero(data[:-1] == 0xC2)
    punct_idx = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    mask[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return mask


def byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return sliding windows of ``width`` bytes as little-endian integers, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection where each input bit affects all output bits."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. ``first`` must already contain hashes."""
    return mix64(first * _HASH_MULTIPLIER + second)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processed in 8-byte blocks."""
    windows = byte_windows(data, 8)
    lengths = ends - starts
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * _HASH_MULTIPLIER
    long_spans = np.flatnonzero(lengths > 8)
    if long_spans.size:
        extra_blocks = (lengths[long_spans] - 1) >> 3
        span_idx = np.repeat(long_spans, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        blocks = windows[starts[span_idx] + offsets] & _LOW_BYTE_MASKS.take(
            lengths[span_idx] - offsets, mode="clip"
        )
        block_hashes = chain(mix64(blocks), offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word hashes and byte spans for a batch. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Split ``newline_terminated_bytes`` output into words: runs of bytes set in ``word_mask``."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(hash_spans(data, starts, ends), starts, ends, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams within each text, and each text's offset into them."""
        num_windows = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:num_windows]
        for shift in range(1, n):
            hashes = chain(hashes, self.hashes[shift : shift + num_windows])
        counts = np.maximum(self.counts - n + 1, 0)
        return hashes.take(
            concat_ranges(self.offsets[:-1], counts)
        ), lengths_to_offsets(counts)
