"""Count how often the n-grams at each token of a corpus occur in its training split.

The count table is as large as the corpus, so it is never collected or broadcast. Documents are
packed into blocks. Each block sends its distinct n-grams and their local counts to the hash ranges
that own them; each range sums the counts and responds in request order. An n-gram therefore costs
one entry per block regardless of its frequency, and many entries are shuffled as a single row.

An n-gram is identified by its hash range and 48 more hash bits. The number of ranges grows with the
corpus, so at any scale fewer than one n-gram in a hundred million has a hash collision.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.llm.frames import checkpoint_to_storage
from delayline.llm.text import (
    Words,
    as_blobs,
    chain,
    newline_terminated_bytes,
    is_space,
    lengths_to_offsets,
    raw_bytes,
    rebatch,
)

# Dataset splits, stored in the ``part`` column. The first two together form the training split.
RETAINED = "retained"
HELD_OUT = "held_out"
UNSEEN = "unseen"

_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)
_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
_TOKENS_PER_RANGE = 1_000_000

_BLOCK_SCHEMA = "part string, n_tokens bigint, doc_ids array<bigint>, offsets array<bigint>, text binary"
_COUNT_REQUEST_SCHEMA = (
    "block bigint, part string, range bigint, keys binary, counts binary"
)
_COUNT_RESPONSE_SCHEMA = "block bigint, part string, range bigint, training binary, retained binary, types bigint"


@dataclass(frozen=True)
class Tokens:
    """A block's word hashes, with an end token after each text, and the offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: pa.Table | pa.RecordBatch) -> "Tokens":
        """Tokenize a table that contains a single block."""
        data = np.frombuffer(
            zstandard.decompress(block["text"][0].as_buffer()), np.uint8
        )
        words = Words.find(data, block["offsets"][0].values.to_numpy(), ~is_space(data))
        return cls(
            np.insert(words.hashes, words.offsets[1:], _END),
            lengths_to_offsets(words.counts + 1),
        )

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def grams(self, size: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, padded at the start of each text."""
        if size == 1:
            return self.hashes
        return chain(self.previous(self.grams(size - 1), _START), self.hashes)


def pack_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Pack (``doc_id``, ``text``, ``part``) into numbered single-split blocks of ASCII-lowercased text."""
    blocks = docs.mapInArrow(
        partial(_pack_batches, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    return checkpoint_to_storage(
        blocks.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )


def _pack_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each split into full blocks, since a small block shuffles as many rows as a full one."""
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for batch in rebatch(batches, "text", block_bytes // 8):
        for split in batch["part"].unique().to_pylist():
            buffers[split].append(batch.filter(pc.equal(batch["part"], split)))
            buffered_bytes[split] += buffers[split][-1].nbytes
            if buffered_bytes[split] >= block_bytes:
                del buffered_bytes[split]
                yield _build_block(split, pa.concat_batches(buffers.pop(split)))
    for split, remaining_batches in buffers.items():
        yield _build_block(split, pa.concat_batches(remaining_batches))


def _build_block(split: str, docs: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = newline_terminated_bytes(pc.ascii_lower(docs["text"]))
    num_words = np.count_nonzero(np.diff(is_space(data), prepend=True)) // 2
    return pa.record_batch(
        {
            "part": [split],
            "n_tokens": [num_words + len(docs)],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "offsets": [offsets],
            "text": [zstandard.compress(data, 1)],
        }
    )


def _count_type(corpus_tokens: int) -> str:
    """Return the uint32 dtype if it can hold every count in the corpus, otherwise uint64."""
    return "<u4" if corpus_tokens < 2**32 else "<u8"


def count_ngrams(blocks: DataFrame, size: int, corpus_tokens: int) -> DataFrame:
    """Count n-grams of length ``size``, returning one response row per block and hash range.

    The ``types`` column sums to the number of distinct n-grams in the training split.
    """

    def resolve_requests(requests: pa.Table) -> pa.Table:
        return _resolve_count_requests(requests, _count_type(corpus_tokens))

    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    ranges = max(math.ceil(corpus_tokens / _TOKENS_PER_RANGE), 4 * parallelism)
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, size, ranges), _COUNT_REQUEST_SCHEMA
    )
    responses = requests.groupBy("range").applyInArrow(
        resolve_requests, _COUNT_RESPONSE_SCHEMA
    )
    return checkpoint_to_storage(responses.withColumn("size", F.lit(size)), "counts")


def counts_per_token(
    tokens: Tokens, responses: pa.Table, size: int, count_col: str, corpus_tokens: int
) -> np.ndarray:
    """Look up the count of the n-gram ending at each token in the block's ``responses``.

    ``count_col`` is ``training``; held-out blocks also support ``retained``.
    """
    matching_responses = responses.select(["range", count_col]).filter(
        pc.equal(responses["size"], size)
    )
    packed, _ = raw_bytes(
        matching_responses.sort_by("range")[count_col].combine_chunks()
    )
    _, ngram_idx = np.unique(tokens.grams(size), return_inverse=True)
    return packed.view(_count_type(corpus_tokens))[ngram_idx]


def _resolve_count_requests(requests: pa.Table, count_dtype: str) -> pa.Table:
    packed, byte_offsets = raw_bytes(requests["keys"].combine_chunks())
    keys = packed.view(_KEY_DTYPE)
    offsets = byte_offsets // _KEY_DTYPE.itemsize
    counts = raw_bytes(requests["counts"].combine_chunks())[0].view("<u4")
    _, ngram_idx = np.unique(
        keys["high"].astype(np.int64) << 32 | keys["low"], return_inverse=True
    )

    splits = requests["part"].to_numpy()
    lengths = np.diff(offsets)
    is_held_out = np.repeat(splits == HELD_OUT, lengths)
    retained_counts = np.bincount(
        ngram_idx, counts * np.repeat(splits == RETAINED, lengths)
    )
    training_counts = retained_counts + np.bincount(
        ngram_idx[is_held_out], counts[is_held_out], len(retained_counts)
    )
    distinct_counts = np.zeros(len(requests), np.int64)
    distinct_counts[0] = np.count_nonzero(training_counts)
    held_out_offsets = lengths_to_offsets(lengths * (splits == HELD_OUT))
    return pa.table(
        {
            **{name: requests[name] for name in ("block", "part", "range")},
            "training": as_blobs(
                training_counts.astype(count_dtype)[ngram_idx], offsets
            ),
            "retained": as_blobs(
                retained_counts[ngram_idx[is_held_out]].astype(count_dtype),
                held_out_offsets,
            ),
            "types": distinct_counts,
        }
    )


def _build_count_requests(
    size: int, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    range_starts = np.arange(ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        ngrams, counts = np.unique(Tokens.of(block).grams(size), return_counts=True)
        keys = np.empty(len(ngrams), _KEY_DTYPE)
        keys["low"], keys["high"] = ngrams, ngrams >> 32
        lengths = np.diff(np.searchsorted(ngrams, range_starts), append=len(ngrams))
        nonempty_ranges = np.flatnonzero(lengths)
        offsets = lengths_to_offsets(lengths[nonempty_ranges])
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(nonempty_ranges)),
                "part": pa.repeat(block["part"][0], len(nonempty_ranges)),
                "range": nonempty_ranges,
                "keys": as_blobs(keys, offsets),
                "counts": as_blobs(counts.astype("<u4"), offsets),
            }
        )
