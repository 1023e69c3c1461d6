"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in training documents.

Item skip-grams (word pairs) that are rare in the corpus are used as seeds. Joining on the seeds
produces candidate passage-item pairs, which are scored with Smith-Waterman alignment. Case and
punctuation are ignored. Only documents with enough seed hits are shuffled.

Seed filtering has no false negatives. After its first matching word, an alignment gains two points
for a match that directly follows the previous one in both texts, one point if it skips a word in
either or both, and nothing if it skips more. The shared pairs of words one or two positions apart
therefore give an upper bound on the alignment score, and a passage is pruned only if that bound is
below the match threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayline.llm.frames import (
    private_name,
    checkpoint_to_storage,
    with_struct_fields,
    select_preserving_columns,
)
from delayline.llm.sieve import BloomFilter, build_bloom_filter
from delayline.llm.text import (
    Words,
    as_lists,
    chain,
    newline_terminated_bytes,
    in_range,
    is_letter,
    lengths_to_offsets,
    concat_ranges,
    rebatch,
    make_text_udf,
)
from delayline.operators.joins import lookup_join

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
# Derived from the scores above: the maximum gain of a skip-gram, keyed by the distance between its
# words, and the maximum length of a match as a multiple of the item length.
_GRAM_WEIGHTS = {1: 2, 2: 1}
_ALIGNMENT_RADIUS = 3

_MATCH_TYPE = pa.struct(
    {
        "candidate": pa.int32(),
        "score": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for matching a passage to a benchmark item.

    A skip-gram is *common* if it occurs more than ``common_count`` times in the corpus and more
    than ``common_rate`` times per document. At most ``max_common_share`` of an item's skip-grams
    are pruned as common, most frequent first, and the rest are seeds. Every passage is credited
    with the pruned skip-grams, so these three settings affect performance but never the result.

    Alignment scores are compared in units of matching words. A match must score ``min_share`` of
    the item length, but at least ``min_words`` (or the whole item, if shorter). A score of
    ``enough_words`` is sufficient for any item. Items shorter than ``min_item_words`` never match.
    """

    min_item_words: int = 3
    common_count: int = 20
    common_rate: float = 1e-4
    max_common_share: float = 0.2
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def needed(self, item_length: int) -> float:
        """Return the minimum score, in matching words, to match an item of this length."""
        return min(
            max(self.min_share * item_length, self.min_words),
            self.enough_words,
            item_length,
        )


def with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``copies``, an array of the ``benchmark`` items (``item_id``, ``text``) in each document.

    Each match has the ``item_id``, a ``score`` (1 for an exact match), and the ``start`` and
    exclusive ``end`` of the passage in code points. Matches are sorted by descending score, then by
    item. If an item occurs several times, its best occurrence is reported, the earliest on ties.

    Null and empty texts, and items shorter than ``min_item_words``, never match. Each row is
    evaluated on its own full text, so null and duplicate ids are safe. Identical items are
    deduplicated. An empty benchmark produces no matches. Other columns are preserved.
    """
    row_col = private_name("row")
    pairs_col = private_name("pairs")
    row_key = F.xxhash64("doc_id", "text")
    valid_text = F.make_valid_utf8("text")
    texts = docs.select(row_key.alias("row"), valid_text.alias("text"))
    candidates = checkpoint_to_storage(
        _find_candidates(texts, _prepare_benchmark_items(benchmark, config), config),
        "candidates",
    )

    def align(texts: pa.Array, item_words: pa.Array, cells: pa.Array) -> pa.Array:
        return _align_candidates(texts, item_words, cells, config)

    def resolve_item_id(match: Column) -> Column:
        item_id = F.col(pairs_col)[match.candidate].item_id.alias("item_id")
        return F.struct(
            item_id, *(match[name].alias(name) for name in ("score", "start", "end"))
        )

    align_udf = F.arrow_udf(
        align, "array<struct<candidate:int,score:double,start:long,end:long>>"
    )
    matches = align_udf(valid_text, F.col(pairs_col).words, F.col(pairs_col).cells)
    is_candidate = build_bloom_filter(candidates, F.col("row")).passes(row_key)
    # Rebalance to avoid skew: matches tend to cluster in the input, and alignment is expensive.
    candidate_docs = (
        docs.filter(is_candidate).hint("rebalance").withColumn(row_col, row_key)
    )
    joined_docs = lookup_join(
        candidate_docs, candidates.toDF(row_col, pairs_col), [row_col]
    )
    scored_docs = with_struct_fields(
        joined_docs, F.struct(F.transform(matches, resolve_item_id).alias("copies"))
    )
    return scored_docs.drop(row_col, pairs_col).union(
        docs.filter(~is_candidate).withColumn("copies", F.array())
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, where ``with_benchmark_matches`` finds no match."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return with_benchmark_matches(df, benchmark, config).filter(
            F.size("copies") == 0
        )

    return select_preserving_columns(docs, filter_uncontaminated)


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize into lowercase alphanumeric words. Return the words and their byte buffer."""
    data, offsets = newline_terminated_bytes(pc.utf8_lower(texts))
    return Words.find(data, offsets, is_letter(data) | in_range(data, "0", "9")), data


def _hash_skipgrams(words: Words, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of all word pairs ``step`` apart within a text, and the per-text offsets."""
    hashes = chain(words.hashes[:-step], words.hashes[step:]).view(np.int64)
    counts = np.maximum(words.counts - step, 0)
    return hashes.take(concat_ranges(words.offsets[:-1], counts)), lengths_to_offsets(
        counts
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Deduplicate benchmark items and add an ``item`` key and hashed ``words`` and ``grams``.

    Skip-grams are grouped by step. ``needed`` is the total gain they must contribute to a match.
    """
    step_names = [f"step{step}" for step in _GRAM_WEIGHTS]

    def hash_items(texts: pa.Array) -> pa.Array:
        words, _ = _words(texts)
        min_scores = np.ceil([MATCH * config.needed(count) for count in words.counts])
        fields = [
            as_lists(words.hashes.view(np.int64), words.offsets),
            pa.StructArray.from_arrays(
                [as_lists(*_hash_skipgrams(words, step)) for step in _GRAM_WEIGHTS],
                step_names,
            ),
            pa.array(np.maximum(min_scores - MATCH, 1).astype(np.int32)),
        ]
        return pa.StructArray.from_arrays(fields, ["words", "grams", "needed"])

    grams_schema = ", ".join(f"{name}: array<bigint>" for name in step_names)
    hash_udf = make_text_udf(
        hash_items, f"words array<bigint>, grams struct<{grams_schema}>, needed int"
    )
    distinct_items = benchmark.select("item_id", "text").distinct()
    keyed_items = distinct_items.withColumn("item", F.xxhash64("item_id", "text"))
    items = with_struct_fields(keyed_items, hash_udf(F.make_valid_utf8("text"))).drop(
        "text"
    )
    return checkpoint_to_storage(
        items.filter(F.size("words") >= config.min_item_words), "items"
    )


def _find_candidates(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each candidate row's items and the cells that may contain a match's first seed.

    A cell is a fixed-size segment of the document with the same word count as the item.
    """

    def has_enough_seed_hits(position: Column, index: Column) -> Column:
        return F.get(
            "gains", index + F.col("needed") - 1
        ) - position < _ALIGNMENT_RADIUS * F.col("length")

    def to_cell_index(position: Column) -> Column:
        return F.floor(position / F.col("length"))

    seeds = checkpoint_to_storage(_select_seed_grams(texts, items, config), "seeds")
    gain = F.least("gain", "item_gain")
    # Each position appears once per point of gain of the best seed starting there.
    positions_by_gain = [
        F.collect_set(F.when(gain >= min_gain, F.col("position")))
        for min_gain in _GRAM_WEIGHTS.values()
    ]
    cells = F.array_distinct(
        F.transform(F.filter("gains", has_enough_seed_hits), to_cell_index)
    )
    candidate_pairs = (
        lookup_join(_find_gram_occurrences(texts, seeds), seeds, ["gram"], "inner")
        .groupBy("row", "item", "length", "needed")
        .agg(F.sort_array(F.concat(*positions_by_gain)).alias("gains"))
        .select("row", "item", cells.alias("cells"))
        .filter(F.size("cells") > 0)
    )
    return (
        lookup_join(
            candidate_pairs, items.select("item", "item_id", "words"), ["item"], "inner"
        )
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "words", "cells"))).alias(
                "pairs"
            )
        )
    )


def _select_seed_grams(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each item's seeds by pruning skip-grams that are common in the corpus.

    ``needed`` is reduced by the maximum gain of the pruned skip-grams. That gain is capped at half
    of ``needed``, so a match always hits some seeds, however common its words are.
    """

    def get_weighted_grams(step: int) -> Column:
        gain = F.lit(_GRAM_WEIGHTS[step]).alias("gain")
        return F.transform(
            f"grams.step{step}", lambda gram: F.struct(gram.alias("gram"), gain)
        )

    exploded_grams = F.inline(F.concat(*map(get_weighted_grams, _GRAM_WEIGHTS)))
    grams = (
        items.select("item", F.size("words").alias("length"), "needed", exploded_grams)
        .groupBy("item", "length", "needed", "gram")
        .agg(F.max("gain").alias("item_gain"), F.sum("gain").alias("total_gain"))
    )
    common_threshold = max(config.common_count, config.common_rate * texts.count())
    gram_counts = _find_gram_occurrences(texts, grams).groupBy("gram").count()
    item_window = Window.partitionBy("item")
    frequency_window = item_window.orderBy(F.desc_nulls_last("count"), "gram")
    is_pruned = (
        F.col("count").isNotNull()
        & (
            F.row_number().over(frequency_window)
            <= config.max_common_share * F.count("*").over(item_window)
        )
        & (F.sum("total_gain").over(frequency_window) <= F.col("needed") / 2)
    )
    pruned_gain = F.sum(
        F.when(F.col("given_up"), F.col("total_gain")).otherwise(0)
    ).over(item_window)
    return (
        lookup_join(
            grams, gram_counts.filter(F.col("count") > common_threshold), ["gram"]
        )
        .withColumn("given_up", is_pruned)
        .withColumn("needed", (F.col("needed") - pruned_gain).cast("int"))
        .filter(~F.col("given_up"))
        .select("item", "length", "needed", "gram", "item_gain")
    )


def _find_gram_occurrences(texts: DataFrame, grams: DataFrame) -> DataFrame:
    """Return each ``row`` and word ``position`` of ``grams``, plus Bloom filter false positives."""
    filter_fn = partial(_filter_grams, sieve=build_bloom_filter(grams, F.col("gram")))
    return texts.mapInArrow(
        filter_fn, "row bigint, position bigint, gram bigint, gain int"
    )


def _filter_grams(
    batches: Iterator[pa.RecordBatch], sieve: BloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        words, _ = _words(batch["text"])
        for step, gain in _GRAM_WEIGHTS.items():
            grams, offsets = _hash_skipgrams(words, step)
            hit_indices = sieve.passing(grams)
            text_indices = np.searchsorted(offsets, hit_indices, "right") - 1
            gains = np.full(len(hit_indices), gain, np.int32)
            columns = [
                batch["row"].take(text_indices),
                hit_indices - offsets[text_indices],
                grams[hit_indices],
                gains,
            ]
            yield pa.record_batch(columns, ["row", "position", "gram", "gain"])


def _align_candidates(
    texts: pa.Array, item_words: pa.Array, cells: pa.Array, config: OverlapConfig
) -> pa.Array:
    matches = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(cells.is_valid()).to_pylist():
        words, data = _words(texts.slice(row, 1))
        for candidate_index, (item, seed_cells) in enumerate(
            zip(item_words[row], cells[row])
        ):
            score, word_start, word_end = _find_best_alignment(
                words.hashes.view(np.int64),
                item.values.to_numpy(),
                seed_cells.values.to_numpy(),
            )
            if score >= MATCH * config.needed(len(item)):
                byte_span = (words.starts[word_start], words.ends[word_end - 1])
                start, end = (
                    np.count_nonzero(data[:offset] & 0xC0 != 0x80)
                    for offset in byte_span
                )
                matches[row].append(
                    (candidate_index, score / MATCH / len(item), start, end)
                )
        matches[row].sort(key=lambda match: -match[1])
    return pa.array(matches, pa.list_(_MATCH_TYPE))


def _find_best_alignment(
    words: np.ndarray, item: np.ndarray, cells: np.ndarray
) -> tuple[int, int, int]:
    """Return the best alignment near a seed, merging adjacent or overlapping search windows."""
    cells = np.sort(cells)
    results = []
    for cell_group in np.split(
        cells, np.flatnonzero(np.diff(cells) > 2 * _ALIGNMENT_RADIUS + 1) + 1
    ):
        window_start = max(cell_group[0] - _ALIGNMENT_RADIUS, 0) * len(item)
        window_end = (cell_group[-1] + _ALIGNMENT_RADIUS + 1) * len(item)
        score, start, end = smith_waterman(item, words[window_start:window_end])
        results.append((score, window_start + start, window_start + end))
    return max(results, key=lambda result: result[0])


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in the passage.

    The scoring matrix is filled row by row. Each entry packs the score and the alignment's start as
    ``score * scale + start``, so no traceback is needed, and gaps along a row reduce to a running
    maximum. Ties go to the alignment that ends first, so the result does not depend on how the text
    is split.
    """
    initial_row = np.arange(len(passage) + 1)
    scale = len(initial_row)
    gap_offsets = -GAP * scale * initial_row
    row, best = initial_row, (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        end = int((row // scale).argmax())
        score, start = divmod(int(row[end]), scale)
        if (score, -end) > (best[0], -best[2]):
            best = (score, start, end)
    return best
