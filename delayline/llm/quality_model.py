"""Text quality scoring with gradient-boosted trees trained on document-level statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.llm.boosting import (
    BoostingConfig,
    GradientBoostedTrees,
    fit_boosted_trees,
)
from delayline.llm.frames import checkpoint_to_storage, uniform
from delayline.llm.text import (
    Words,
    as_lists,
    newline_terminated_bytes,
    hash_spans,
    in_range,
    is_space,
    sorted_distinct,
    make_text_udf,
)

_BYTES = np.arange(256, dtype=np.uint8)
_BYTE_CLASSES = {
    "capital_share": in_range(_BYTES, "A", "Z"),
    "digit_share": in_range(_BYTES, "0", "9"),
    "non_ascii_share": _BYTES >= 0x80,
    "period_share": _BYTES == ord("."),
    "comma_share": np.isin(_BYTES, list(b",;:")),
    "exclamation_share": np.isin(_BYTES, list(b"!?")),
    "symbol_share": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_{|}~")),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "sentence_line_share",
    "repeated_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Nulls are treated as empty strings."""
    data, offsets = newline_terminated_bytes(texts)
    words = Words.find(data, offsets, ~is_space(data))
    features = {
        **_byte_statistics(data, offsets),
        **_word_statistics(words),
        **_line_statistics(data, offsets, words),
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the mean of the integer values in each segment, or 0 for an empty segment."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])[offsets]
    return np.diff(prefix_sums) / np.maximum(np.diff(offsets), 1)


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in the same text."""
    row_bits = len(offsets).bit_length()
    row_prefixes = np.arange(len(offsets), dtype=np.uint64) << (64 - row_bits)
    counts = np.diff(offsets)
    distinct_keys = sorted_distinct(
        np.repeat(row_prefixes[:-1], counts) | (hashes >> row_bits)
    )
    return (
        counts - np.diff(np.searchsorted(distinct_keys, row_prefixes))
    ) / np.maximum(counts, 1)


def _byte_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(offsets)
    counts = np.bincount(
        256 * _row_indices(offsets) + data, minlength=256 * len(sizes)
    ).reshape(-1, 256)
    surprisal = np.log2(sizes[:, None] / np.maximum(counts, 1))
    return {
        **{
            name: counts[:, mask].sum(axis=1) / sizes
            for name, mask in _BYTE_CLASSES.items()
        },
        "byte_entropy": (counts * surprisal).sum(axis=1) / sizes,
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    is_consecutive_repeat = words.hashes == np.roll(words.hashes, 1)
    is_consecutive_repeat[words.offsets[:-1][words.counts > 0]] = False
    return {
        "words": words.counts,
        "mean_word_bytes": _segment_means(lengths, words.offsets),
        "short_word_share": _segment_means(lengths <= 3, words.offsets),
        "long_word_share": _segment_means(lengths >= 15, words.offsets),
        "repeated_word_share": _duplicate_ratio(words.hashes, words.offsets),
        "stutter_share": _segment_means(is_consecutive_repeat, words.offsets),
        "repeated_trigram_share": _duplicate_ratio(*words.grams(3)),
    }


def _line_statistics(
    data: np.ndarray, offsets: np.ndarray, words: Words
) -> dict[str, np.ndarray]:
    """Compute statistics over non-blank lines, ignoring leading and trailing whitespace."""
    words_before_newline = np.searchsorted(
        words.starts, np.flatnonzero(data == ord("\n"))
    )
    word_offsets = sorted_distinct(np.append(words_before_newline, 0))
    starts = words.starts[word_offsets[:-1]]
    ends = words.ends[word_offsets[1:] - 1]
    line_offsets = np.searchsorted(starts, offsets)
    return {
        "words_per_line": _segment_means(np.diff(word_offsets), line_offsets),
        "sentence_line_share": _segment_means(
            np.isin(data[ends - 1], list(b'.!?"')), line_offsets
        ),
        "repeated_line_share": _duplicate_ratio(
            hash_spans(data, starts, ends), line_offsets
        ),
    }


def _statistics_lists(texts: pa.Array) -> pa.Array:
    return as_lists(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> GradientBoostedTrees:
    """Train a classifier on the ``quality`` (0 or 1) in ``labels``, joined to ``docs`` on ``doc_id``.

    The trees are fitted on the statistics of at most ``max_examples`` documents, sampled by a hash
    of their ids. Null ids and labels are skipped, and a document with several labels counts once,
    with its mean label. With no training examples, the model always predicts 0.5.
    """
    grouped_labels = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id")
    targets = grouped_labels.agg(F.avg(F.col("quality").cast("double")).alias("label"))
    valid_labels = checkpoint_to_storage(
        targets.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), "labels"
    )
    sample_key = uniform(F.lit("quality"), "doc_id")
    presampled = valid_labels.filter(
        sample_key < 1.05 * max_examples / max(valid_labels.count(), 1)
    )
    sample = F.broadcast(presampled.orderBy(sample_key).limit(max_examples))
    statistics_udf = make_text_udf(_statistics_lists, "array<double>")
    examples = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("doc_id", "label", statistics_udf("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_boosted_trees(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy(), config
    )


def with_quality_score(docs: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Set ``score`` to the predicted probability that the text is high quality, without a shuffle.

    Null texts are scored as empty, and identical texts get the same score. Other columns are
    preserved.
    """
    score_udf = make_text_udf(
        lambda texts: pa.array(model.predict(text_statistics(texts))), "double"
    )
    return docs.withColumn("score", score_udf("text"))
