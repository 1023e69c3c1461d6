"""Document scoring with an n-gram language model smoothed by deleted interpolation.

Based on Jelinek and Mercer, "Interpolated estimation of Markov source parameters from sparse data"
(1980). A token's probability is a mixture of the uniform distribution and the maximum-likelihood
estimate of each order. Mixture weights are bucketed by the length of the longest observed context
and the log2 of its count. They are fit by expectation-maximisation on training documents that are
held out from the counts. Scoring then uses counts from all training documents.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.llm.frames import uniform
from delayline.llm.ngram_counts import (
    HELD_OUT,
    RETAINED,
    UNSEEN,
    Tokens,
    count_ngrams,
    counts_per_token,
    pack_blocks,
)

_LOG2_RANGE = 64
# Held-out estimates are quantized to powers of sqrt(2) to bound the size of the histogram.
_BINS_PER_LOG2 = 2
_ZERO_BIN = 255
_ITERATIONS = 50
_PRIOR_TOKENS = 5.0

_SCORES_SCHEMA = (
    "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint,"
    " unigram_score double, score double"
)


@dataclass(frozen=True)
class _Estimator:
    """Maximum-likelihood estimator based on one ``column`` of the n-gram counts."""

    corpus_tokens: int
    order: int
    column: str
    n_tokens: int
    n_docs: int

    def estimate(
        self, tokens: Tokens, block_counts: pa.Table
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's bucket and its estimate for each order (0 for an unseen context)."""
        counts = counts_per_token(
            tokens, block_counts, 1, self.column, self.corpus_tokens
        )
        estimates = [counts / max(self.n_tokens, 1)]
        buckets = np.full(len(counts), _LOG2_RANGE if self.n_tokens else 0)
        for size in range(2, self.order + 1):
            # Every occurrence of a context is followed by one token, possibly the end token.
            context_counts = tokens.previous(counts, self.n_docs)
            counts = counts_per_token(
                tokens, block_counts, size, self.column, self.corpus_tokens
            )
            estimates.append(counts / np.maximum(context_counts, 1))
            buckets = np.where(
                context_counts > 0,
                size * _LOG2_RANGE + np.frexp(context_counts)[1],
                buckets,
            )
        return buckets, estimates


def score_documents(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    held_out_fraction: float = 0.1,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Train a model of ``order`` 1 to 3 on the rows matching ``is_training``, then score all rows.

    Text is tokenized on ASCII whitespace, with A to Z lowercased and an end token appended. Each
    output row has ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``score`` (the log10 probability of the whole text), ``unigram_score`` (the same under a
    baseline unigram model with add-0.5 smoothing) and the corpus-wide ``train_tokens``. All
    out-of-vocabulary words share the probability of one word. Training texts contribute to the
    counts used to score them, so their scores are comparable only with each other.

    A null or empty text is a single end token. A null ``is_training`` is treated as false, and a
    null ``doc_id`` is passed through. Duplicate rows are each counted. Without training rows every
    score is 0, and empty input returns no rows. Other columns are ignored.
    """
    if not 1 <= order <= 3:
        raise ValueError("The order must be 1, 2 or 3.")
    training_split = F.when(uniform("doc_id") < held_out_fraction, HELD_OUT).otherwise(
        RETAINED
    )
    split = F.when(is_training, training_split).otherwise(UNSEEN).alias("part")
    blocks = pack_blocks(
        docs.select(F.col("doc_id").cast("bigint"), "text", split), block_bytes
    )

    split_sizes = {name: np.zeros(2, int) for name in (RETAINED, HELD_OUT, UNSEEN)}
    split_totals = blocks.groupBy("part").agg(
        F.sum("n_tokens"), F.sum(F.size("doc_ids"))
    )
    split_sizes |= {name: np.array(size) for name, *size in split_totals.collect()}
    corpus_tokens = int(sum(split_sizes.values())[0])
    retained_estimator = _Estimator(
        corpus_tokens, order, "retained", *split_sizes[RETAINED].tolist()
    )
    training_estimator = _Estimator(
        corpus_tokens,
        order,
        "training",
        *(split_sizes[RETAINED] + split_sizes[HELD_OUT]).tolist()
    )

    counts_by_order = [
        count_ngrams(blocks, size, corpus_tokens) for size in range(1, order + 1)
    ]
    vocab_size = (counts_by_order[0].agg(F.sum("types")).first()[0] or 0) + 1
    ngram_counts = reduce(DataFrame.union, counts_by_order)
    weights = fit_weights(
        *_held_out_histogram(blocks, ngram_counts, retained_estimator, vocab_size)
    )

    def score(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        return _score_block(
            block, block_counts, training_estimator, weights, vocab_size
        )

    cogrouped = blocks.groupBy("block").cogroup(
        ngram_counts.drop("retained").groupBy("block")
    )
    train_tokens = F.lit(training_estimator.n_tokens).cast("bigint")
    return cogrouped.applyInArrow(score, _SCORES_SCHEMA).withColumn(
        "train_tokens", train_tokens
    )


def _held_out_histogram(
    blocks: DataFrame, ngram_counts: DataFrame, estimator: _Estimator, vocab_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a histogram of held-out tokens: each cell's bucket, component estimates and count."""

    def build_block_histogram(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        cell_keys, estimates = estimator.estimate(Tokens.of(block), block_counts)
        for estimate in estimates:
            bins = np.rint(-_BINS_PER_LOG2 * np.log2(np.maximum(estimate, 1e-300)))
            cell_keys = cell_keys << 8 | np.minimum(bins, _ZERO_BIN).astype(np.int64)
        return pa.table(
            list(np.unique(cell_keys, return_counts=True)), ["cell", "tokens"]
        )

    is_held_out = F.col("part") == HELD_OUT
    held_out_counts = ngram_counts.filter(is_held_out).drop("training").groupBy("block")
    histogram = (
        blocks.filter(is_held_out)
        .groupBy("block")
        .cogroup(held_out_counts)
        .applyInArrow(build_block_histogram, "cell bigint, tokens bigint")
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    cell_keys = histogram["cell"].to_numpy()
    bins = cell_keys[:, None] >> 8 * np.arange(estimator.order)[::-1] & 255
    estimates = np.where(bins == _ZERO_BIN, 0, 2 ** (-bins / _BINS_PER_LOG2))
    components = np.insert(estimates, 0, 1 / vocab_size, axis=1)
    return cell_keys >> 8 * estimator.order, components, histogram["tokens"].to_numpy()


def fit_weights(
    buckets: np.ndarray, components: np.ndarray, tokens: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, returning one row per bucket.

    Each observation has a bucket, a row of component probabilities (uniform first) and a count in
    ``tokens``. Components beyond a bucket's longest context get zero weight, so each mixture is a
    valid distribution. Sparse buckets are smoothed toward the pooled weights of all buckets with
    the same context length.
    """
    n_components = components.shape[1]
    component_mask = np.tri(n_components)[:, None, :]
    weights = np.repeat(_normalize(component_mask), _LOG2_RANGE, axis=1).reshape(
        -1, n_components
    )
    for _ in range(_ITERATIONS):
        expected_counts = _normalize(weights[buckets] * components) * tokens[:, None]
        bucket_counts = np.stack(
            [
                np.bincount(buckets, counts, len(weights))
                for counts in expected_counts.T
            ],
            axis=1,
        )
        counts_by_length = bucket_counts.reshape(
            n_components, _LOG2_RANGE, n_components
        )
        pooled_weights = _normalize(
            counts_by_length.sum(axis=1, keepdims=True) + component_mask
        )
        weights = _normalize(counts_by_length + _PRIOR_TOKENS * pooled_weights).reshape(
            -1, n_components
        )
    return weights


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def _score_block(
    block: pa.Table,
    block_counts: pa.Table,
    estimator: _Estimator,
    weights: np.ndarray,
    vocab_size: int,
) -> pa.Table:
    tokens = Tokens.of(block)
    buckets, estimates = estimator.estimate(tokens, block_counts)
    components = [1 / vocab_size, *estimates]
    interpolated_probs = sum(
        weight.take(buckets) * component
        for weight, component in zip(weights.T, components)
    )
    counts = np.rint(estimates[0] * estimator.n_tokens)
    unigram_probs = (counts + 0.5) / (estimator.n_tokens + 0.5 * vocab_size)
    doc_starts = tokens.offsets[:-1]
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "is_training": np.full(len(doc_starts), block["part"][0].as_py() != UNSEEN),
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), doc_starts),
        }
    )
