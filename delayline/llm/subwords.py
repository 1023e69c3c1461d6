"""A text classifier that averages hashed subword embeddings and applies a linear softmax layer.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Subwords are the
byte n-grams (n = 2 to 4) of a lowercased word, with each word boundary counting as one byte.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delayline.llm.text import newline_terminated_bytes, is_letter, mix64, byte_windows

SUBWORD_SIZES = (2, 3, 4)
_BUCKET_BITS = 18
_NO_SUBWORD = 0
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class SGDConfig:
    """Stochastic gradient descent hyperparameters. The learning rate decays linearly to zero."""

    dimensions: int = 16
    steps: int = 1500
    batch_size: int = 16
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model. ``embeddings`` has one row per hash bucket; ``output`` maps their mean to logits."""

    embeddings: np.ndarray
    output: np.ndarray
    is_known: np.ndarray

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits for each full text and the fraction of its subwords seen in training."""
        windows, offsets = _letter_windows(texts)
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts, known_counts = np.zeros((2, len(texts)))
        for start in range(0, offsets[-1], _CHUNK_SIZE):
            stop = min(start + _CHUNK_SIZE, offsets[-1])
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1, offsets.searchsorted(stop)
            )
            local_offsets = np.maximum(offsets[text_slice] - start, 0)
            buckets = _subword_buckets(windows[start:stop])
            vectors = sum(
                self.embeddings.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            sums[text_slice] += np.add.reduceat(
                vectors, local_offsets, dtype=np.float64
            )
            for total, mask in (
                (counts, buckets != _NO_SUBWORD),
                (known_counts, self.is_known[buckets]),
            ):
                total[text_slice] += np.add.reduceat(
                    sum(mask.view(np.uint8)), local_offsets, dtype=np.int32
                )
        counts = np.maximum(counts, 1)
        return sums / counts[:, None] @ self.output, known_counts / counts


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _letter_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding 4-byte windows and text offsets, with 0 for non-letters and before each text."""
    data, offsets = newline_terminated_bytes(pc.utf8_lower(texts))
    return byte_windows(np.roll(data * is_letter(data), 1), 4), offsets


def _subword_buckets(windows: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each subword size and start position, or ``_NO_SUBWORD`` if none."""
    windows = np.ascontiguousarray(windows)
    second_is_letter = windows & 0xFF00 != 0
    third_is_letter = windows & 0xFF0000 != 0
    within_word = (
        windows & 0xFFFF != 0,
        second_is_letter,
        second_is_letter & third_is_letter,
    )
    buckets = np.empty((len(SUBWORD_SIZES), *windows.shape), np.intp)
    for row, size, valid in zip(buckets, SUBWORD_SIZES, within_word):
        hashes = (windows & (256**size - 1)) * np.uint32(0x9E3779B1) + np.uint32(
            size << 29
        )
        row[...] = ((hashes >> (32 - _BUCKET_BITS)) + 1) * valid
    return buckets


def sample_subwords(
    texts: pa.Array, seeds: np.ndarray, num_positions: int
) -> np.ndarray:
    """Sample subwords at ``num_positions`` random positions across each text, one row per text.

    The sample has a fixed size regardless of text length, and estimates the text's mean embedding.
    """
    windows, offsets = _letter_windows(texts)
    random_bits = mix64(
        seeds.view(np.uint64)[:, None] + np.arange(num_positions, dtype=np.uint64)
    )
    positions = (
        offsets[:-1, None]
        + (random_bits >> 1).view(np.int64) % np.diff(offsets)[:, None]
    )
    return (
        np.moveaxis(_subword_buckets(windows[positions]), 0, -1)
        .reshape(len(texts), -1)
        .astype(np.int32)
    )


def train_classifier(
    examples: np.ndarray,
    labels: np.ndarray,
    num_classes: int,
    config: SGDConfig = SGDConfig(),
) -> SubwordClassifier:
    """Train on rows from ``sample_subwords`` by minimising cross-entropy against ``labels``.

    Embeddings start at zero and there is no bias term, so unseen subwords favour no class.
    """
    rng = np.random.default_rng(config.seed)
    seen_buckets, dense_ids = np.unique(
        np.append(examples, _NO_SUBWORD), return_inverse=True
    )
    dense_ids = dense_ids[:-1].reshape(examples.shape)
    vectors = np.zeros((len(seen_buckets), config.dimensions))
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, num_classes))
    batch_rows = np.arange(config.batch_size)
    for step in range(config.steps if len(examples) else 0):
        example_ids = rng.integers(len(examples), size=config.batch_size)
        subword_ids, weights = _mean_weights(dense_ids[example_ids])
        hidden = weights @ vectors[subword_ids]
        error = softmax(hidden @ output)
        error[batch_rows, labels[example_ids]] -= 1
        error *= config.learning_rate * (1 - step / config.steps)
        vectors[subword_ids] -= weights.T @ (error @ output.T)
        output -= hidden.T @ error / config.batch_size

    if num_classes < config.dimensions:
        # Both layers are linear, so with few classes it is cheaper to average the logits.
        vectors = vectors @ output
        output = np.eye(num_classes)
    embeddings = np.zeros((2**_BUCKET_BITS + 1, len(output)), np.float32)
    is_known = np.zeros(len(embeddings), bool)
    embeddings[seen_buckets], is_known[seen_buckets[1:]] = vectors, True
    return SubwordClassifier(embeddings, output, is_known)


def _mean_weights(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's distinct subwords and their relative frequencies in each example."""
    subword_ids, inverse = np.unique(batch, return_inverse=True)
    flat_indices = inverse + len(subword_ids) * np.arange(len(batch))[:, None]
    counts = np.bincount(
        flat_indices[batch != _NO_SUBWORD], minlength=len(batch) * len(subword_ids)
    )
    counts = counts.reshape(len(batch), -1)
    return subword_ids, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
