"""Test the interpolated language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayline.llm.frames import uniform
from delayline.llm.interpolation import fit_weights, score_documents
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, split_words

START, END = "\nstart", "\nend"


def trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *split_words(text, lower=True), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramCounts:
    def __init__(self, texts):
        ngrams = [
            trigram[start:]
            for text in texts
            for trigram in trigrams(text)
            for start in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams) + 1

    def event(self, trigram: tuple, vocab_size: int) -> tuple[int, list[float]]:
        ngrams = [trigram[2:], trigram[1:], trigram]
        context_counts = [self.contexts[ngram[:-1]] for ngram in ngrams]
        max_order = sum(count > 0 for count in context_counts)
        bucket = 64 * max_order + (
            context_counts[max_order - 1].bit_length() if max_order > 1 else 0
        )
        return bucket, [
            1 / vocab_size,
            *(self.grams[g] / max(n, 1) for g, n in zip(ngrams, context_counts)),
        ]

    def unigram_row(self, text: str | None) -> tuple:
        counts = [self.grams[trigram[2:]] for trigram in trigrams(text)]
        total = self.contexts[()]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * self.vocabulary)) for c in counts
        )
        return len(counts), sum(count > 0 for count in counts), total, score


def generate_markov_text(seed: int) -> str:
    """Generate numbered tokens from a noisy second-order Markov chain."""
    rng = random.Random(seed)
    words = [seed % 5, seed % 7]
    for _ in range(rng.randint(0, 60)):
        likely_word = (3 * words[-2] + words[-1]) % 23
        words.append(likely_word if rng.random() < 0.8 else rng.randrange(99))
    return " ".join(f"W{word}" for word in words)


def test_expectation_maximisation_recovers_mixture_weights():
    components = np.array(
        [[0.25, 0.7, 0.0], [0.25, 0.1, 0.9], [0.25, 0.2, 0.0], [0.25, 0.0, 0.1]]
    )
    token_counts = 1e6 * components @ [0.2, 0.3, 0.5]
    weights = fit_weights(np.full(4, 2 * 64 + 3), components, token_counts)
    assert weights[2 * 64 + 3] == pytest.approx([0.2, 0.3, 0.5], abs=0.01)
    assert weights.sum(axis=1) == pytest.approx(1) and not weights[: 2 * 64, 2].any()


def test_scores_match_reference_across_multiple_blocks(documents, settings):
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "500"})
    texts = [generate_markov_text(seed) for seed in range(400)]
    docs = documents(texts)
    is_training = F.col("doc_id") < 350
    held_out_ids = {
        n
        for (n,) in collect_rows(
            docs.filter(is_training & (uniform("doc_id") < 0.1)), "doc_id"
        )
    }
    model = ReferenceNgramCounts(texts[:350])
    retained_counts = ReferenceNgramCounts(
        text for n, text in enumerate(texts[:350]) if n not in held_out_ids
    )
    events = [
        retained_counts.event(g, model.vocabulary)
        for n in held_out_ids
        for g in trigrams(texts[n])
    ]
    weights = fit_weights(*map(np.array, zip(*events)), np.ones(len(events)))

    def reference_score(text: str) -> float:
        events = (model.event(trigram, model.vocabulary) for trigram in trigrams(text))
        return sum(
            math.log10(weights[bucket] @ components) for bucket, components in events
        )

    scored_df = score_documents(docs, is_training, block_bytes=4000).orderBy("doc_id")
    scores, unigram_scores = np.array(
        collect_rows(scored_df, "score", "unigram_score")
    ).T
    # The weights differ slightly because the library fits them on a histogram of the events.
    assert scores == pytest.approx([reference_score(text) for text in texts], rel=0.02)
    assert scores[350:].sum() > 0.85 * unigram_scores[350:].sum()


def test_sequence_probabilities_sum_to_one(documents):
    training_rows = [
        (n, ["", "a", "a a", ""][n % 4], None, "training") for n in range(400)
    ]
    sequences = [[]]
    for sequence in sequences:
        sequences += [
            [*sequence, word] for word in ("a", "unknown") if len(sequence) < 9
        ]
    docs = documents(
        training_rows + [(-1, " ".join(tokens), None, None) for tokens in sequences]
    )
    scored_df = score_documents(docs, F.col("source") == "training").filter(
        "NOT is_training"
    )
    assert sum(
        10**score for (score,) in collect_rows(scored_df, "score")
    ) == pytest.approx(1, abs=1e-4)


def test_handles_edge_case_documents(odd_documents):
    model = ReferenceNgramCounts(
        text for _, text, _, source in EDGE_CASE_ROWS if source == "web"
    )
    scored_df = score_documents(odd_documents, F.col("source") == "web")
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    rows = collect_rows(scored_df, "doc_id", *count_columns, "unigram_score", "score")
    expected = [
        (doc_id, *model.unigram_row(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows([row[:-1] for row in rows], expected)
    scores = {row[0]: row[-1] for row in rows}
    assert scores[1] == scores[2] and all(
        -math.inf < score < 0 for score in scores.values()
    )


def test_scores_are_zero_without_training_rows(documents):
    scored_df = score_documents(documents(["a b"]), F.lit(False), order=2)
    assert collect_rows(scored_df, "n_tokens", "n_known", "unigram_score", "score") == [
        (3, 0, 0.0, 0.0)
    ]
