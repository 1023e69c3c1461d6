"""Test near-duplicate grouping against brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from delayline.llm.minmax_hash import SimilarityConfig
from delayline.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from delayline.llm.rare_shingles import rare_shingle_groups
from tests import brute_force
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import generate_words, generate_prose, split_words


def reference_duplicate_groups(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = split_words(text, lower=True)
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        } - {()}

    shingle_sets = list(map(extract_shingles, texts))
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    component_ids = {
        n: min(component)
        for component in brute_force.components(edges)
        for n in component
    }
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def numbered_words(prefix: object, start: int, stop: int) -> str:
    return " ".join(f"{prefix}.{n}" for n in range(start, stop))


@pytest.mark.parametrize("union", [10, 1000, 3000])
def test_signatures_give_unbiased_jaccard_estimates(union):
    config = SimilarityConfig(shingle_words=1)
    word_ranges = [(0, union * 9 // 10), (union // 10, union)]
    batches = (
        pa.array(numbered_words(pair, *word_range) for pair in range(200))
        for word_range in word_ranges
    )
    left_signatures, right_signatures = (
        config.extremes(config.shingle_sets(batch)) for batch in batches
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() < 1.2 * math.sqrt(0.8 * 0.2 / left_signatures.shape[1])


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_lsh_bands_meet_false_negative_bound(percent):
    bands, rows = SimilarityConfig(min_percent=percent).layout
    assert bands % 2 == 0 and (1 - (percent / 100) ** rows) ** bands <= 1e-6


def test_handles_threshold_boundary_transitive_chains_and_short_texts(documents):
    at_threshold = [
        numbered_words(pair, 0, stop) for pair in range(40) for stop in (101, 81)
    ]
    below_threshold = [
        numbered_words(pair, 0, stop) for pair in range(40, 80) for stop in (101, 80)
    ]
    chain = [
        numbered_words("chain", start, start + 101) for start in range(150, -1, -10)
    ]
    short_texts = [None, "", " ", "Word", "word\n", "É", "é"]
    short_texts += ["a b", "A\tB", "a b a b", "b a b", "a a", "a"]
    texts = at_threshold + below_threshold + chain + short_texts
    groups_df = find_duplicate_groups(
        documents(texts), SimilarityConfig(shingle_words=2)
    )
    assert_rows(groups_df, reference_duplicate_groups(texts, 2))


def test_groups_match_reference_when_cluster_exceeds_block_size(documents):
    rng = random.Random(1)
    texts = [" ".join(generate_words(1, 150))]
    for copy_index in range(150):
        words = rng.choice(texts[:1] * 20 + texts[-10:]).split()
        for i in rng.sample(range(150), rng.randint(0, 5)):
            words[i] = f"edit{copy_index}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    expected = reference_duplicate_groups(texts, 5)
    assert 10 < sum(row[-1] for row in expected) < 100
    assert_rows(find_duplicate_groups(documents(texts), block_rows=20), expected)


def generate_shared_passage_texts() -> list[str]:
    """Generate two clusters that each share a passage, with Jaccard similarities of 0.62 and 0.75.

    Only the last two texts in each cluster are near duplicates.
    """
    texts = []
    for passage, n_suffix_words in (("loose", 30), ("tight", 16)):
        suffix_ids = [*range(70), 69]
        suffixes = [
            numbered_words(f"{passage}{n}", i // 70, n_suffix_words)
            for i, n in enumerate(suffix_ids)
        ]
        texts += [f"{numbered_words(passage, 0, 100)} {suffix}" for suffix in suffixes]
    return texts


def test_rare_shingles_prune_candidates_that_only_share_a_passage(documents):
    groups_df = rare_shingle_groups(
        documents(generate_shared_passage_texts()), SimilarityConfig()
    )
    assert set(collect_rows(groups_df, "doc_id")) == {(69,), (70,), (140,), (141,)}


def test_groups_match_reference_with_shared_passages(documents):
    texts = generate_shared_passage_texts()
    assert_rows(
        find_duplicate_groups(documents(texts), block_rows=4),
        reference_duplicate_groups(texts, 5),
    )


def test_deduplicates_edge_case_documents_without_modifying_them(odd_documents):
    expected = collect_rows(
        odd_documents.filter("doc_id IS DISTINCT FROM 2").distinct()
    )
    assert_rows(drop_near_duplicates(odd_documents), expected)


def test_compares_and_keeps_distinct_texts_with_same_doc_id(documents):
    first = generate_prose(1, 100)
    second = generate_prose(2, 100)
    rows = [
        (1, first),
        (1, second),
        (1, second),
        (2, f"{first} More."),
        (3, f"{second} More."),
    ]
    docs = documents([(doc_id, text, "aa", "web") for doc_id, text in rows])
    groups_df = find_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows(groups_df, [(doc_id, 1) for doc_id, _ in rows])
    assert_rows(
        drop_near_duplicates(docs).select("doc_id", "text"), [(1, first), (1, second)]
    )
