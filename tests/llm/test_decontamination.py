"""Test decontamination on synthetic text containing exact and edited copies of benchmark items."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delayline.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    OverlapConfig,
    drop_contaminated,
    smith_waterman,
    with_benchmark_matches,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import generate_words, generate_prose

ITEM_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    score_matrix = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = score_matrix[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal, score_matrix[i, j + 1] + GAP, score_matrix[i + 1, j] + GAP
        )
    return score_matrix.max()


@given(
    st.lists(st.integers(0, 4), max_size=15), st.lists(st.integers(0, 4), max_size=30)
)
@settings(deadline=None, database=None)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_edited_copies_and_ignores_incidental_overlap(documents, frame):
    item = generate_words(1, 40)
    other_item = generate_words(2, 20)
    noise = generate_words(3, 40, "cc")
    passages = [
        item,
        [f"“{word.upper()}”," for word in item],
        [noise[i] if i % 4 == 3 else word for i, word in enumerate(item)],
        item[:10] + noise[:3] + item[10:25] + item[29:],
        item[10:23],
        item[:30] + noise[:5] + other_item,
        item[10:17],
        sorted(item),
        [],
    ]
    prefix = generate_prose(4, 500, "bb") + " "
    suffix = " " + generate_prose(5, 500, "bb")
    docs = documents([prefix + " ".join(words) + suffix for words in passages])
    benchmark_df = frame(ITEM_SCHEMA, [(7, " ".join(item)), (8, " ".join(other_item))])
    matches = dict(
        collect_rows(with_benchmark_matches(docs, benchmark_df), "doc_id", "copies")
    )
    scores = [
        [(match["item_id"], match["score"]) for match in matches[n]]
        for n in range(len(passages))
    ]
    assert scores == [
        [(7, 1.0)],
        [(7, 1.0)],
        [(7, pytest.approx((60 - 9) / 80))],
        [(7, pytest.approx((72 - 7) / 80))],
        [(7, 13 / 40)],
        [(8, 1.0), (7, 30 / 40)],
        [],
        [],
        [],
    ]
    span = matches[0][0]["start"], matches[0][0]["end"]
    assert span == (len(prefix), len(prefix) + len(" ".join(item)))


def test_drops_all_copies_of_frequently_repeated_item(documents, frame):
    item = generate_words(1, 30)
    phrase = "which of the following is"
    edited = " ".join("x" if i % 5 == 0 else word for i, word in enumerate(item))
    texts = [
        f"{phrase} {generate_prose(100 + n, 30, 'bb')} {edited * (n % 3 == 0)}"
        for n in range(300)
    ]
    clean_df = drop_contaminated(
        documents(texts), frame(ITEM_SCHEMA, [(1, f"{phrase} {' '.join(item)}")])
    )
    assert_rows(clean_df.select("doc_id"), [(n,) for n in range(300) if n % 3])


@pytest.mark.parametrize("times", [1, 1000])
def test_detects_excerpts_and_edited_copies_regardless_of_frequency(
    documents, frame, times
):
    item = generate_words(1, 60)
    other_item = generate_words(2, 60)
    edited = [
        "x" if i > 4 and i % 3 == 2 else word for i, word in enumerate(other_item)
    ]
    passages = [" ".join(item[20:33]), " ".join(edited)]
    texts = [
        f"{passages[n % 2]} {generate_prose(100 + n, 20, 'bb')}"
        for n in range(2 * times)
    ]
    benchmark_df = frame(ITEM_SCHEMA, [(0, " ".join(item)), (1, " ".join(other_item))])
    matches = dict(
        collect_rows(
            with_benchmark_matches(documents(texts), benchmark_df), "doc_id", "copies"
        )
    )
    expected = [
        {"item_id": 0, "score": 13 / 60, "start": 0, "end": len(passages[0])},
        {
            "item_id": 1,
            "score": (82 - 18) / 120,
            "start": 0,
            "end": len(passages[1]) - len(" x"),
        },
    ]
    assert [n for n in range(2 * times) if matches[n] != [expected[n % 2]]] == []


def test_detects_copies_without_shared_trigrams(documents, frame):
    item = generate_words(1, 40)
    passages = [
        ["x" if i % 3 == 2 else word for i, word in enumerate(item)],
        [word for i, word in enumerate(item) if i % 3 != 2],
        [f"{word} x" for word in item],
    ]
    docs = documents([" ".join(words) for words in passages])
    assert (
        collect_rows(drop_contaminated(docs, frame(ITEM_SCHEMA, [(1, " ".join(item))])))
        == []
    )


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(common_count=0, max_common_share=1.0)]
)
def test_seeded_alignment_matches_full_text_alignment(documents, frame, overlap):
    rng = np.random.default_rng(0)
    item_specs = [(3, 30), (8, 30), (17, 30), (25, 4), (40, 30), (60, 500)]
    items = [rng.integers(vocab_size, size=length) for length, vocab_size in item_specs]

    def apply_random_edits(item: np.ndarray, edit_rate: float) -> list[int]:
        words = list(rng.integers(500, size=rng.integers(300)))
        for word in item:
            noise = list(rng.integers(500, size=rng.integers(1, 3)))
            edits = [[], noise, [word, *noise]]
            words += edits[rng.integers(3)] if rng.random() < edit_rate else [word]
        return words

    def to_text(words: np.ndarray) -> str:
        return " ".join(f"{word:03}" for word in words)

    texts = [
        np.array(
            apply_random_edits(item, edit_rate) + apply_random_edits(item, edit_rate)
        )
        for item in items
        for edit_rate in np.linspace(0, 0.8, 50)
    ]
    expected = []
    for doc_id, item_id in np.ndindex(len(texts), len(items)):
        length = len(items[item_id])
        score, start, end = smith_waterman(items[item_id], texts[doc_id])
        if score >= MATCH * overlap.needed(length):
            expected.append(
                (doc_id, item_id, score / MATCH / length, 4 * start, 4 * end - 1)
            )
    benchmark_df = frame(ITEM_SCHEMA, list(enumerate(map(to_text, items))))
    result_df = with_benchmark_matches(
        documents(map(to_text, texts)), benchmark_df, overlap
    )
    assert_rows(result_df.selectExpr("doc_id", "inline(copies)"), expected)


def test_handles_edge_case_documents_and_items(odd_documents, frame):
    long_doc_suffix = generate_prose(2, 100_000)[-200:]
    items = [
        (1, generate_prose(1, 24)),
        (1, generate_prose(1, 24)),
        (None, long_doc_suffix),
        (2, generate_prose(5, 20)),
    ]
    benchmark_df = frame(ITEM_SCHEMA, [*items, (3, None), (4, ""), (5, "Word")])
    expected_df = odd_documents.filter("doc_id NOT IN (1, 2, 9)")
    assert_rows(
        drop_contaminated(odd_documents, benchmark_df), collect_rows(expected_df)
    )
    assert_rows(
        drop_contaminated(odd_documents, frame(ITEM_SCHEMA, [])),
        collect_rows(odd_documents),
    )
