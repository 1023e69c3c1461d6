"""Test the quality and language classifiers on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from delayline.llm.boosting import BoostingConfig, fit_boosted_trees
from delayline.llm.language import fit_language_model, with_language
from delayline.llm.quality_model import (
    STATISTICS,
    fit_quality_model,
    text_statistics,
    with_quality_score,
)
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, generate_words, generate_prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.4)
    model = fit_boosted_trees(
        rows[:3000], labels[:3000].astype(float), BoostingConfig(trees=30, depth=3)
    )
    assert np.mean((model.predict(rows[3000:]) > 0.5) == labels[3000:]) > 0.97

    def reference_predict(row: np.ndarray) -> float:
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (1 if row[features[node]] <= thresholds[node] else 2)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    assert model.predict(rows[:50]) == pytest.approx(
        [reference_predict(row) for row in rows[:50]]
    )


def test_text_statistics_match_expected_values_regardless_of_batch():
    text = "Go go go.\n\n Go go go. \nThe # end end"
    single_row_stats = text_statistics(pa.array([text]))[0]
    actual = dict(zip(STATISTICS, single_row_stats))
    expected = {
        "words": 10,
        "symbol_share": 1 / (len(text) + 1),
        "repeated_word_share": 4 / 10,
        "stutter_share": 1 / 10,
        "repeated_trigram_share": 1 / 8,
        "words_per_line": 10 / 3,
        "sentence_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert np.array_equal(
        text_statistics(pa.array([None, "Go", text, "", "end"]))[2], single_row_stats
    )


def test_quality_model_learns_from_bounded_sample(documents, frame, odd_documents):
    def generate_low_quality_text(seed: int) -> str:
        words = generate_words(seed, 60)
        variants = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:3] * 20),
        ]
        return variants[seed // 2 % 3]

    docs = documents(
        [
            generate_prose(n, 30 + n % 90) if n % 2 else generate_low_quality_text(n)
            for n in range(400)
        ]
    )
    labels = [(n, n % 2) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    model = fit_quality_model(docs, frame(LABEL_SCHEMA, labels), max_examples=150)
    held_out_scores = collect_rows(
        with_quality_score(docs.filter("doc_id >= 300"), model), "doc_id", "score"
    )
    assert all((score > 0.5) == doc_id % 2 for doc_id, score in held_out_scores)

    edge_case_model = fit_quality_model(odd_documents, frame(LABEL_SCHEMA, labels))
    scored_rows = collect_rows(
        with_quality_score(odd_documents, edge_case_model), "doc_id", "score", "label"
    )
    scores = {doc_id: score for doc_id, score, label in scored_rows if label == "extra"}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for score in scores.values()
    )
    assert scores[1] == scores[2] and scores[3] == scores[4]


def test_quality_score_defaults_to_half_without_labels(documents, frame):
    docs = documents(["Some text.", None])
    model = fit_quality_model(docs, frame(LABEL_SCHEMA, []))
    assert collect_rows(with_quality_score(docs, model), "score") == [(0.5,), (0.5,)]


def test_language_model_handles_class_imbalance_and_label_noise(documents):
    languages = ["aa"] * 800 + ["bb"] * 150 + ["cc"] * 50
    rows = [
        (n, generate_prose(n, 40, lang), lang if n % 25 else "aa", "")
        for n, lang in enumerate(languages)
    ]
    model = fit_language_model(documents(rows), max_examples=600)
    for lang in SYLLABLES:
        predictions = model.predict(
            pa.array([generate_prose(5000 + n, 15, lang).upper() for n in range(50)])
        )
        assert set(predictions.field("lang_pred").to_pylist()) == {lang}
        assert not any(predictions.field("rejected").to_pylist())
    unknown_lang_predictions = model.predict(
        pa.array(["Это совсем другой язык и другое письмо.", "これは別の言語です"])
    )
    assert all(
        row["rejected"] and row["lang_pred"] in SYLLABLES
        for row in unknown_lang_predictions.to_pylist()
    )
    long_mixed_text = generate_prose(1, 20_000) + generate_prose(2, 40_000, "bb")
    assert (
        model.predict(pa.array(["", long_mixed_text]))[1]["lang_pred"].as_py() == "bb"
    )


def test_scores_are_calibrated_for_indistinguishable_languages(documents):
    rows = [(n, generate_prose(n, 8), ["x", "y", "z"][n % 3], "") for n in range(1500)]
    held_out_texts = pa.array(generate_prose(n, 9) for n in range(2000, 2200))
    predictions = fit_language_model(documents(rows)).predict(held_out_texts)
    assert np.mean(predictions.field("score").to_numpy()) < 0.45
    assert np.mean(predictions.field("rejected").to_pylist()) > 0.9


def test_language_detection_handles_edge_case_documents(odd_documents):
    result_df = with_language(
        odd_documents, fit_language_model(odd_documents, calibration_share=0)
    )
    rows = collect_rows(result_df, "doc_id", "lang_pred", "score", "rejected")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row[0]: row[1:] for row in rows if row[1] == "und"} == dict.fromkeys(
        (3, 4, 5, 7), ("und", 0.0, True)
    )
    assert {row[:2] for row in rows} >= {
        (2, "aa"),
        (9, "aa"),
        (2**62, "cc"),
        (None, "aa"),
    }


def test_language_is_undetermined_without_labels(documents):
    docs = documents([(1, "Some text.", None, None)])
    result_df = with_language(docs, fit_language_model(docs))
    assert collect_rows(result_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]
