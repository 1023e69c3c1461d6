"""Test line rules against hand-written cases and counts against a brute-force reference."""

import random
from collections import Counter

from pyspark.sql import functions as F

from delayline.llm.line_rules import clean_lines, first_failed_rule
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose, split_words

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_on_random_texts(documents):
    rng = random.Random(0)
    alphabet = [*"aab😀#<", " ", " ", *"    \n\n\r\t\x0b"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 300))) for _ in range(300)]
    texts += ["a a a", "a a a a", "a bc d ab c d", "a\r\na\na"]
    result_df = clean_lines(documents(texts)).select("doc_id", *COUNT_COLUMNS)
    assert_rows(
        result_df, [(n, *reference_counts(text)) for n, text in enumerate(texts)]
    )


def test_handles_edge_case_documents(odd_documents):
    result_df = clean_lines(odd_documents).select(
        "doc_id", *COUNT_COLUMNS, "kept", "score"
    )
    expected_counts = [
        (doc_id, *reference_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(result_df, [(*row, not row[-1], "extra") for row in expected_counts])


def test_first_failed_rule_classifies_lines(frame):
    expected_rules = {
        "Home | News | Contact": "navigation",
        "  Read more…\r": "navigation",
        "© 2024 Some Company. All rights reserved.": "boilerplate",
        "This site USES COOKIES.": "boilerplate",
        "A headline without a full stop": "punctuation",
        "BUY!! NOW!! CHEAP!! DEALS!!": "punctuation",
        "Yes.": None,
        'They said: "It is late." ': None,
        "これは文です。": None,
        generate_prose(1, 30) + " and then it breaks off": None,
        generate_prose(2, 36) * 2
        + " The court read the privacy policy, where a > b > c.": None,
    }
    lines_df = frame("line string", [(line,) for line in expected_rules])
    assert (
        dict(collect_rows(lines_df.select("line", first_failed_rule(F.col("line")))))
        == expected_rules
    )


def test_rejects_document_only_when_cleaning_removes_too_much(documents):
    body = generate_prose(1, 72)
    menu = "Home | News | Contact"
    menus = "\n".join(f"Page {n} | Part {n} | Item {n}" for n in range(60))
    first_line = body.split("\n")[0]
    texts = [f"{menu}\n\n{body}\n{first_line}\nTerms of use.\nAd", f"{menus}\n{body}"]
    line_count_columns = [
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "n_dup_lines",
    ]
    suffix = "\n" + generate_prose(2, 72)
    result_df = clean_lines(documents([text + suffix for text in texts]))
    assert collect_rows(
        result_df, "clean_text", *line_count_columns, "base_failed", "kept"
    ) == [
        (body + suffix, 1, 1, 1, 1, False, True),
        (body + suffix, 60, 0, 0, 0, False, False),
    ]


def test_filter_plan_has_no_recomputation_python_udf_or_shuffle(spark, sample_dir):
    filtered_df = clean_lines(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).filter("kept")
    plan = spark._jvm.PythonSQLUtils.explainString(
        filtered_df._jdf.queryExecution(), "formatted"
    )
    assert plan.count("array_remove(") == 1
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
