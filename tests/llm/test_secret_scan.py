"""Test secret scanning. All credentials in this file are fake test data."""

import math
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from delayline.llm import randomness
from delayline.llm.secret_scan import (
    SECRET_KINDS,
    benjamini_hochberg,
    compute_rejection_thresholds,
    with_secrets,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_secret) in SECRET_PATTERNS.items()
        for match in filter(is_secret, re.finditer(pattern, text or ""))
    ]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def spans_by_text(docs) -> list[tuple[str, list[tuple]]]:
    rows = collect_rows(with_secrets(docs), "text", "secrets")
    return [
        (text, [(s["kind"], s["start"], s["end"]) for s in spans])
        for text, spans in rows
    ]


def test_pattern_spans_match_reference_on_random_texts(documents):
    rng = random.Random(0)
    fragments = [
        "token=",
        "PassWord : '",
        'api_key":"',
        "ſecret=",
        "secret",
        "AKIA",
        "ABCDEFG",
    ]
    fragments += ["0123456", "deadbeef", "abcde", "😀", " ", "\n", "=", "."]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        "token=secret: abcdefghijklmnop",
        "AKIA" + "0" * 14,
        "😀 0123456789abcdef " * 3000,
    ]
    detected_kinds = set()
    for text, spans in spans_by_text(documents(texts)):
        assert [span for span in spans if span[0] != "random"] == reference_spans(text)
        detected_kinds |= {span[0] for span in spans}
    assert detected_kinds >= set(SECRET_PATTERNS)


def test_flags_random_tokens_but_not_words(documents):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))
        for encoding in ("upper_hex", "base36", "base62", "base64", "base64url")
        for length in (24, 40, 100)
        for _ in range(20)
    ]
    words = [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALIZATION",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/applications/editor",
        "a-rather-long-page-title-in-an-address",
        "00000000000000000000000001",
        "0123456789ABCDEF0123456789ABCDEF",
        "A1" * 20,
    ]
    spans = dict(
        spans_by_text(documents([f"é {token}, then" for token in keys + words]))
    )
    flagged = {
        t for t in keys + words if ("random", 2, 2 + len(t)) in spans[f"é {t}, then"]
    }
    assert flagged <= set(keys) and len(flagged) >= 0.98 * len(keys)


def test_flags_short_random_tokens_but_not_short_words(documents):
    # These keys are fake test data.
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))
        for encoding in ("base32", "base62")
        for length in range(12, 20)
        for _ in range(50)
    ]
    words = [
        "responsibilities",
        "Characterization",
        "TELECOMMUNICATIONS",
        "/usr/local/share",
    ]
    spans = dict(spans_by_text(documents(keys + words)))
    flagged = {token for token in spans if ("random", 0, len(token)) in spans[token]}
    assert flagged <= set(keys) and len(flagged) >= 0.97 * len(keys)


def test_short_words_do_not_affect_thresholds_for_longer_tokens(documents):
    long_tokens = ["internationalization", "AbstractSingletonProxyFactory"]
    baseline_thresholds = compute_rejection_thresholds(documents(long_tokens))
    combined_thresholds = compute_rejection_thresholds(
        documents([*long_tokens, "Characterization " * 1000])
    )
    assert (
        baseline_thresholds
        and baseline_thresholds.items() < combined_thresholds.items()
    )


def test_randomness_p_values_match_expected_values(frame):
    token = F.col("token")
    tokens_df = frame("token string", [("0123456789" * 2,), ("7" * 20,)])
    rows = collect_rows(
        tokens_df.select(randomness.p_values(token, randomness.infer_encoding(token)))
    )
    (sequential,), (constant,) = rows
    deviations = [digit - 4.5 for digit in range(10)] * 2
    serial_z_score = (
        sum(a * b for a, b in zip(deviations, deviations[1:])) / 8.25 / math.sqrt(19)
    )
    assert sequential["symbols"] > 0.999 and sequential["classes"] == 1
    assert sequential["runs"] == pytest.approx(
        2 * NormalDist().cdf(-12 / math.sqrt(19)), rel=0.01
    )
    assert sequential["serial"] == pytest.approx(
        2 * NormalDist().cdf(-serial_z_score), rel=0.01
    )
    assert constant["symbols"] < 1e-15


def test_chi_squared_tail_matches_known_critical_values(frame):
    critical_values_df = frame(
        "x double, freedom int", [(5.991, 2), (24.996, 15), (82.529, 63)]
    )
    p_values = collect_rows(
        critical_values_df.select(
            randomness.chi_squared_tail(F.col("x"), F.col("freedom"))
        )
    )
    assert [p_value for (p_value,) in p_values] == pytest.approx([0.05] * 3, rel=0.04)


def test_benjamini_hochberg_computes_step_up_threshold_per_stratum(frame):
    levels_by_stratum = {
        "steps up": [34, 34, 0, 0],
        "one": [60, 20, 0, 0],
        "none": [34, 0, 0, 0],
    }
    rows = [
        (stratum, level)
        for stratum, levels in levels_by_stratum.items()
        for level in levels
    ]
    thresholds_df = benjamini_hochberg(frame("stratum string, level int", rows), 0.05)
    assert_rows(thresholds_df, [("steps up", 34), ("one", 60)])


def test_edge_case_documents_have_no_secrets_and_plan_has_no_python_udf(odd_documents):
    result_df = with_secrets(odd_documents)
    assert_rows(
        result_df.select("doc_id", "secrets", "score"),
        [(r[0], [], "extra") for r in EDGE_CASE_ROWS],
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
