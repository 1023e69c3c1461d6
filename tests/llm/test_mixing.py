"""Test Poisson resampling against the theoretical distribution."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from delayline.llm.mixing import (
    mix_sources,
    poisson_quantile,
    poisson_table,
    compute_sampling_rates,
)
from tests.comparing import assert_rows, collect_rows


def reference_quantile(mean: float, draw: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf <= draw:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_reference(frame):
    draws = (1e-9, 0.01, 0.37, 0.5, 0.9, 0.999999)
    cases = [
        (mean, draw) for mean in (0.0, 1e-3, 1.0, 7.5, 130.0, 5000.0) for draw in draws
    ]
    quantile = poisson_quantile(poisson_table(F.col("mean")), F.col("draw"))
    result_df = frame("mean double, draw double", cases).select(quantile)
    assert collect_rows(result_df) == [(reference_quantile(*case),) for case in cases]


def test_sampling_rates_match_expected_values(documents):
    sizes = {"big": 900, "small": 100, None: 100, "hollow": 0}
    docs = documents([(0, "x" * size, None, source) for source, size in sizes.items()])
    tempered_rates = [
        ("big", 900, 0.6, 660 / 900),
        ("small", 100, 0.2, 2.2),
        (None, 100, 0.2, 2.2),
    ]
    assert_rows(
        compute_sampling_rates(docs), [*tempered_rates, ("hollow", 0, 0.0, 0.0)]
    )
    weighted_rates_df = compute_sampling_rates(
        docs, {"big": 3, None: 1, "hollow": 5, "absent": 5}, epochs=2
    )
    expected_rates = [("big", 1650 / 900), ("small", 0.0), (None, 5.5), ("hollow", 0.0)]
    assert_rows(weighted_rates_df.select("source", "rate"), expected_rates)
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs, {"big": -1})


def test_mixture_matches_target_weights_and_order_depends_only_on_seed(documents):
    sources = ["hot"] * 9000 + ["mid"] * 998 + ["tiny"] * 2
    docs = documents([(n, "text", None, source) for n, source in enumerate(sources)])
    rates_df = compute_sampling_rates(docs, {"hot": 0.4, "mid": 0.3, "tiny": 0.3})
    rows = collect_rows(mix_sources(docs, rates_df), "doc_id", "copy", "source")
    proportions = {
        name: count / len(rows)
        for name, count in Counter(row[2] for row in rows).items()
    }
    assert proportions == pytest.approx({"hot": 0.4, "mid": 0.3, "tiny": 0.3}, abs=0.02)
    copy_counts = Counter(row[0] for row in rows)
    expected_keys = [
        (n, copy_index) for n in range(10_000) for copy_index in range(copy_counts[n])
    ]
    assert sorted(row[:2] for row in rows) == expected_keys
    assert np.var([copy_counts[n] for n in range(9000, 9998)]) == pytest.approx(
        3, rel=0.2
    )
    assert abs(np.corrcoef([row[0] for row in rows], range(len(rows)))[0, 1]) < 0.05
    assert (
        collect_rows(
            mix_sources(docs.repartition(5), rates_df), "doc_id", "copy", "source"
        )
        == rows
    )
    assert (
        collect_rows(mix_sources(docs, rates_df, seed=1), "doc_id", "copy", "source")
        != rows
    )


def test_handles_edge_case_documents(odd_documents):
    rates_df = compute_sampling_rates(
        odd_documents, exponent=1, epochs=12, size=F.lit(1)
    )
    columns = ["doc_id", F.md5("text").alias("text"), "source", "score"]
    mixed_counts = Counter(
        collect_rows(mix_sources(odd_documents, rates_df).select(*columns, "copies"))
    )
    original_counts = Counter(collect_rows(odd_documents.select(*columns)))
    assert {
        row[:-1]: count / row[-1] for row, count in mixed_counts.items()
    } == original_counts
