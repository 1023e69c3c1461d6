"""Detect credentials, using patterns for known formats and randomness tests for unknown ones.

Every long token goes through a set of randomness tests. Tokens that fail are rejected as words or
names, and the rest are reported. The rejection threshold is computed over the whole corpus with the
Benjamini-Hochberg procedure, which limits the fraction of rejected tokens that are actually random.
It is stratified by encoding and length bucket, because the tests gain power with length, and a
large number of long paths should not shift the threshold for short keys.

Only built-in expressions are used, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayline.llm.frames import let, array_cumsum, with_struct_fields
from delayline.llm.randomness import LONG_TOKEN_CHARS, combined_p_value, infer_encoding

SECRET_KINDS = ("assign", "access", "hex", "random")

# Patterns for a credential assignment (name and value), an access key id and a long hex string.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 12
_ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
_HEX = "[0-9a-f]{16,}"

# P-values are rounded up to a power of 10^(1/20), so that their histogram has a fixed size.
_LEVELS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


@dataclass(frozen=True)
class RandomnessScanConfig:
    """Minimum token length to test, and the false discovery rate for rejecting tokens."""

    min_chars: int = 12
    false_discovery_rate: float = 0.01

    @property
    def pattern(self) -> str:
        """The regex that matches candidate tokens."""
        return f"[A-Za-z0-9+/_-]{{{self.min_chars},}}"


def with_secrets(
    docs: DataFrame, config: RandomnessScanConfig = RandomnessScanConfig()
) -> DataFrame:
    """Add ``secrets``, an array of (``start``, ``kind``, ``end``) sorted by start and then kind.

    Offsets are zero-based code points with an exclusive end. Spans of the same kind never overlap,
    but those of different ``SECRET_KINDS`` may. An ``assign`` span covers both name and value.

    Null or empty texts have no spans. Texts are scanned in full. Duplicate rows get identical spans
    and each counts towards the thresholds. Other columns are preserved, and no text is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    thresholds = compute_rejection_thresholds(docs, config)
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)).cast("array<string>"),
        F.lit(list(thresholds.values())).cast("array<int>"),
    )

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.token, _ASSIGNMENT, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def looks_random(match: Column) -> Column:
        def is_below_threshold(result: Column) -> Column:
            threshold = F.try_element_at(threshold_map, result.stratum)
            return threshold.isNull() | (result.level < threshold)

        return let(_test_randomness(match.token), is_below_threshold)

    assignment_text = F.when(text.contains("=") | text.contains(":"), text).otherwise(
        ""
    )
    matches_by_kind = (
        F.filter(_find_matches(assignment_text, _ASSIGNMENT), has_long_value),
        _find_matches(text, _ACCESS_KEY),
        _find_matches(text, _HEX),
        F.filter(_find_matches(text, config.pattern), looks_random),
    )
    sorted_spans = F.sort_array(
        F.concat(*map(_to_ranked_spans, matches_by_kind, range(len(SECRET_KINDS))))
    )
    secrets = F.transform(
        sorted_spans,
        lambda span: span.withField("kind", F.lit(list(SECRET_KINDS))[span.kind]),
    )
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def compute_rejection_thresholds(
    docs: DataFrame, config: RandomnessScanConfig = RandomnessScanConfig()
) -> dict[str, int]:
    """Return the lowest rejected p-value level for each stratum that has rejections.

    A level is floor(-20 log10 p). A stratum is an encoding and a power-of-two length bucket, with
    tokens shorter than ``LONG_TOKEN_CHARS`` kept separate, so there are at most about 300 strata.
    """
    tokens = F.explode(F.regexp_extract_all("text", F.lit(config.pattern), 0)).alias(
        "token"
    )
    results = with_struct_fields(docs.select(tokens), _test_randomness(F.col("token")))
    return dict(benjamini_hochberg(results, config.false_discovery_rate).collect())


def benjamini_hochberg(results: DataFrame, fdr: float) -> DataFrame:
    """Return the lowest ``level`` per ``stratum`` where p <= ``fdr`` * rank / number of tests."""
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(F.desc("level")))
    p_value = F.pow(10, -F.col("level") / _LEVELS_PER_DECADE)
    return (
        results.groupBy("stratum", "level")
        .count()
        .withColumn(
            "holds", p_value <= fdr * rank / F.sum("count").over(stratum_window)
        )
        .filter("holds")
        .groupBy("stratum")
        .agg(F.min("level").alias("level"))
    )


def _test_randomness(token: Column) -> Column:
    """Return a struct with the token's ``stratum`` and the ``level`` of its p-value."""

    def build_result(encoding: Column) -> Column:
        p_value = F.greatest(combined_p_value(token, encoding), F.lit(_MIN_P_VALUE))
        length_bucket = F.floor(F.log2(F.length(token) + 0.5))
        short_suffix = F.when(F.length(token) < LONG_TOKEN_CHARS, "short")
        return F.struct(
            F.concat_ws("/", encoding, length_bucket, short_suffix).alias("stratum"),
            F.floor(-_LEVELS_PER_DECADE * F.log10(p_value)).alias("level"),
        )

    return let(infer_encoding(token), build_result)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (``token``, ``end``) structs.

    Spark does not return match offsets, so they come from a running sum of gap and match lengths.
    """

    def add_end_offsets(tokens: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
        lengths = F.zip_with(
            gaps, tokens, lambda gap, token: F.length(gap) + F.length(token)
        )
        ends = F.when(F.size(tokens) > 0, array_cumsum(lengths)).otherwise(F.array())
        return F.zip_with(
            tokens, ends, lambda t, end: F.struct(t.alias("token"), end.alias("end"))
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def _to_ranked_spans(matches: Column, rank: int) -> Column:
    def to_span(match: Column) -> Column:
        start = match.end - F.length(match.token)
        return F.struct(
            start.alias("start"), F.lit(rank).alias("kind"), match.end.alias("end")
        )

    return F.transform(matches, to_span)
