"""Line-level cleaning: remove non-prose lines, then apply document-level quality filters.

All logic uses built-in row-wise column expressions, so there is no shuffle and no Python runs on
the executors. Words are delimited by ASCII whitespace.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.llm.frames import let, with_struct_fields

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_PUNCTUATION = r"\p{Punct}"
_SEPARATOR = r"[|>»›•·]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(?:\s|\z)|[。！？]"""
_ENDS_AS_SENTENCE = r"""[.!?…:。！？]["'”’»)\]]*\s*\z"""
_RULES = ("navigation", "boilerplate", "punctuation")

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices and calls to action.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line-level and document-level filters.

    A line fails the *navigation* rule if it is one of the ``navigation_labels`` or looks like a
    menu: two or more separators and at most ``max_menu_item_chars`` per item on average. It fails
    the *boilerplate* rule if it contains one of the ``boilerplate_phrases`` and is no longer than
    ``max_notice_chars``. It fails the *punctuation* rule if punctuation exceeds ``max_mark_share``
    of its length plus a small allowance, or if it lacks terminal punctuation. In lines of at least
    ``min_paragraph_chars``, a sentence ending anywhere in the line is sufficient.

    A document is rejected if more than ``max_lost_share`` of its lines' characters are removed, it
    has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of its words are in
    repeated trigrams.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_menu_item_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    max_mark_share: float = 0.15
    min_paragraph_chars: int = 80
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the supporting quality metrics.

    Removes blank lines, duplicates of an earlier line (``n_dup_lines``) and lines that fail a rule
    (counted under the first that applies: ``n_navigation_lines``, ``n_boilerplate_lines`` or
    ``n_punctuation_lines``). ``lost_share`` is the fraction of text removed. ``n_words``,
    ``word_chars``, ``n_symbols`` and ``n_repeat_words`` (words in repeated trigrams) describe the
    original text, and ``base_failed`` flags text that was too short or repetitive before cleaning.

    A null text is treated as empty: all counts are 0 and ``kept`` is false. Rows are evaluated
    independently, regardless of length, so duplicate rows get identical results. Other columns are
    preserved.
    """
    text = F.coalesce("text", F.lit(""))
    text_stats = F.struct(
        let(_words(text), _word_counts).alias("words"),
        let(_non_blank_lines(text), lambda lines: _evaluate_lines(lines, rules)).alias(
            "lines"
        ),
    )
    return with_struct_fields(
        docs,
        let(
            text_stats,
            lambda stats: _build_cleaning_result(text, stats.words, stats.lines, rules),
        ),
    )


def _build_cleaning_result(
    text: Column, words: Column, lines: Column, rules: LineRules
) -> Column:
    is_repetitive = (
        100 * words.n_repeat_words > rules.max_repeat_percent * words.n_words
    )
    base_failed = (words.n_words < rules.min_words) | is_repetitive
    line_fields = ["n_dup_lines", *(f"n_{rule}_lines" for rule in _RULES), "lost_share"]
    return F.struct(
        *(
            words[name].alias(name)
            for name in ("n_words", "word_chars", "n_repeat_words")
        ),
        _count_matches(text, _SYMBOL).alias("n_symbols"),
        *(lines[name].alias(name) for name in (*line_fields, "clean_text")),
        base_failed.alias("base_failed"),
        (~base_failed & (lines.lost_share <= rules.max_lost_share)).alias("kept"),
    )


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _total_chars(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings)).cast("bigint")


def _words(text: Column) -> Column:
    # Splitting on a single literal character is twice as fast as matching a regex for each word.
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))


def first_failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the name of the first rule the line fails, or null if it passes all rules."""

    def apply_rules(length: Column) -> Column:
        max_label_length = max(map(len, rules.navigation_labels), default=0)
        normalized_line = F.lower(F.btrim(line, F.lit(" \t\r.:…")))
        is_label = (length <= 2 * max_label_length) & normalized_line.isin(
            *rules.navigation_labels
        )
        is_menu = let(
            _count_matches(line, _SEPARATOR),
            lambda n_separators: (n_separators >= 2)
            & (length <= (n_separators + 1) * rules.max_menu_item_chars),
        )
        phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
        has_phrase = let(
            F.lower(line),
            lambda lowercased: F.exists(phrases, lambda p: lowercased.contains(p)),
        )
        is_paragraph = (length >= rules.min_paragraph_chars) & line.rlike(_SENTENCE_END)
        is_prose = is_paragraph | line.rlike(_ENDS_AS_SENTENCE)
        has_excess_punctuation = (
            _count_matches(line, _PUNCTUATION) > 3 + rules.max_mark_share * length
        )
        return (
            F.when(is_label | is_menu, "navigation")
            .when((length <= rules.max_notice_chars) & has_phrase, "boilerplate")
            .when(~is_prose | has_excess_punctuation, "punctuation")
        )

    return let(F.length(line), apply_rules)


def _evaluate_lines(lines: Column, rules: LineRules) -> Column:
    def summarise(results: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return _array_size(
                F.filter(results, lambda result: result.rule == rule)
            ).alias(f"n_{rule}_lines")

        valid_lines = F.filter(results, lambda result: result.rule.isNull())["line"]
        retained_fraction = F.coalesce(
            F.try_divide(_total_chars(valid_lines), _total_chars(lines)), F.lit(1.0)
        )
        return F.struct(
            (_array_size(lines) - _array_size(results)).alias("n_dup_lines"),
            *map(count_failures, _RULES),
            (1 - retained_fraction).alias("lost_share"),
            F.concat_ws("\n", valid_lines).alias("clean_text"),
        )

    def with_failed_rule(line: Column) -> Column:
        return F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        )

    return let(F.transform(F.array_distinct(lines), with_failed_rule), summarise)


def _word_counts(words: Column) -> Column:
    repeated_positions = F.flatten(
        F.transform(
            _repeated_trigram_starts(words), lambda start: F.sequence(start, start + 2)
        )
    )
    n_repeat_words = F.when(
        F.size(words) > 3, _array_size(F.array_distinct(repeated_positions))
    ).otherwise(0)
    return F.struct(
        _array_size(words).alias("n_words"),
        _total_chars(words).alias("word_chars"),
        n_repeat_words.alias("n_repeat_words"),
    )


def _repeated_trigram_starts(words: Column) -> Column:
    """Return the start indices of word trigrams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a
    bigint, with its hash in the high bits and its start index in the low bits. Only trigrams that
    share a hash are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32).bitwiseOR(
            start
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    packed_trigrams = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
    candidates = _filter_duplicates_by_key(
        packed_trigrams, lambda packed: F.shiftright(packed, 32)
    )
    return _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram.text
    )["start"]


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose ``key`` is duplicated. Equal keys must be adjacent when sorted."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_value = F.get(sorted_values, index - 1)
            next_value = F.get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_adjacent_duplicates)
