"""Statistical randomness tests for tokens, implemented as column expressions.

The null hypothesis of each test is that the characters were drawn uniformly and independently from
the alphabet of the token's encoding. A small p-value therefore suggests a word or a name.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from delayline.llm.frames import array_sum, let

_BASE62_ALPHABET = ascii_uppercase + ascii_lowercase + digits
# Encodings from narrowest to widest. Each alphabet lists its characters in order of value.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62_ALPHABET,
    "base64": _BASE62_ALPHABET + "+/",
    "base64url": _BASE62_ALPHABET + "-_",
    "mixed": _BASE62_ALPHABET + "+/-_",
}
TESTS = ("symbols", "classes", "runs", "serial")
_CHAR_CLASSES = ["[0-9]", "[A-Z]", "[a-z]", "[+/_-]"]
# Most tokens under this length are ordinary words, which the tests above can't always detect.
LONG_TOKEN_CHARS = 20
_WORD_PATTERNS = ("[a-z]+", "[A-Z][a-z]+", "[A-Z]+")


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding in ``ENCODINGS`` that covers all of the token's characters.

    Single-case encodings also require a digit; otherwise every long word would match one.
    """
    encoding = F.lit("mixed")
    for name, alphabet in reversed(ENCODINGS.items()):
        digit_lookahead = "" if alphabet.startswith(_BASE62_ALPHABET) else "(?=.*[0-9])"
        is_match = token.rlike(rf"\A{digit_lookahead}[{re.escape(alphabet)}]+\z")
        encoding = F.when(is_match, name).otherwise(encoding)
    return encoding


def p_values(token: Column, encoding: Column) -> Column:
    """Return a struct with one p-value per test in ``TESTS``, for a token of two or more characters.

    ``symbols`` is the chi-squared test for uniform frequencies. ``classes`` is the same test pooled
    into digits, uppercase, lowercase and punctuation, which retains power when a token is shorter
    than its alphabet. ``runs`` counts transitions between the alphabet's lower and upper halves,
    and ``serial`` tests the correlation of adjacent values.
    """

    def run_tests(inputs: Column) -> Column:
        size = F.length(inputs.alphabet)
        centred = F.transform(
            inputs.symbols, lambda c: F.instr(inputs.alphabet, c) - (size + 1) / 2
        )
        return let(
            let(centred, _adjacent_products),
            lambda products: F.struct(
                _symbol_frequency_test(token, inputs.symbols, size).alias("symbols"),
                _class_frequency_test(token, inputs.shares).alias("classes"),
                _runs_test(products).alias("runs"),
                _serial_correlation_test(products, size).alias("serial"),
            ),
        )

    def lookup_by_encoding(values: list) -> Column:
        return F.map_from_arrays(F.lit(list(ENCODINGS)), F.lit(values))[encoding]

    alphabets = list(ENCODINGS.values())
    class_probs = [
        [len(re.findall(regex, chars)) / len(chars) for regex in _CHAR_CLASSES]
        for chars in alphabets
    ]
    inputs = F.struct(
        lookup_by_encoding(alphabets).alias("alphabet"),
        lookup_by_encoding(class_probs).alias("shares"),
        F.split(token, "").alias("symbols"),
    )
    return let(inputs, run_tests)


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values with the Bonferroni correction, which is valid for dependent tests.

    Tokens shorter than ``LONG_TOKEN_CHARS`` get one extra test. If such a token matches a word
    pattern, the exact probability that a random base62 key does so overrides the other tests.
    """
    is_short = F.length(token) < LONG_TOKEN_CHARS
    is_word = is_short & token.rlike(rf"\A({'|'.join(_WORD_PATTERNS)})\z")
    word_prob = len(_WORD_PATTERNS) * F.pow(
        len(ascii_lowercase) / len(_BASE62_ALPHABET), F.length(token)
    )
    min_p_value = let(
        p_values(token, encoding), lambda p: F.least(*(p[test] for test in TESTS))
    )
    num_tests = len(TESTS) + is_short.cast("int")
    return F.least(
        F.when(is_word, word_prob).otherwise(min_p_value) * num_tests, F.lit(1.0)
    )


def _symbol_frequency_test(
    token: Column, symbols: Column, alphabet_size: Column
) -> Column:
    """Run Pearson's test for uniformity, which needs only the squared counts of observed symbols."""
    length = F.octet_length(token)
    squared_counts = F.transform(
        F.array_distinct(symbols),
        lambda c: F.pow(length - F.octet_length(F.replace(token, c)), 2),
    )
    statistic = array_sum(squared_counts, "double") * alphabet_size / length - length
    return chi_squared_tail(statistic, alphabet_size - 1)


def _class_frequency_test(token: Column, class_probs: Column) -> Column:
    """Run Pearson's test over the ``_CHAR_CLASSES`` that are present in the alphabet."""

    def chi_squared_term(observed: Column, prob: Column) -> Column:
        expected = prob * F.octet_length(token)
        return F.when(prob > 0, F.pow(observed - expected, 2) / expected).otherwise(0.0)

    counts = F.array(*(F.regexp_count(token, F.lit(regex)) for regex in _CHAR_CLASSES))
    statistic = array_sum(F.zip_with(counts, class_probs, chi_squared_term), "double")
    dof = F.size(F.array_remove(class_probs, 0.0)) - 1
    return F.when(dof > 0, chi_squared_tail(statistic, dof)).otherwise(1.0)


def _adjacent_products(values: Column) -> Column:
    next_values = F.slice(values, 2, F.size(values) - 1)
    return F.transform(next_values, lambda value, i: value * values[i])


def _runs_test(products: Column) -> Column:
    """Apply the runs test. A negative product ends a run; the null hypothesis expects half to do so."""
    num_pairs = F.size(products)
    sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return _two_sided_p_value(
        F.greatest(F.abs(2 * sign_changes - num_pairs) - 1, F.lit(0))
        / F.sqrt(num_pairs)
    )


def _serial_correlation_test(products: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_p_value(
        F.abs(array_sum(products, "double")) / variance / F.sqrt(F.size(products))
    )


def _two_sided_p_value(z: Column) -> Column:
    return F.least(2 * normal_tail(z), F.lit(1.0))


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > ``z``) for a standard normal using the Börjesson-Sundberg formula.

    The relative error is below 0.3%, even in the far tail.
    """

    def survival_function(value: Column) -> Column:
        density = F.exp(-value * value / 2) / math.sqrt(2 * math.pi)
        tail_prob = density / (
            0.661 * F.abs(value) + 0.339 * F.sqrt(value * value + 5.51)
        )
        return F.when(value >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z, survival_function)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))
