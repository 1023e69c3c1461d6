"""Synthetic text generators and edge-case rows. All data is made up for the tests."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea ti st ing ble".split(),
    "bb": "sch ung keit ei ch ge be zu au pf tz ä ö ü ß lich ver ach ie".split(),
    "cc": "ción os as ll rr ñ que ado ja ez ue í ó bo mi ra ga do co".split(),
}
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "score rejected lang_pred kept copies copy rate size count group row block part digest bytes"
    " payload label seed secrets n_words unnamed_text component place a.b"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {}),
    )


def generate_words(seed: int, count: int, lang: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_prose(seed: int, count: int, lang: str = "aa") -> str:
    """Generate `count` words as sentences of up to twelve words, three sentences per line."""
    words = generate_words(seed, count, lang)
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


EDGE_CASE_ROWS = [
    (1, generate_prose(1, 80), "aa", "web"),
    (1, generate_prose(1, 80), "aa", "web"),
    (2, generate_prose(1, 80), None, None),
    (3, None, "aa", "web"),
    (4, "", "bb", "books"),
    (5, " \t\r\n\x0b\x0c ", "bb", "books"),
    (6, "Word", "aa", None),
    (7, "12 34 !?", None, "web"),
    (8, "😀 naïve  x y \x00 İ ẞ <|endoftext|>  it's\n\n é é ", "aa", "web"),
    (9, generate_prose(2, 100_000), "aa", "web"),
    (10, "xy" * 20_000, "aa", "web"),
    (-(2**62), generate_prose(3, 60, "bb"), "bb", "books"),
    (2**62, generate_prose(4, 60, "cc"), "cc", "web"),
    (None, generate_prose(5, 60), "aa", "web"),
]
