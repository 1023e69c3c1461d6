"""Test the helpers shared by all operators."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delayline.llm import text
from delayline.llm.frames import array_cumsum
from tests.comparing import collect_rows
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00é \n\t\x1c", max_size=40), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_unigram_and_bigram_hashes_are_consistent_and_collision_free(texts):
    data, offsets = text.newline_terminated_bytes(
        pa.array(["before", *texts], pa.string())[1:]
    )
    words = text.Words.find(data, offsets, ~text.is_space(data))
    expected = [split_words(doc_text) for doc_text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    for size in (1, 2):
        ngrams = [
            tuple(tokens[i : i + size])
            for tokens in expected
            for i in range(len(tokens) - size + 1)
        ]
        hashes = words.grams(size)[0].tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


def test_rebatch_splits_by_byte_size_and_preserves_rows():
    texts = ["a" * 500, None, "b" * 5000, "", "c" * 600, "d" * 600, "e"]
    batches = [pa.record_batch({"text": chunk}) for chunk in (texts[:2], texts[2:])]
    rebatched = [
        batch["text"].to_pylist() for batch in text.rebatch(batches, "text", 1000)
    ]
    assert rebatched == [texts[:3], texts[3:6], texts[6:]]


def test_array_cumsum_returns_running_totals(frame):
    arrays = [list(range(3, 3 + size)) for size in (0, 1, 2, 3, 4, 8, 9, 10, 500)]
    totals_df = frame("v array<int>", [(v,) for v in arrays]).select(
        array_cumsum(F.col("v"))
    )
    assert collect_rows(totals_df) == [(list(accumulate(values)),) for values in arrays]
