"""Tests for the wavelet matrix (against NumPy arrays) and token shards (against the tokenizer)."""

import io
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from delayline.llm.token_shards import Shard, write_token_shards
from delayline.llm.tokenizing import Encoder, default_tokenizer
from delayline.llm.wavelet import WaveletMatrix
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose

TOKENIZER = Tokenizer.from_file(default_tokenizer())
ENCODER = Encoder(TOKENIZER.to_str())
FRAGMENTS = [*"aé1!' \n\t \u0085 　語😀", " the", "'s", "<|endoftext|>", *"à×.|l"]


def ids_of(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "length, alphabet",
    [(1, 1), (512, 2), (513, 3), (5000, 256), (140_000, 1), (200_000, 90_000)],
)
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    rng = np.random.default_rng(length)
    ids = rng.integers(alphabet, size=length)
    matrix = WaveletMatrix.build(ids)
    assert np.array_equal(matrix.decode(), ids)
    positions = rng.integers(length, size=300)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in {ids[0], ids[-1], alphabet + 5}:
        token_positions = [
            position for chunk in matrix.locate(token) for position in chunk
        ]
        assert token_positions == np.flatnonzero(ids == token).tolist()
        start, stop = length // 3, length // 2 + 1
        assert matrix.count(token, start, stop) == np.count_nonzero(
            ids[start:stop] == token
        )


@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
@settings(deadline=None, database=None, max_examples=300)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, _ = Encoder(tokenizer.to_str()).encode(pa.array([generate_prose(1, 50)]))
    assert ids.tolist() == ids_of(generate_prose(1, 50), tokenizer)


def test_shard_is_compressed_and_detects_corruption():
    ids = np.array(ids_of(generate_prose(1, 20_000)))
    content = Shard(
        pa.array([7]), np.array([len(ids)]), WaveletMatrix.build(ids)
    ).to_bytes()
    assert len(content) < 1.2 * len(ids)
    # Simulate corruption by flipping one bit.
    corrupted = content[:-50] + bytes([content[-50] ^ 1]) + content[-49:]
    with pytest.raises(zstandard.ZstdError):
        Shard.read(io.BytesIO(corrupted))


def test_edge_case_documents_round_trip_in_order_and_are_searchable(
    odd_documents, tmp_path
):
    shards = write_token_shards(
        odd_documents, str(tmp_path / "to kens"), shard_bytes=700
    )
    expected, all_ids, doc_offsets = [], [], []
    for doc_id, text, *_ in sorted(
        EDGE_CASE_ROWS, key=lambda row: (row[0] is not None, row[0])
    ):
        ids = [*ids_of(text), 0]
        expected.append((doc_id, len(all_ids), len(ids), ids))
        all_ids += ids
        doc_offsets += [(doc_id, offset) for offset in range(len(ids))]
    assert collect_rows(shards.documents().orderBy("start")) == expected
    assert (
        len(list(Path(shards.path, "shards").iterdir()))
        == shards.manifest().count()
        > 3
    )

    token = all_ids[3]
    assert_rows(shards.tokens_between(100, 900), list(enumerate(all_ids))[100:900])
    assert_rows(
        shards.counts([token, 50_001]), [(token, all_ids.count(token)), (50_001, 0)]
    )
    occurrences = [
        (i, *doc_offsets[i]) for i, token_id in enumerate(all_ids) if token_id == token
    ]
    assert_rows(shards.occurrences(token), occurrences)


def test_empty_order_by_preserves_input_order(documents, tmp_path):
    docs = documents([generate_prose(seed, 5) for seed in range(20)]).orderBy("text")
    shards = write_token_shards(docs, str(tmp_path), order_by=())
    assert collect_rows(shards.documents().orderBy("start"), "doc_id") == collect_rows(
        docs, "doc_id"
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(tmp_path))


def test_shard_encoded_in_multiple_batches_round_trips(documents, tmp_path):
    text = generate_prose(1, 10_000)
    shards = write_token_shards(
        documents([text] * 100).coalesce(1), str(tmp_path), order_by=()
    )
    assert collect_rows(shards.manifest(), "n_docs") == [(100,)]
    assert collect_rows(shards.documents().select("ids").distinct()) == [
        ([*ids_of(text), 0],)
    ]
