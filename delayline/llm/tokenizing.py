"""Tokenize text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from delayline.llm.text import (
    as_blobs,
    as_lists,
    in_range,
    lengths_to_offsets,
    raw_bytes,
    rebatch,
)

_PIECES_PER_RUN = 128
_MAX_CACHED_PIECES = 350_000
_MAX_CACHED_BYTES = 6 << 20


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` several times faster.

    A byte-level tokenizer never merges a word with the following space or punctuation. Texts are
    split into pieces at those boundaries, and only cache misses are passed to the library. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._cuts_words = _supports_piecewise_encoding(config)
        delimiters = set(punctuation) - set("".join(added_tokens.values()))
        self._is_mark = np.array([chr(byte) in delimiters for byte in range(256)])
        # A byte-level vocabulary represents each byte as one character.
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(content.encode())
            for token_id, content in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset. Nulls are treated as empty."""
        if self._cuts_words:
            token_ids = self._by_pieces(texts)
        else:
            token_ids = pa.concat_arrays(
                _encode_in_batches(self._by_library, texts.fill_null(""))
            )
        # Arrow's memory pool would otherwise retain the freed hash tables, which all differ in size.
        pa.default_memory_pool().release_unused()
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()

    def _by_pieces(self, texts: pa.Array) -> pa.Array:
        data, offsets = raw_bytes(texts)
        is_boundary = self._word_ends(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays(
            [self._pieces, as_blobs(data, boundaries)]
        ).dictionary_encode()
        uncached_ids = _encode_in_batches(
            self._unseen, dict_encoded.dictionary[n_cached:]
        )
        ids_by_piece = pa.concat_arrays([self._ids, *uncached_ids])

        n_within_limit = (
            np.searchsorted(raw_bytes(dict_encoded.dictionary)[1], _MAX_CACHED_BYTES)
            - 1
        )
        cache_size = min(int(n_within_limit), _MAX_CACHED_PIECES)
        self._pieces, self._ids = (
            dict_encoded.dictionary[:cache_size],
            ids_by_piece[:cache_size],
        )
        token_ids = ids_by_piece.take(dict_encoded.indices[n_cached:])
        return as_lists(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[boundaries.searchsorted(offsets)],
        )

    def _unseen(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces, concatenating them where safe to reduce per-string overhead."""
        data, offsets = raw_bytes(pieces)
        is_run_boundary = ~self._word_ends(data)[offsets]
        is_run_boundary[::_PIECES_PER_RUN] = True
        token_ids = self._by_library(
            as_blobs(data, offsets[is_run_boundary])
        ).values.to_numpy()
        return as_lists(
            token_ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[token_ids]), offsets),
        )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        strings = texts.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of spaces after known non-whitespace and punctuation after ASCII letters."""
        second_previous = data[:-2]
        previous = data[1:-1]
        current = data[2:]
        follows_non_space = in_range(previous, "!", "~") | in_range(
            second_previous, "\xc3", "\xdf"
        )
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[2:-1] = (current == ord(" ")) & follows_non_space
        is_word_end[2:-1] |= self._is_mark[current] & in_range(
            previous | 0x20, "a", "z"
        )
        return is_word_end


def _encode_in_batches(
    encode: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> list[pa.Array]:
    return [
        encode(batch["text"])
        for batch in rebatch([pa.record_batch({"text": texts})], "text")
    ]


def _supports_piecewise_encoding(config: dict) -> bool:
    """Check that piecewise encoding is guaranteed to give the same ids and cover every input byte."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config.get("normalizer"))
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that tasks call to get an encoder.

    Executors do not need a copy of the file. Workers reuse broadcast values across tasks, so the
    encoder's cache is reused as well.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            # Spark already runs one task on each core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder
