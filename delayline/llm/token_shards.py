"""Store a tokenized corpus as compressed wavelet matrices, which serve as both data and index.

The directory contains the shard files in ``shards`` and a Parquet table ``manifest`` with each
file's offset in the token stream. A file is the magic bytes ``WVM1`` followed by sections, each an
8-byte little-endian length and a checksummed Zstandard frame: the document ids (int64), their null
mask (one byte each), the document lengths (int64), the alphabet (int32), and then the bit planes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.frames import checkpoint_to_storage
from delayline.llm.storage import (
    repartition_file_list,
    folder_uri,
    create_output_folder,
    open_file,
    write_file,
)
from delayline.llm.text import as_blobs, as_lists, lengths_to_offsets, rebatch
from delayline.llm.tokenizing import Encoder, default_tokenizer, broadcast_encoder
from delayline.llm.wavelet import BitPlane, WaveletMatrix
from delayline.operators.ordered import Ordering, scan, sum_before
from delayline.sources import files

_MAGIC = b"WVM1"
# Encoding uses many times the text's size in memory, so shards are encoded in batches of this size.
_ENCODED_BYTES = 4 << 20
_MANIFEST_SCHEMA = "file string, start bigint, n_docs bigint, n_tokens bigint"


@dataclass(frozen=True)
class Shard:
    """The ids, token counts and tokens of a contiguous range of documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes(),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
            self.lengths.astype("<i8").tobytes(),
            self.tokens.alphabet.tobytes(),
            *(plane.packed for plane in self.tokens.planes),
        ]
        frames = map(
            zstandard.ZstdCompressor(level=1, write_checksum=True).compress, sections
        )
        return _MAGIC + b"".join(
            len(frame).to_bytes(8, "little") + frame for frame in frames
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "Shard":
        """Deserialize a shard from a stream, leaving the tokens packed in their bit planes."""
        if stream.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("This is not a token shard.")
        sections = []
        while length_prefix := stream.read(8):
            sections.append(
                zstandard.decompress(
                    stream.read(int.from_bytes(length_prefix, "little"))
                )
            )
        doc_ids, is_null, lengths, alphabet = map(
            np.frombuffer, sections, ["<i8", bool, "<i8", "<i4"]
        )
        planes = [BitPlane(packed, int(lengths.sum())) for packed in sections[4:]]
        if not planes or len(alphabet) > 2 ** len(planes):
            raise ValueError("The token shard is cut off.")
        return cls(
            pa.array(doc_ids, mask=is_null), lengths, WaveletMatrix(alphabet, planes)
        )


@dataclass(frozen=True)
class TokenShards:
    """Reader for a directory of shards. Positions are zero-based, corpus-wide token offsets."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` position, ``n_docs`` and ``n_tokens``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            files.join(self.path, "manifest")
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        The ids are an array or, if ``packed``, little-endian 32-bit integers in one binary value.
        """
        ids_type, gather = ("binary", as_blobs) if packed else ("array<int>", as_lists)
        schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
        return self._search(
            self.manifest(), partial(_read_documents, gather=gather), schema
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in a range, reading only overlapping shards."""
        overlaps_range = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        read_range = partial(_read_token_range, start=start, stop=stop)
        return self._search(
            self.manifest().filter(overlaps_range),
            read_range,
            "position bigint, token int",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` with two rank queries per plane and shard."""
        count_tokens = partial(_count_tokens, tokens=sorted(set(tokens)))
        shard_counts = self._search(
            self.manifest(), count_tokens, "token int, occurrences bigint"
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""
        schema = "position bigint, doc_id bigint, offset bigint"
        return self._search(
            self.manifest(), partial(_find_token_occurrences, token=token), schema
        )

    def _search(
        self,
        manifest: DataFrame,
        query_shard: Callable[[Shard, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        uri = folder_uri(self.spark, files.join(self.path, "shards"))

        def query_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with open_file(uri, entry["file"]) as stream:
                        shard = Shard.read(stream)
                    yield from map(pa.record_batch, query_shard(shard, entry["start"]))

        return repartition_file_list(manifest).mapInArrow(query_partition, schema)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    order_by: Sequence[str] = ("doc_id",),
    shard_bytes: int = 16 << 20,
) -> TokenShards:
    """Tokenize whole texts, append ``end_id`` to each, and write them to a new directory.

    Documents are sorted by ``order_by``; if it is empty, input order is preserved and there is no
    shuffle. Each shard is filled with whole documents until it reaches ``shard_bytes`` of text.

    Null or empty text is encoded as just ``end_id``. A null ``doc_id`` sorts first and is read back
    as null. Duplicate rows are kept, and the order of ties is undefined. Empty input produces an
    empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    write_partition = partial(
        _write_shards,
        encoder=broadcast_encoder(spark, tokenizer_file or default_tokenizer()),
        uri=create_output_folder(spark, files.join(path, "shards")),
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    shard_metadata = (
        (docs.orderBy(*order_by) if order_by else docs)
        .select(F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text"))
        .mapInArrow(write_partition, "file string, n_docs bigint, n_tokens bigint")
        .withColumn("place", F.monotonically_increasing_id())
    )
    # The upper 31 bits of "place" are the partition id, so each block covers 1,024 partitions.
    ordering = Ordering(keys=[], order=["place"], blocks=[F.shiftright("place", 43)])
    manifest = scan(
        checkpoint_to_storage(shard_metadata, "shard-list"),
        ordering,
        start=sum_before("n_tokens"),
    )
    manifest.drop("place").write.parquet(files.join(path, "manifest"))
    return TokenShards(spark, path)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encoder],
    uri: str,
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        token_ids, offsets = encoder().encode(batch["text"])
        terminated_ids = np.insert(token_ids, offsets[1:], end_id)
        return (
            batch["doc_id"],
            np.diff(offsets) + 1,
            terminated_ids.astype(np.min_scalar_type(terminated_ids.max())),
        )

    def write_shard(shard_index: int, shard_batches: list[tuple]) -> pa.RecordBatch:
        doc_ids, lengths, token_ids = zip(*shard_batches)
        tokens = WaveletMatrix.build(np.concatenate(token_ids))
        shard = Shard(pa.concat_arrays(doc_ids), np.concatenate(lengths), tokens)
        file_name = write_file(uri, shard_index, ".wvm", shard.to_bytes())
        counts = {"n_docs": [len(shard.doc_ids)], "n_tokens": [tokens.length]}
        return pa.record_batch({"file": [file_name], **counts})

    batches_per_shard = math.ceil(shard_bytes / _ENCODED_BYTES)
    encoded = map(
        encode_batch, rebatch(batches, "text", shard_bytes // batches_per_shard)
    )
    yield from map(
        write_shard, count(), iter(lambda: list(islice(encoded, batches_per_shard)), [])
    )
    # Release unused memory, since this worker may now stay idle alongside other workers.
    pa.default_memory_pool().release_unused()


def _read_documents(
    shard: Shard, first: int, gather: Callable[..., pa.Array]
) -> Iterator[dict]:
    offsets = lengths_to_offsets(shard.lengths)
    token_ids = shard.tokens.decode()
    doc_metadata = pa.record_batch(
        {
            "doc_id": shard.doc_ids,
            "start": first + offsets[:-1],
            "n_tokens": shard.lengths,
        }
    )
    for batch in rebatch([doc_metadata], "n_tokens"):
        start = batch["start"][0].as_py() - first
        batch_offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
        columns = dict(zip(batch.column_names, batch.columns))
        yield {
            **columns,
            "ids": gather(token_ids[start : start + batch_offsets[-1]], batch_offsets),
        }


def _read_token_range(
    shard: Shard, first: int, start: int, stop: int
) -> Iterator[dict]:
    shard_positions = np.arange(
        max(start - first, 0), min(stop - first, shard.tokens.length)
    )
    for positions in np.array_split(shard_positions, len(shard_positions) // 65536 + 1):
        yield {"position": first + positions, "token": shard.tokens.access(positions)}


def _count_tokens(shard: Shard, _first: int, tokens: list[int]) -> Iterator[dict]:
    counts = [shard.tokens.count(token) for token in tokens]
    yield {
        "token": pa.array(tokens, pa.int32()),
        "occurrences": pa.array(counts, pa.int64()),
    }


def _find_token_occurrences(shard: Shard, first: int, token: int) -> Iterator[dict]:
    doc_offsets = lengths_to_offsets(shard.lengths)
    for positions in shard.tokens.locate(token):
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        yield {
            "position": first + positions,
            "doc_id": shard.doc_ids.take(doc_indices),
            "offset": positions - doc_offsets[doc_indices],
        }
