"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, deduplicating payloads.

The directory contains the bundle files in ``bundles`` and a Parquet table ``index`` that maps each
record id to its bundle, frame and offset within that frame. Records never span frames, so fetching
one only requires reading the seek table and a single frame.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from delayline.llm.frames import checkpoint_to_storage
from delayline.llm.seekable import FrameReader, pack_frames
from delayline.llm.storage import (
    repartition_file_list,
    folder_uri,
    create_output_folder,
    open_file,
    write_file,
)
from delayline.llm.text import rebatch
from delayline.operators.joins import lookup_join, repartition_by_keys
from delayline.schemas import BINARY, INT, LONG, TEXT, build_struct
from delayline.sources import files

INDEX_SCHEMA = build_struct(
    record_id=TEXT, page_id=LONG, bundle=TEXT, frame=INT, offset=INT
)
RECORD_SCHEMA = build_struct(
    record_id=TEXT,
    page_id=LONG,
    url=TEXT,
    record_type=TEXT,
    payload=BINARY,
    payload_bytes=LONG,
    payload_digest=TEXT,
    refers_to=LONG,
    refers_to_record=TEXT,
)

_NO_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class WebArchive:
    """Reader for a directory of WARC bundles.

    Records follow ``RECORD_SCHEMA``. A revisit record has a null ``payload``, but carries the size
    and SHA-256 digest of the original payload and the ids of the original page and record.
    """

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Return the location of each record, using ``INDEX_SCHEMA``."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(
            files.join(self.path, "index")
        )

    def records(self) -> DataFrame:
        """Read and parse all records from the bundles."""
        bundles = self.index().where((F.col("frame") == 0) & (F.col("offset") == 0))
        read_partition = partial(_read_bundles, uri=self._bundles_uri())
        return repartition_file_list(bundles.select("bundle")).mapInArrow(
            read_partition, RECORD_SCHEMA
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Return records whose ``record_id`` is in ``record_ids``, reading only their frames."""
        index_entries = self.index().join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
        sorted_entries = repartition_by_keys(
            index_entries, ["bundle"]
        ).sortWithinPartitions("bundle", "frame")
        return sorted_entries.mapInArrow(
            partial(_read_indexed_records, uri=self._bundles_uri()), RECORD_SCHEMA
        )

    def _bundles_uri(self) -> str:
        return folder_uri(self.spark, files.join(self.path, "bundles"))


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 64 << 20,
) -> WebArchive:
    """Write one record for each page (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is
    written as a response record and the rest as revisit records. Frames and bundles are filled with
    whole records until they reach ``frame_bytes`` and ``bundle_bytes`` of payload, respectively.

    Null html becomes an empty payload. A null url or ``page_id`` is read back as null, and a page
    without an id is always a response. Spaces and control characters in a url are percent-encoded.
    Duplicate rows produce identical records, and empty input produces an empty index. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    write_partition = partial(
        _write_bundles,
        uri=create_output_folder(spark, files.join(path, "bundles")),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumns({"size": F.length("payload"), "digest": F.sha2("payload", 256)})
    revisits = checkpoint_to_storage(
        _find_revisits(captures, min_revisit_bytes), "revisits"
    )
    responses = captures.join(revisits, ["page_id", "digest"], "left_anti")
    records = responses.unionByName(revisits, allowMissingColumns=True)
    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(
        files.join(path, "index")
    )
    return WebArchive(spark, path)


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Find duplicates of an ``original`` capture, joining on digest to avoid shuffling payloads."""
    digests = checkpoint_to_storage(
        captures.where(F.col("size") >= min_bytes).drop("payload"), "digests"
    )
    originals = (
        digests.where(F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    duplicates = lookup_join(digests, originals, ["digest"], "inner")
    return duplicates.where(F.col("page_id") != F.col("original.page_id"))


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def build_frames(
        bundle: pa.RecordBatch, index_entries: list[dict]
    ) -> Iterator[bytes]:
        for frame_index, captures in enumerate(
            rebatch([bundle], "payload", frame_bytes)
        ):
            content = bytearray()
            for page in captures.to_pylist():
                ids = {
                    "record_id": _record_id(page, page["digest"]),
                    "page_id": page["page_id"],
                }
                index_entries.append(
                    {**ids, "frame": frame_index, "offset": len(content)}
                )
                content += _format_record(page, ids["record_id"], date)
            yield content

    for bundle_index, bundle in enumerate(rebatch(batches, "payload", bundle_bytes)):
        index_entries = []
        file_name = write_file(
            uri,
            bundle_index,
            ".warc.zst",
            pack_frames(build_frames(bundle, index_entries)),
        )
        index_rows = [{**entry, "bundle": file_name} for entry in index_entries]
        yield pa.RecordBatch.from_pylist(index_rows, to_arrow_schema(INDEX_SCHEMA))


def _read_bundles(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(RECORD_SCHEMA)
    for file_name in (
        name for batch in batches for name in batch["bundle"].to_pylist()
    ):
        with open_file(uri, file_name) as stream:
            for content in FrameReader(stream):
                records, offset = [], 0
                while offset < len(content):
                    record, offset = _parse_record(content, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, schema)


def _read_indexed_records(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(RECORD_SCHEMA)
    index_entries = (entry for batch in batches for entry in batch.to_pylist())
    for file_name, bundle_entries in groupby(index_entries, itemgetter("bundle")):
        with open_file(uri, file_name) as stream:
            frames = FrameReader(stream)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = frames[frame_index]
                records = [
                    _parse_record(content, entry["offset"])[0]
                    for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _record_id(page: dict, digest: str) -> str:
    """Return a deterministic id for a capture, so that a revisit can derive its original's id."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['page_id']} {page['url']} {digest}"
    ).urn


def _target_uri(page: dict) -> str:
    if page["url"] is None:
        return _NO_URL
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"])


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(content: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = content.index(_BLANK_LINE, offset)
    _, *lines = content[offset:end].decode().split("\r\n")
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _format_record(page: dict, record_id: str, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b"")
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, page['digest'])}>",
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at ``offset`` in a frame and return it with the next record's offset."""
    fields, block_start = _parse_header(content, offset)
    http_headers, payload_start = _parse_header(content, block_start)
    end = block_start + int(fields["Content-Length"])
    is_revisit = fields["WARC-Type"] == "revisit"
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": (
            None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "payload": None if is_revisit else content[payload_start:end],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        "refers_to_record": (
            fields["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
    }
    return record, end + len(_BLANK_LINE)
