"""Tests for reading WARC archives with the library and with a standard Zstandard decompressor."""

import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from delayline.llm.seekable import FrameReader, pack_frames
from delayline.llm.warc import write_archive
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import generate_prose, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def decompress_zstd(content: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )


def test_frames_are_read_independently():
    contents = [generate_prose(seed, 300).encode() for seed in range(3)]
    packed = pack_frames(contents)
    assert decompress_zstd(packed) == b"".join(contents)
    assert packed[-9:] == bytes.fromhex("03000000 80 b1ea928f")
    # Simulate corruption in the first frame.
    reader = FrameReader(io.BytesIO(packed[:100] + bytes(20) + packed[120:]))
    assert reader[2] == contents[2]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader[0]


def test_edge_case_pages_round_trip_and_payloads_are_deduplicated(frame, tmp_path):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    pages = [
        (5, "http://a.example/", at_threshold, 2),
        (5, "http://a.example/", at_threshold, 2),
        (2, None, at_threshold, None),
        (None, "http://b.example/", at_threshold, None),
        (3, "", below_threshold, None),
        (4, "http://c.example/é", below_threshold, None),
        (6, "http://d.example/", None, None),
        (7, "http://d.example/", "", None),
        (8, "http://e.example/", warc_like_html, None),
        (9, "http://f.example/", generate_prose(1, 100_000), None),
    ]
    pages_df = with_clashing_columns(
        frame(PAGE_SCHEMA, [page[:3] for page in pages]).coalesce(2)
    )
    archive = write_archive(pages_df, str(tmp_path), frame_bytes=200, bundle_bytes=500)
    expected = []
    for page_id, url, html, original_id in pages:
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (page_id, url, *type_and_payload, len(payload), digest, original_id)
        )
    records = archive.records()
    assert_rows(records.drop("record_id", "refers_to_record"), expected)
    assert_rows(archive.fetch(archive.index()), collect_rows(records))
    originals = archive.fetch(
        records.select(F.col("refers_to_record").alias("record_id"))
    )
    assert collect_rows(originals, "page_id", "payload") == [(2, at_threshold.encode())]


def test_bundle_decompresses_to_standard_warc(frame, tmp_path):
    pages = frame(
        PAGE_SCHEMA, [(1, "http://a.example/x y\r\nWARC-Type: forged", "<p>é</p>")]
    )
    write_archive(pages, str(tmp_path), datetime(2024, 3, 4, tzinfo=UTC))
    (bundle,) = Path(tmp_path, "bundles").iterdir()
    header, block = decompress_zstd(bundle.read_bytes()).split(b"\r\n\r\n", 1)
    lines = header.decode().split("\r\n")
    assert lines[:2] == ["WARC/1.1", "WARC-Type: response"]
    assert "WARC-Date: 2024-03-04T00:00:00Z" in lines
    assert "WARC-Target-URI: http://a.example/x%20y%0D%0AWARC-Type:%20forged" in lines
    assert f"Content-Length: {len(block) - 4}" in lines
    assert block.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
