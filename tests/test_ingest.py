"""Tests for publishing events from decoded and binary feeds. The malformed bodies are synthetic."""

import json
import math
import os
import random
from collections.abc import Iterator

import pyarrow as pa
import pytest

from delayline.jobs.ingest import ingest_blobs, ingest_polls
from delayline.plans import feeds
from delayline.queries.ingest import ingest_binary_feeds
from delayline.queries.streams import stream_ingest_binary_feeds
from delayline.sources import feed_wire
from delayline.sources.feed_files import stream_feed_files, read_feed_files
from delayline.sources.feed_wire import decode_bodies
from delayline.sources.topics import FolderTopic
from delayline.streaming.landing import start_binary_ingest
from delayline.streaming.runtime import await_stream
from tests import wire
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, read_rows

STOP_UPDATES = [
    {"stop_id": "a", "arrival": {"delay": 0}, "departure": {"delay": 9}},
    {"stop_id": "b", "arrival": {"delay": -4}},
    {"stop_id": "", "arrival": {"delay": 0}},
]
ENTITIES = [
    {
        "trip_update": {
            "trip": {"route_id": "R", "trip_id": ""},
            "stop_time_update": STOP_UPDATES,
        }
    },
    {"trip_update": {"trip": {"route_id": "Q"}, "stop_time_update": []}},
    {"vehicle": {"trip": {"trip_id": "é"}, "position": {"latitude": 1.5}}},
    {"vehicle": {}},
    {},
]


def poll(feed_type: str, **fields) -> dict:
    return {"feed_id": "a", "feed_type": feed_type, "poll_epoch": MIDNIGHT, **fields}


def read_published_messages(spark, topic: FolderTopic) -> list[dict]:
    return [
        json.loads(payload) for (payload,) in collect_rows(topic.read(spark), "payload")
    ]


def assert_matches_reference_decoder(bodies: list[bytes | None]) -> None:
    decoded = decode_bodies(pa.array(bodies, pa.binary()))
    decoded.validate(full=True)
    for body, entities in zip(bodies, decoded.to_pylist(), strict=True):
        expected = wire.decode_feed(body)
        assert json.dumps(entities, sort_keys=True) == json.dumps(
            expected, sort_keys=True
        ), body


@pytest.mark.parametrize(
    "keep_zero, delays", [(False, [9, -4, None]), (True, [0, -4, 0])]
)
def test_emits_one_event_per_stop_or_per_trip_without_stops(table, keep_zero, delays):
    polls = table(
        "feed_polls", [poll("trip_updates", entity=ENTITIES), poll("trip_updates")]
    )
    events = feeds.extract_trip_update_events(polls, keep_zero)
    expected = [
        ("R", None, stop, delay) for stop, delay in zip(["a", "b", None], delays)
    ]
    actual = collect_rows(events, "route_id", "trip_id", "stop_id", "delay_seconds")
    assert_rows(actual, [*expected, ("Q", None, None, None)])


def test_published_events_match_event_type_schema(spark, table, tmp_path):
    polls = table("feed_polls", [poll("vehicle_positions", entity=ENTITIES)])
    topic = FolderTopic(str(tmp_path))
    ingest_polls(polls, "vehicle_positions", topic)
    base_event = {
        "event_type": "vehicle_position",
        **dict.fromkeys(
            ["route_id", "trip_id", "latitude", "longitude", "bearing", "speed"]
        ),
        "timestamp": MIDNIGHT,
    }
    position_event = {
        **base_event,
        "trip_id": "é",
        "latitude": 1.5,
        "longitude": 0,
        "bearing": 0,
        "speed": 0,
    }
    assert read_published_messages(spark, topic) == [position_event, base_event]


def test_unknown_feed_type_is_rejected(table, tmp_path):
    with pytest.raises(ValueError, match="alerts"):
        ingest_polls(table("feed_polls", []), "alerts", FolderTopic(str(tmp_path)))


def test_malformed_bodies_are_quarantined(spark, table, tmp_path):
    body = wire.encode_feed(ENTITIES)
    bodies = [body, body[:40], b"<html>", b"", None]
    blobs = [poll("trip_updates", body=payload) for payload in bodies]
    blobs += [poll("vehicle_positions", body=body), poll("alerts", body=body)]
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine_dir = str(tmp_path / "quarantine")

    events = ingest_blobs(table("feed_blobs", blobs), topic, quarantine_dir)

    assert_rows(collect_rows(events, "blob_id"), [(1,)] * 4 + [(6,)] * 2)
    quarantined_rows = collect_rows(
        spark.read.parquet(quarantine_dir), "blob_id", "body"
    )
    assert_rows(quarantined_rows, [(2, body[:40]), (3, b"<html>")])
    assert {
        tuple(message)[3:] for message in read_published_messages(spark, topic)
    } == {
        ("stop_id", "delay_seconds", "timestamp"),
        ("latitude", "longitude", "bearing", "speed", "timestamp"),
    }


def test_binary_ingest_matches_reference_decoder(spark, table, data_dir):
    polls = [
        {**blob, "poll_id": blob["blob_id"], "entity": wire.decode_feed(blob["body"])}
        for blob in read_rows(data_dir, "feed_blobs")
    ]
    expected = collect_rows(feeds.extract_all_events(table("feed_polls", polls)))
    assert expected
    assert_rows(ingest_binary_feeds(spark, data_dir), expected)

    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    expected_stream_rows = [
        tuple(map(nullify_non_finite, event)) for _, *event in expected
    ]
    assert_rows(stream_ingest_binary_feeds(spark, data_dir), expected_stream_rows)


def test_feed_metadata_is_parsed_from_file_paths(spark, tmp_path):
    feed_dir = tmp_path / "town" / "trip_updates"
    feed_dir.mkdir(parents=True)
    for name in (f"{MIDNIGHT}.pb", "latest.pb", "unfinished.part"):
        (feed_dir / name).write_bytes(b"body")
        os.utime(feed_dir / name, (MIDNIGHT + 30, MIDNIGHT + 30))
    blobs = read_feed_files(spark, str(tmp_path))
    expected = [
        ("town", "trip_updates", MIDNIGHT + second, b"body") for second in (0, 30)
    ]
    assert_rows(blobs.drop("blob_id"), expected)
    assert len(set(collect_rows(blobs, "blob_id"))) == 2


def test_each_feed_file_is_published_once_across_restarts(spark, tmp_path):
    feed_dir = tmp_path / "feeds/town/vehicle_positions"
    topic = FolderTopic(str(tmp_path / "topic"))
    feed_dir.mkdir(parents=True)

    def ingest_and_count_rejected(second: int, body: bytes) -> int:
        (feed_dir / f"{MIDNIGHT + second}.pb").write_bytes(body)
        blobs = stream_feed_files(spark, str(tmp_path / "feeds"))
        return await_stream(
            start_binary_ingest(blobs, topic, str(tmp_path / "checkpoint"))
        ).rejected_rows

    valid_body = wire.encode_feed(ENTITIES)
    assert list(
        map(ingest_and_count_rejected, (0, 30, 60), (valid_body, b"<html>", valid_body))
    ) == [0, 1, 0]
    times = sorted(
        message["timestamp"] - MIDNIGHT
        for message in read_published_messages(spark, topic)
    )
    assert times == [0, 0, 60, 60]


def encode_split_trip_feed(*parts: bytes) -> bytes:
    """Encode a feed with one vehicle whose trip message is split across multiple fields."""
    return wire.field(
        2, 2, wire.field(4, 2, b"".join(wire.field(1, 2, part) for part in parts))
    )


def test_split_messages_merge_and_keep_last_value():
    body = encode_split_trip_feed(
        wire.field(1, 2, b"old") + wire.field(5, 2, b"R"), wire.field(1, 2, b"new")
    )
    ((entity,),) = decode_bodies(pa.array([body])).to_pylist()
    assert entity["vehicle"]["trip"] == {"route_id": "R", "trip_id": "new"}


def test_groups_and_fields_with_wrong_wire_type_are_skipped():
    group = wire.field(7, 3) + wire.field(1, 2, b"inside") + wire.field(7, 4)
    body = encode_split_trip_feed(group + wire.field(5, 0, b"\x01"))
    ((entity,),) = decode_bodies(pa.array([body])).to_pylist()
    assert entity["vehicle"]["trip"] == {"route_id": None, "trip_id": None}


@pytest.mark.parametrize(
    "content",
    [
        b"\x00",
        b"\x08",
        b"\x08" + b"\xff" * 11,
        b"\x0f",
        b"\x0a\x05ab",
        b"\x0a" + wire.encode_varint(-1),
        wire.field(1, 2, b"\xff"),
        wire.field(7, 3),
        wire.field(7, 3) + wire.field(8, 4),
    ],
)
def test_malformed_nested_field_rejects_only_affected_body(content):
    valid_body = wire.encode_feed(ENTITIES)
    decoded = decode_bodies(
        pa.array(
            [
                valid_body,
                encode_split_trip_feed(content),
                valid_body,
                encode_split_trip_feed(content),
            ]
        )
    )
    assert decoded.is_null().to_pylist() == [False, True, False, True]


@pytest.mark.parametrize("bodies", [[], [None], [b""], [b"", None, b"\xff"]])
def test_batches_without_entities_match_reference_decoder(bodies):
    assert_matches_reference_decoder(bodies)


def test_fuzzed_bodies_match_reference_decoder():
    rng = random.Random(1)
    valid_body = wire.encode_feed(ENTITIES)
    bodies = [valid_body[:size] for size in range(len(valid_body))]
    for _ in range(3000):
        offset = rng.randrange(len(valid_body))
        bodies.append(valid_body[:offset] + rng.randbytes(1) + valid_body[offset + 1 :])
        bodies.append(rng.randbytes(rng.randrange(6)))
    assert_matches_reference_decoder(bodies)


@pytest.fixture
def bulky_dir(table, tmp_path, monkeypatch) -> str:
    """Write 12 MB of synthetic bodies to one file and patch the decoder to fail above 4 MB per call."""

    def decode_with_size_limit(bodies: pa.Array) -> pa.Array:
        if sum(map(len, bodies.to_pylist())) > 4_000_000:
            raise MemoryError("Too much is decoded at once.")
        return decode_bodies(bodies)

    def make_body(index: int) -> bytes:
        unknown_field = wire.field(9, 2, bytes(3_000_000 if index == 20 else 300_000))
        return (
            encode_split_trip_feed(wire.field(1, 2, str(index).encode()))
            + unknown_field
        )

    monkeypatch.setattr(feed_wire, "decode_bodies", decode_with_size_limit)
    blobs = [
        poll(
            "vehicle_positions",
            body=make_body(n) if n != 13 else b"<html>",
            poll_epoch=MIDNIGHT + n,
        )
        for n in range(32)
    ]
    table("feed_blobs", blobs).coalesce(1).write.parquet(
        str(tmp_path / "feed_blobs.parquet")
    )
    return str(tmp_path)


def test_batch_ingest_decodes_archive_in_bounded_chunks(spark, bulky_dir):
    actual = collect_rows(
        ingest_binary_feeds(spark, bulky_dir), "trip_id", "poll_epoch"
    )
    assert_rows(actual, [(str(n), MIDNIGHT + n) for n in range(32) if n != 13])


def test_streaming_ingest_decodes_backlog_in_bounded_chunks(spark, bulky_dir):
    actual = collect_rows(
        stream_ingest_binary_feeds(spark, bulky_dir), "trip_id", "poll_epoch"
    )
    assert_rows(actual, [(str(n), MIDNIGHT + n) for n in range(32) if n != 13])


@pytest.mark.parametrize("ingest", [ingest_binary_feeds, stream_ingest_binary_feeds])
def test_worker_arrow_batch_size_is_bounded(spark, bulky_dir, monkeypatch, ingest):
    original_decode = feed_wire._decode_in_runs

    def check_batch_size(bodies: pa.Array) -> pa.Array:
        if bodies.nbytes > 6_000_000:
            raise MemoryError("Too much is received at once.")
        return bodies

    def decode_with_size_limit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return original_decode(map(check_batch_size, batches))

    monkeypatch.setattr(feed_wire, "_decode_in_runs", decode_with_size_limit)
    actual = collect_rows(ingest(spark, bulky_dir), "trip_id", "poll_epoch")
    assert_rows(actual, [(str(n), MIDNIGHT + n) for n in range(32) if n != 13])
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_decode_chunks_span_input_batches():
    unknown_field = wire.field(9, 2, bytes(500_000))
    bodies = [
        encode_split_trip_feed(wire.field(1, 2, str(n).encode())) + unknown_field
        for n in range(9)
    ]
    bodies = pa.array([*bodies, None, b"<html>"])
    chunks = list(
        feed_wire._decode_in_runs(bodies[i : i + 3] for i in range(0, len(bodies), 3))
    )
    assert list(map(len, chunks)) == [4, 4, 3]
    assert pa.concat_arrays(chunks).to_pylist() == decode_bodies(bodies).to_pylist()
    assert list(feed_wire._decode_in_runs(iter([]))) == []
