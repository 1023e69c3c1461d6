"""Tests for topics, payloads, timetable files and scratch storage. Malformed data is synthetic."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest

from delayline import schemas
from delayline.jobs.timetable import export_timetable, load_timetable
from delayline.sources import files, payloads, scratch
from delayline.sources.partitioned import write_partitions
from delayline.sources.tables import read_table
from delayline.sources.timetable_files import read_timetable_file
from delayline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    MessageArchive,
    open_source,
)
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, timestamp_at


def test_payload_must_be_single_json_object(table):
    valid = '{"route_id": "A"}'
    malformed = [
        None,
        "",
        "ping",
        "null",
        "5",
        valid[:-1],
        f"[{valid}]",
        valid * 2,
        valid + " x",
    ]
    malformed += [valid + "}", "{'route_id': 'A'}", '{"route_id": "A", "speed": NaN}']
    malformed += [
        valid + suffix
        for suffix in (',"x":1', ',"complete":true} junk', ",{}", "]", ",")
    ]
    raw_payloads = [valid, f" {valid}\n", "{}", *malformed]
    decoded = payloads.decode_events(
        table("event_messages", [{"payload": p} for p in raw_payloads])
    )
    expected = [(False, "A"), (False, "A"), (False, None)] + [(True, None)] * len(
        malformed
    )
    assert_rows(collect_rows(decoded, "is_broken", "route_id"), expected, ordered=True)


@pytest.mark.parametrize(
    "delay", ['"5"', "5.5", "2147483648", "true", '{"stop_id": "x"}', "[5]"]
)
def test_numeric_type_mismatch_preserves_other_fields(table, delay):
    payload = (
        f'{{"route_id": 7, "delay_seconds": {delay}, "trip_id": true, "extra": 1}}'
    )
    decoded = payloads.decode_events(table("event_messages", [{"payload": payload}]))
    fields = collect_rows(decoded, "route_id", "trip_id", "stop_id", "delay_seconds")
    assert fields == [("7", "true", None, None)]


def test_number_in_string_field_is_preserved_verbatim(table):
    payload = r'{"route_id":1e1, "trip_id" : 1.50, "event_type":"\"stop_id\":1e1,", "stop_id":-0}'
    decoded = payloads.decode_events(table("event_messages", [{"payload": payload}]))
    fields = collect_rows(decoded, "route_id", "trip_id", "event_type", "stop_id")
    assert fields == [("1e1", "1.50", '"stop_id":1e1,', "-0")]


def test_folder_messages_are_numbered_in_line_order(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    lines = [str(n % 3) for n in range(300)]
    (tmp_path / "messages.json").write_text("\n".join(lines))
    messages = FolderTopic(str(tmp_path)).read(spark)
    by_id = dict(collect_rows(messages, "msg_id", "payload"))
    assert [by_id[msg_id] for msg_id in sorted(by_id)] == lines
    without_ids = messages.filter("payload = '1'").select("payload")
    assert "Python" not in without_ids._jdf.queryExecution().executedPlan().toString()


def test_seekable_archive_prunes_earlier_partitions(spark, frame, tmp_path):
    path = str(tmp_path / "messages.parquet")
    rows = [
        (day, timestamp_at(86400 * day), "{}", date(2024, 3, 4 + day)) for day in (0, 1)
    ]
    archive_df = frame(
        schemas.build_struct(schemas.MESSAGE, archive_date=schemas.DATE), rows
    )
    write_partitions(archive_df, path, "archive_date")
    assert open_source(path).read(spark, since=timestamp_at(86400)).count() == 2
    (earlier_file,) = Path(path, "archive_date=2024-03-04").glob("*.parquet")
    earlier_file.write_text("made up: reading this file would fail")
    assert_rows(
        open_source(f"{path}?seek").read(spark, since=timestamp_at(86400)),
        [rows[1][:3]],
    )


def test_minute_delays_round_trip_through_topic(spark, frame, tmp_path):
    topic = FolderTopic(str(tmp_path))
    windows = frame(
        schemas.MINUTE_DELAY, [(timestamp_at(-60), timestamp_at(0), 'a "\n', 1 / 3)]
    )
    topic.publish(payloads.encode_minute_delays(windows))
    decoded = payloads.decode_minute_delays(topic.read(spark))
    actual = collect_rows(
        decoded, "window_start", "event_date", "route_id", "avg_delay_seconds"
    )
    assert_rows(actual, [(timestamp_at(-60), date(2024, 3, 3), 'a "\n', 1 / 3)])


def test_folder_topic_skips_files_modified_before_start_time(spark, tmp_path):
    (tmp_path / "new.json").write_text("{}")
    (tmp_path / "old.json.gz").write_text("made up: unpacking this file would fail")
    os.utime(tmp_path / "old.json.gz", (MIDNIGHT - 1, MIDNIGHT - 1))
    assert collect_rows(
        FolderTopic(str(tmp_path)).read(spark, since=timestamp_at(0)), "payload"
    ) == [("{}",)]


def test_batch_publish_rejects_streaming_sink_directory(frame, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="stream"):
        FolderTopic(str(tmp_path)).publish(frame("payload string", [("{}",)]))


def test_open_source_parses_addresses():
    assert open_source("/topics/events") == FolderTopic("/topics/events")
    assert open_source("/archive/events.parquet") == MessageArchive(
        "/archive/events.parquet"
    )
    assert open_source(
        "kafka://a:9092,b:9092/delays?kafka.group.id=night"
    ) == KafkaTopic("a:9092,b:9092", "delays", {"kafka.group.id": "night"})


def test_kafka_options():
    topic = KafkaTopic("a:9092", "delays")
    brokers = {"kafka.bootstrap.servers": "a:9092"}
    latest_options = {**brokers, "subscribe": "delays", "startingOffsets": "latest"}
    assert topic.read_options("latest") == latest_options
    assert topic.read_options(timestamp_at(0))["startingTimestamp"] == f"{MIDNIGHT}000"
    assert topic.write_options().items() >= {**brokers, "topic": "delays"}.items()


def test_kafka_message_ids_encode_partition_and_offset(frame):
    records = frame(
        "partition int, offset long, timestamp timestamp, value binary",
        [(0, 7, timestamp_at(1), "é".encode()), (1, 7, timestamp_at(2), None)],
    )
    assert_rows(
        KafkaTopic.to_messages(records),
        [(7, timestamp_at(1), "é"), (2**48 + 7, timestamp_at(2), None)],
    )


class RecordingConnector:
    """Fake Spark reader or writer that records its format, options and whether it was saved."""

    def __init__(self, records=None):
        self.records, self.told = records, {}

    def format(self, name: str):
        return self.options(format=name)

    def option(self, key: str, value):
        return self.options(**{key: value})

    def options(self, **options):
        self.told |= options
        return self

    def load(self):
        return self.records

    def save(self) -> None:
        self.options(saved=True)


def test_kafka_batch_and_streaming_reads_use_connector(frame):
    schema = "partition int, offset long, timestamp timestamp, value binary"
    batch, stream = (
        RecordingConnector(frame(schema, [(0, n, timestamp_at(n), b"{}")]))
        for n in (1, 2)
    )
    context = SimpleNamespace(defaultParallelism=12)
    session = SimpleNamespace(read=batch, readStream=stream, sparkContext=context)
    topic = open_source("kafka://a:9092/delays?kafka.group.id=night")
    assert_rows(topic.read(session), [(1, timestamp_at(1), "{}")])
    assert_rows(topic.follow(session, "latest", "unused"), [(2, timestamp_at(2), "{}")])
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092",
        "kafka.group.id": "night",
        "subscribe": "delays",
        "minPartitions": 12,
    }
    assert batch.told == {**common_options, "startingOffsets": "earliest"}
    assert stream.told == {**common_options, "startingOffsets": "latest"}


def test_kafka_batch_and_streaming_writes_use_connector(frame):
    batch = RecordingConnector()
    stream = RecordingConnector()
    messages = MagicMock()
    messages.select.return_value = SimpleNamespace(write=batch, writeStream=stream)
    topic = KafkaTopic("a:9092", "delays")
    topic.publish(messages)
    assert topic.stream_writer(messages, "unused") is stream
    assert stream.told == {"format": "kafka", **topic.write_options()}
    assert batch.told == {**stream.told, "saved": True}
    for call in messages.select.call_args_list:
        values = frame("payload string, other int", [("{}", 1)]).select(*call.args)
        assert (values.columns, collect_rows(values)) == (["value"], [("{}",)])


def test_timetable_columns_are_resolved_by_header(spark, tmp_path):
    lines = [
        "﻿route_long_name,route_color, route_id",
        '" Mill, ""Quay"" ",red,01',
        ",,1e1",
    ]
    (tmp_path / "routes.txt").write_text("\r\n".join(lines), encoding="utf-8")
    expected = [(1, "01", None, ' Mill, "Quay" '), (2, "1e1", None, None)]
    for multi_line in (False, True):
        routes = read_timetable_file(spark, str(tmp_path), "routes", multi_line)
        assert (
            routes.dtypes
            == spark.createDataFrame([], schemas.TIMETABLE["routes"]).dtypes
        )
        assert_rows(
            collect_rows(routes, "line_no", "route_id", *schemas.ROUTE_NAMES.names),
            expected,
        )


def test_timetable_dates_and_numbers_are_parsed_or_null(spark, tmp_path):
    (tmp_path / "calendar.txt").write_text(
        "service_id,monday,start_date\nA,1,20240304\nB,x,soon\n"
    )
    calendars = read_timetable_file(spark, str(tmp_path), "calendars")
    actual = collect_rows(calendars, "service_id", "monday", "start_date")
    assert_rows(actual, [("A", 1, date(2024, 3, 4)), ("B", None, None)])


def test_lines_are_numbered_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "stops.txt").write_text(
        "\n".join(["stop_id", *map(str, range(1, 501))])
    )
    stops = read_timetable_file(spark, str(tmp_path), "stops")
    assert_rows(
        collect_rows(stops, "line_no", "stop_id"), [(n, str(n)) for n in range(1, 501)]
    )


def test_every_timetable_line_is_stored_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    csv_dir = str(tmp_path / "csv")
    release_dir = str(tmp_path / "release")
    export_timetable(spark, awkward_dir, csv_dir)
    violations = collect_rows(
        load_timetable(spark, csv_dir, release_dir, multi_line=True)
    )
    for name in schemas.TIMETABLE:
        stored = collect_rows(read_table(spark, release_dir, name))
        quarantined = collect_rows(read_table(spark, f"{release_dir}/quarantine", name))
        assert {row[0] for row in quarantined} == {
            line for table_name, line, _ in violations if table_name == name
        }
        assert_rows(
            stored + quarantined, collect_rows(read_table(spark, awkward_dir, name))
        )


def test_workspace_deletes_all_but_retained_tables(spark):
    existing_df = scratch.materialize(spark.range(3), "earlier")
    with scratch.workspace(spark, "outer") as retain_outer:
        with scratch.workspace(spark, "inner") as retain_inner:
            intermediate_df = scratch.materialize(existing_df.filter("id > 0"), "step")
            inner_df = retain_inner(intermediate_df)
        assert not files.exists(spark, intermediate_df.inputFiles()[0])
        outer_df = retain_outer(inner_df.filter("id > 1"))
    assert not files.exists(spark, inner_df.inputFiles()[0])
    assert (existing_df.count(), collect_rows(outer_df)) == (3, [(2,)])


def test_workspace_is_cleaned_up_after_failure(spark):
    with pytest.raises(ValueError), scratch.workspace(spark, "failing"):
        intermediate_df = scratch.materialize(spark.range(3), "step")
        raise ValueError
    assert not files.exists(spark, intermediate_df.inputFiles()[0])
    assert "failing" not in scratch.scratch_path(spark, "later")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(file.startswith(checkpoint_uri) for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
