"""Multi-run streaming tests for window finalization, checkpoint recovery and state eviction."""

import json
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from delayline import schemas
from delayline.operators.ordered import MAX_GROUP_ROWS_KEY, scan
from delayline.sources.keyed import KeyedTable
from delayline.sources.partitioned import PartitionedTable
from delayline.sources.tables import read_table, stream_parquet
from delayline.sources.topics import FolderTopic, MessageArchive
from delayline.sources.warehouse import Warehouse
from delayline.streaming import changes, landing, route_windows, trips, upserts
from delayline.streaming.runtime import StreamReport, append_batch, await_stream
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, arrow_table, timestamp_at
from tests.measuring import measured

DAY = 86400
NOON = DAY // 2


class StreamHarness:
    """Manage the input, output and checkpoint directories for repeated runs of a streaming job."""

    def __init__(self, spark, base_dir: Path):
        self.spark, self.folder = spark, base_dir
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def deliver(self, table_name: str, rows: list[dict]):
        """Append any rows to an input table as a new file and return the table as a stream."""
        input_dir = self.folder / table_name
        input_dir.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                arrow_table(table_name, rows),
                input_dir / f"{len(os.listdir(input_dir))}.parquet",
            )
        return stream_parquet(self.spark, str(input_dir), schemas.TABLES[table_name])

    def run(self, start, updates: list[dict], *inputs, **options) -> StreamReport:
        stream = self.deliver("trip_updates", updates)
        return await_stream(
            start(stream, *inputs, self.output, self.checkpoint, **options)
        )

    def rows(self, *columns: str) -> list[tuple]:
        return collect_rows(self.spark.read.parquet(self.output), *columns)

    def forget_last_commit(self) -> None:
        """Delete the last commit to simulate a crash after the write and force a batch replay."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()

    def state_rows(self, **options: str) -> int:
        return (
            self.spark.read.format("statestore")
            .load(self.checkpoint, **options)
            .count()
        )


@pytest.fixture
def rig(spark, tmp_path, settings) -> StreamHarness:
    settings({"spark.sql.shuffle.partitions": "2"})
    return StreamHarness(spark, tmp_path)


def update(offset_seconds: int, delay: int | None, **fields) -> dict:
    return {
        "msg_id": offset_seconds,
        "event_type": "trip_update",
        "route_id": "A",
        "trip_id": "t",
        "stop_id": "s",
        "delay_seconds": delay,
        "poll_epoch": MIDNIGHT + offset_seconds,
        **fields,
    }


def make_heartbeat_event(offset_seconds: int) -> dict:
    """Build an event with no route, trip or delay, used to advance the watermark."""
    return update(offset_seconds, None, route_id=None, trip_id=None)


def make_message(
    offset_seconds: int, delay: int | None, units_per_second: int = 1
) -> str:
    fields = {"event_type": "trip_update", "route_id": "A", "delay_seconds": delay}
    return json.dumps(
        {**fields, "timestamp": (MIDNIGHT + offset_seconds) * units_per_second}
    )


def run_minute_stream(
    rig: StreamHarness, lines: list[str], **options
) -> tuple[StreamReport, list[tuple]]:
    input_dir = rig.folder / "topic"
    input_dir.mkdir(exist_ok=True)
    (input_dir / f"{len(os.listdir(input_dir))}.json").write_text("\n".join(lines))
    topics = FolderTopic(str(input_dir)), FolderTopic(rig.output)
    query = route_windows.start_minute_delays(
        rig.spark, *topics, rig.checkpoint, **options
    )
    report = await_stream(query)
    return report, collect_rows(
        rig.spark.read.schema(schemas.MINUTE_DELAY).json(rig.output)
    )


def test_minute_windows_are_emitted_once_across_restarts(rig):
    first = (timestamp_at(0), timestamp_at(60), "A", 20.0)
    second = (timestamp_at(60), timestamp_at(120), "A", -7.0)
    lines = [
        make_message(0, 10),
        "not json",
        make_message(30, 20),
        make_message(89, -7),
    ]
    report, published = run_minute_stream(rig, lines, start="earliest")
    assert (published, report.rejected_rows) == ([], 1)

    _, published = run_minute_stream(
        rig, [make_message(59, 30), make_message(90, None)]
    )
    assert_rows(published, [first])

    rig.forget_last_commit()
    report, published = run_minute_stream(
        rig, [make_message(10, 1000), make_message(150, None)]
    )
    assert_rows(published, [first, second])
    assert (report.input_rows, report.late_rows) == (2, 1)


def test_every_late_event_is_counted_once_across_restarts(rig):
    run_minute_stream(rig, [make_message(0, 1), make_message(100, 1)], start="earliest")
    lines = [make_message(10, 5)] * 1000 + [
        make_message(10, None),
        make_message(60, 5),
        make_message(61, 5),
    ]
    assert run_minute_stream(rig, lines)[0].late_rows == 1000
    rig.forget_last_commit()
    assert run_minute_stream(rig, [make_message(59, 5)] * 7)[0].late_rows == 7


def test_starting_from_latest_skips_backlog(rig):
    assert (
        run_minute_stream(
            rig, [make_message(0, 1), make_message(500, 1)], start="latest"
        )[1]
        == []
    )
    _, published = run_minute_stream(
        rig, [make_message(0, 5), make_message(90, 1)], start="latest"
    )
    assert_rows(published, [(timestamp_at(0), timestamp_at(60), "A", 5.0)])


def test_timestamps_in_milliseconds(rig):
    lines = [make_message(0, 5, 1000), make_message(0, 99), make_message(90, 1, 1000)]
    _, published = run_minute_stream(rig, lines, start="earliest", epoch_unit="ms")
    assert_rows(published, [(timestamp_at(0), timestamp_at(60), "A", 5.0)])


def test_sliding_windows_are_emitted_as_watermark_advances(rig):
    rig.run(
        route_windows.start_sliding_delays, [update(299, 60), make_heartbeat_event(330)]
    )
    assert_rows(rig.rows("window_end", "on_time_rate"), [(timestamp_at(300), 1.0)])
    rig.run(
        route_windows.start_sliding_delays, [update(301, 61), make_heartbeat_event(929)]
    )
    assert_rows(
        rig.rows("window_end", "on_time_rate"),
        [(timestamp_at(300), 1.0), (timestamp_at(600), 0.5)],
    )


@pytest.mark.parametrize("length, late_rows", [("15 minutes", 107), ("7 minutes", 100)])
def test_late_event_is_counted_once_across_sliding_windows(rig, length, late_rows):
    """The last closed window ends at second 900 or 720, so second 899 is late only for 900."""
    start = route_windows.start_sliding_delays
    rig.run(start, [update(0, 1), make_heartbeat_event(930)], length=length)
    delayed_events = [update(10, 5)] * 100 + [update(899, 5)] * 7 + [update(900, 5)]
    assert rig.run(start, delayed_events, length=length).late_rows == late_rows


def test_hourly_ranking_is_emitted_once_with_events_from_all_runs(rig, table):
    routes = table(
        "routes", [{"route_id": "B", "route_short_name": name} for name in "bx"]
    )
    start = route_windows.start_hourly_ranking
    rig.run(start, [update(0, 50), update(1, 30, route_id="C")], routes, count=2)
    rig.run(
        start,
        [update(2, 0), update(3, 30, route_id="B"), make_heartbeat_event(3630)],
        routes,
        count=2,
    )
    rig.forget_last_commit()
    rig.run(start, [], routes, count=2)
    ranking = rig.rows(*route_windows.HOURLY_RANKING.names)
    assert_rows(
        ranking,
        [(timestamp_at(0), 1, "B", "b", 30.0), (timestamp_at(0), 2, "C", None, 30.0)],
    )


def test_alert_is_raised_when_third_delayed_window_closes(rig):
    start = route_windows.start_alerts
    rig.run(
        start,
        [
            update(0, 300),
            update(60, 301),
            update(120, 500),
            update(180, 400),
            make_heartbeat_event(269),
        ],
    )
    assert rig.rows() == []
    rig.run(start, [make_heartbeat_event(270)])
    first_alert = ("A", timestamp_at(60), timestamp_at(240), 500.0)
    assert_rows(rig.rows(), [first_alert])
    rig.run(
        start,
        [update(60 * minute, 900) for minute in (4, 5, 7, 8, 9)]
        + [make_heartbeat_event(9000)],
    )
    assert_rows(
        rig.rows(), [first_alert, ("A", timestamp_at(420), timestamp_at(600), 900.0)]
    )


def test_session_stays_open_across_restart(rig):
    rig.run(trips.start_trip_sessions, [update(0, 10), update(600, None)])
    rig.run(
        trips.start_trip_sessions,
        [update(1200, 30), update(1801, 5), make_heartbeat_event(1829)],
    )
    assert rig.rows() == []
    rig.run(trips.start_trip_sessions, [make_heartbeat_event(1830)])
    assert_rows(rig.rows(), [("t", MIDNIGHT, MIDNIGHT + 1200, 3, 20.0, 30)])


def test_session_sort_memory_grows_under_one_mib_for_million_events(
    spark, tmp_path, settings
):
    def sum_sort_memory(node) -> int:
        node_bytes = (
            node.metrics().apply("peakMemory").value()
            if node.nodeName() == "Sort"
            else 0
        )
        children = node.children()
        return node_bytes + sum(
            sum_sort_memory(children.apply(n)) for n in range(children.size())
        )

    def measure_sort_memory(count: int) -> int:
        rig = StreamHarness(spark, tmp_path / str(count))
        input_dir = str(tmp_path / f"events-{count}")
        spark.range(0, count, 1, 1).select(
            (F.col("id") % 7).cast("string").alias("trip_id"),
            (MIDNIGHT + F.floor(F.col("id") / 7)).alias("poll_epoch"),
        ).write.parquet(input_dir)
        events = stream_parquet(spark, input_dir, schemas.TABLES["trip_updates"])
        query = trips.start_trip_sessions(events, rig.output, rig.checkpoint)
        assert await_stream(query).input_rows == count
        return sum_sort_memory(
            query._jsq.streamingQuery().lastExecution().executedPlan()
        )

    settings({"spark.sql.streaming.noDataMicroBatches.enabled": "false"})
    assert 0 < measure_sort_memory(1_000_000) < measure_sort_memory(30_000) + 2**20


def test_sessions_split_on_custom_gap_duration(rig):
    events = [
        update(0, 1),
        update(44, 2),
        update(44, None),
        update(89, 6),
        update(135, None),
    ]
    rig.run(
        trips.start_trip_sessions,
        [*events, make_heartbeat_event(181), make_heartbeat_event(210)],
        gap="45 seconds",
    )
    single_event_session = ("t", MIDNIGHT + 135, MIDNIGHT + 135, 1, None, None)
    assert_rows(
        rig.rows(), [("t", MIDNIGHT, MIDNIGHT + 89, 4, 3.0, 6), single_event_session]
    )


def test_deduplicates_across_restarts_and_evicts_expired_state(rig):
    start = landing.start_deduplication
    rig.run(start, [update(0, None), update(0, None)])
    rig.run(start, [update(0, None, msg_id=9), update(3 * DAY, None)])
    rig.run(start, [update(0, None)])
    rig.run(start, [update(0, None)])
    assert_rows(rig.rows("poll_epoch"), [(MIDNIGHT,), (MIDNIGHT + 3 * DAY,)])
    assert rig.state_rows() == 1


def test_positions_join_predictions_across_runs(rig):
    def run(position_seconds: list[int], updates: list[dict]) -> None:
        positions = [
            update(second, None, latitude=1.0, longitude=2.0)
            for second in position_seconds
        ]
        streams = rig.deliver("vehicle_positions", positions), rig.deliver(
            "trip_updates", updates
        )
        await_stream(
            trips.start_position_predictions(*streams, rig.output, rig.checkpoint)
        )

    run([40], [update(10, 1), update(11, 1)])
    run([11, DAY], [update(40, 1), update(41, 1), update(DAY - 60, 1)])
    rig.forget_last_commit()
    run([DAY + 1], [])
    assert_rows(
        rig.rows("position_id", "update_id"), [(40, 11), (40, 40), (11, 10), (11, 11)]
    )
    assert rig.state_rows(joinSide="right") == 1


def test_join_stores_multiple_polls_per_state_row_and_matches_exactly(rig, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    position_seconds = [*range(0, 1200, 13), 599, 600, 628, 629]
    update_seconds = [*range(0, 1200, 10), 599, 599]
    for time_range in (range(0, 610), range(610, 1200)):
        positions = [
            update(s, None, latitude=1.0, longitude=2.0)
            for s in position_seconds
            if s in time_range
        ]
        updates = [update(s, -s) for s in update_seconds if s in time_range]
        streams = rig.deliver("vehicle_positions", positions), rig.deliver(
            "trip_updates", updates
        )
        await_stream(
            trips.start_position_predictions(*streams, rig.output, rig.checkpoint)
        )
    expected = [
        (p, u, -u) for p in position_seconds for u in update_seconds if 0 <= p - u <= 29
    ]
    assert_rows(rig.rows("position_id", "update_id", "delay_seconds"), expected)
    assert rig.state_rows(joinSide="right") == 3


def read_logged_changes(rig: StreamHarness) -> list[tuple]:
    change_log = PartitionedTable(rig.output, changes.CHANGE).read(rig.spark)
    return collect_rows(change_log, "delay_seconds", "previous_delay")


def test_change_log_tolerates_reordering_and_clock_skew_and_counts_late_rows(
    spark, rig
):
    start = changes.start_prediction_changes
    rig.run(start, [update(NOON + 40, 7), update(NOON, 5), update(NOON, 5)])
    rig.run(start, [update(NOON + 365 * DAY, 1)])
    assert rig.run(start, [update(NOON + 10, 6), update(NOON + 90, 7)]).late_rows == 0
    rig.forget_last_commit()
    report = rig.run(
        start, [update(NOON + 20, 99), update(NOON + 95, 5), update(NOON + 200, 4)]
    )
    assert_rows(read_logged_changes(rig), [(5, None), (6, 5), (7, 6), (5, 7)])
    late_df = changes.late_predictions_table(rig.output).read(spark)
    assert report.late_rows == 1
    assert collect_rows(late_df, "delay_seconds", "status") == [(99, "out_of_order")]


def test_change_log_flushes_and_evicts_closed_service_dates(spark, rig):
    start = changes.start_prediction_changes
    rig.run(start, [update(NOON, 5)])
    rig.run(start, [update(NOON + 3 * DAY, 6)])
    rig.run(start, [update(NOON + 3 * DAY + 60, 7)])
    assert rig.run(start, [update(NOON + 120, 8)], flush=True).late_rows == 1
    assert_rows(read_logged_changes(rig), [(5, None), (6, None), (7, 6)])
    state_df = changes.ChangeLogWriter(rig.output, rig.checkpoint, 2, None).remembered(
        spark, batch_id=3
    )
    assert collect_rows(state_df, "service_date") == [(date(2024, 3, 7),)]


def test_change_log_scans_backlog_once_and_cache_three_times(spark, rig):
    updates = [update(NOON + n, n // 2) for n in range(4)]
    with measured(spark) as metrics:
        report = rig.run(changes.start_prediction_changes, updates, flush=True)
    assert_rows(read_logged_changes(rig), [(0, None), (1, 0)])
    assert (report.input_rows, metrics.scans) == (len(updates), 4)


def test_change_log_skips_nulls_and_duplicates_and_buffers_across_empty_batch(rig):
    start = changes.start_prediction_changes
    invalid_events = [
        update(NOON + 99, None),
        update(NOON + 99, 1, stop_id=None),
        make_heartbeat_event(NOON + 99),
    ]
    rig.run(
        start, [update(NOON, 5), update(NOON, 5), update(NOON + 40, 6), *invalid_events]
    )
    rig.run(start, invalid_events)
    assert_rows(read_logged_changes(rig), [(5, None)])
    duplicates = [
        update(NOON, 5),
        update(NOON + 40, 6),
        update(NOON - 1, 9),
        update(NOON - 1, 9),
    ]
    assert rig.run(start, duplicates, flush=True).late_rows == 2
    assert_rows(read_logged_changes(rig), [(5, None), (6, 5)])


def test_buffered_rows_with_future_timestamps_do_not_close_service_dates(rig):
    start = changes.start_prediction_changes
    rig.run(start, [update(NOON + 365 * DAY + n, 1) for n in range(3)])
    rig.run(start, [update(NOON, 5)])
    assert rig.run(start, [update(NOON + 60, 6)]).late_rows == 0
    assert_rows(read_logged_changes(rig), [(5, None)])


def test_change_log_scans_skewed_keys_in_blocks(rig, settings, monkeypatch):
    settings({MAX_GROUP_ROWS_KEY: "3"})
    scanned_row_counts = {}

    def counting_scan(df, order, **kwargs):
        scanned_row_counts["in blocks" if order.blocks else "whole"] = df.count()
        return scan(df, order, **kwargs)

    monkeypatch.setattr(changes, "scan", counting_scan)
    skewed_updates = [update(NOON + n, n // 2) for n in range(4)]
    other_updates = [update(NOON + 9, 7, stop_id="x"), update(NOON + DAY, 8)]
    rig.run(
        changes.start_prediction_changes, skewed_updates + other_updates, flush=True
    )
    assert_rows(read_logged_changes(rig), [(0, None), (1, 0), (7, None), (8, None)])
    assert scanned_row_counts == {"in blocks": 4, "whole": 2}


def test_departure_board_keeps_latest_prediction(rig):
    start = upserts.start_departure_board
    rig.run(
        start, [update(60, 1), update(0, 2, stop_id="x"), update(0, 3, trip_id="u")]
    )
    rig.run(start, [update(30, 9), update(0, 4, stop_id="x", msg_id=1, route_id=None)])
    rig.forget_last_commit()
    rig.run(start, [])
    board = upserts.read_departure_board(rig.spark, rig.output).drop("poll_epoch")
    assert_rows(board, [("s", "t", "A", 1), ("x", "t", None, 4), ("s", "u", "A", 3)])


def test_republished_window_is_upserted_into_daily_table(spark, rig, table):
    warehouse = Warehouse(rig.output)
    source = MessageArchive(str(rig.folder / "delay_messages"))

    def make_window(
        route_id: str, start: int, avg_delay: float, received_at: int
    ) -> dict:
        fields = {
            "route_id": route_id,
            "window_start": str(timestamp_at(start)),
            "avg_delay_seconds": avg_delay,
        }
        return {"received_at": timestamp_at(received_at), "payload": json.dumps(fields)}

    def run(*messages: dict) -> None:
        rig.deliver("delay_messages", list(messages))
        routes = table("routes", [])
        await_stream(
            upserts.start_daily_upsert(spark, source, routes, warehouse, rig.checkpoint)
        )

    run(
        make_window("A", 0, 10, 100),
        make_window("A", 60, 20, 200),
        make_window("B", 0, 5, 100),
    )
    run(
        make_window("A", 0, 40, 300),
        make_window("A", 60, 999, 150),
        make_window("A", DAY, 1, DAY),
    )
    rig.forget_last_commit()
    run()
    live_daily_df = upserts.live_daily_table(warehouse).read(spark)
    actual = collect_rows(
        live_daily_df, "route_id", "avg_delay_seconds", "window_count"
    )
    assert_rows(actual, [("A", 30.0, 2), ("B", 5.0, 1), ("A", 1.0, 1)])
    assert_rows(
        warehouse.read_daily(spark), collect_rows(live_daily_df, *schemas.DAILY.names)
    )


def parquet_row_counts(directory: Path) -> dict[Path, int]:
    return {
        path: pq.read_metadata(path).num_rows
        for path in directory.rglob("part-*.parquet")
    }


def test_small_upserts_do_not_read_or_rewrite_large_base_files(spark, tmp_path):
    def make_versioned_rows(keys: range, version: int):
        return spark.range(keys.start, keys.stop, 1, 1).withColumn(
            "version", F.lit(version)
        )

    table = KeyedTable(
        str(tmp_path), make_versioned_rows(range(1), 0).schema, ["id"], ["version"]
    )
    table.upsert(make_versioned_rows(range(100_000), 0), 0)
    base_files = {path: path.read_bytes() for path in parquet_row_counts(tmp_path)}
    for path in base_files:
        path.write_bytes(
            b"made up: reading this file would fail".ljust(len(base_files[path]))
        )
    for batch_id in (*range(1, 11), 10):
        table.upsert(
            make_versioned_rows(range(batch_id, batch_id + 2), batch_id), batch_id
        )
    for path, content in base_files.items():
        path.write_bytes(content)
    assert sorted(
        n for path, n in parquet_row_counts(tmp_path).items() if path not in base_files
    ) == [2, 2, 9]
    assert_rows(
        table.read(spark).filter("version > 0"), [(n, min(n, 10)) for n in range(1, 12)]
    )
    assert table.read(spark).count() == 100_000


def test_small_batch_writes_few_rows_despite_large_state(spark, table, tmp_path):
    def make_batch(count: int, start: int = 0):
        row_id = F.col("id")
        route_id = (F.col("id") % 10).cast("string")
        minute = F.floor(row_id % 10_000 / 10)
        return spark.range(start, start + count).select(
            row_id.alias("msg_id"),
            *(
                F.lit(date(2024, 3, 4)).alias(name)
                for name in ("event_date", "service_date")
            ),
            *(route_id.alias(name) for name in ("route_id", "stop_id")),
            (row_id % 10_000).cast("string").alias("trip_id"),
            F.timestamp_seconds(MIDNIGHT + 60 * minute).alias("window_start"),
            F.timestamp_seconds(row_id).alias("received_at"),
            (MIDNIGHT + NOON + row_id).alias("poll_epoch"),
            row_id.cast("int").alias("delay_seconds"),
            row_id.cast("double").alias("avg_delay_seconds"),
        )

    warehouse = Warehouse(str(tmp_path / "warehouse"))
    daily_writer = upserts.DailyUpsertWriter(
        table("routes", []), warehouse, str(tmp_path / "daily")
    )
    log_writer = changes.ChangeLogWriter(
        str(tmp_path / "log"), str(tmp_path / "changes"), 2, None
    )
    for write_batch, columns in (
        (daily_writer, ["*"]),
        (log_writer, changes.PREDICTION.names),
    ):
        write_batch(make_batch(10_000).select(*columns), 0)
        existing_files = parquet_row_counts(tmp_path)
        write_batch(make_batch(1, start=10_000).select(*columns), 1)
        assert (
            sum(
                n
                for path, n in parquet_row_counts(tmp_path).items()
                if path not in existing_files
            )
            <= 12
        )
    republished = warehouse.read_daily(spark).filter("route_id = '0'")
    assert collect_rows(republished, "avg_delay_seconds") == [(5005.0,)]


def test_landing_is_idempotent_after_partial_failure(spark, rig):
    def run(*payloads: str) -> None:
        rig.deliver(
            "event_messages",
            [
                {"received_at": timestamp_at(0), "payload": payload}
                for payload in payloads
            ],
        )
        source = MessageArchive(str(rig.folder / "event_messages"))
        await_stream(landing.start_landing(spark, source, rig.output, rig.checkpoint))

    run(make_message(0, 1), "ping")
    (committed_file,) = Path(rig.output, "trip_updates.parquet").rglob("*.parquet")
    rig.forget_last_commit()
    Path(rig.output, f"{landing.QUARANTINE_TABLE}.parquet/_batches/0").unlink()
    run(make_message(0, 2), make_message(DAY, 3), "{}")
    assert committed_file.exists()
    landed = read_table(spark, rig.output, "trip_updates")
    assert_rows(collect_rows(landed, "delay_seconds"), [(1,), (2,), (3,)])
    assert len(list(Path(rig.output, "trip_updates.parquet").glob("event_date=*"))) == 2
    quarantined = spark.read.parquet(f"{rig.output}/{landing.QUARANTINE_TABLE}.parquet")
    actual = collect_rows(quarantined, "payload", "outcome")
    assert_rows(actual, [("ping", "broken"), ("{}", "bad_timestamp")])


@pytest.mark.parametrize(
    "start", [trips.start_trip_sessions, landing.start_deduplication]
)
def test_new_checkpoint_cannot_append_to_existing_output(rig, start):
    rig.run(start, [update(0, 1)])
    rig.checkpoint += "-new"
    with pytest.raises(ValueError, match="not written from"):
        rig.run(start, [update(30, 1)])


def test_running_stream_reads_appends_to_initially_empty_table(rig, table):
    updates = rig.deliver("trip_updates", [])
    query = trips.start_trip_sessions(
        updates, rig.output, rig.checkpoint, every="100 milliseconds"
    )
    try:
        for batch_id, event in enumerate([update(0, 10), make_heartbeat_event(9000)]):
            append_batch(
                table("trip_updates", [event]),
                batch_id,
                str(rig.folder / "trip_updates"),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert await_stream(query).input_rows == 2
    assert_rows(rig.rows("trip_id", "event_count"), [("t", 1)])
