"""Tests for warehouse job output, partition isolation and failure recovery."""

import json
import os
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from delayline import schemas
from delayline.functions.times import utc_today
from delayline.jobs import end_to_end, rollups, upkeep
from delayline.plans import reports
from delayline.sources.partitioned import PartitionedTable, write_partitions
from delayline.sources.scratch import scratch_database
from delayline.sources.topics import FolderTopic
from delayline.sources.warehouse import Warehouse
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "ware house"))


@pytest.fixture
def topic(tmp_path):
    """Return a factory that builds a topic of one-minute windows from (date, route, avg delay)."""

    def make_topic(*windows) -> FolderTopic:
        topic_dir = tmp_path / "topic"
        topic_dir.mkdir()
        lines = [
            json.dumps(
                {
                    "window_start": f"{day} 23:59:00Z",
                    "route_id": r,
                    "avg_delay_seconds": v,
                }
            )
            for day, r, v in windows
        ]
        (topic_dir / "messages.json").write_text("\n".join(lines))
        return FolderTopic(str(topic_dir))

    return make_topic


def with_null_route_names(*rows) -> list[tuple]:
    return [(day, route_id, None, None, avg_delay) for day, route_id, avg_delay in rows]


def list_partition_files(warehouse: Warehouse, event_date: date) -> list[Path]:
    return sorted(Path(warehouse.daily.partition_path(event_date)).glob("*.parquet"))


def test_nightly_joins_route_names_from_csv(spark, topic, warehouse, tmp_path):
    (tmp_path / "routes.txt").write_text(
        "route_id,route_short_name\n01,a\n01,a\n01,b\n1,other\n"
    )
    source = topic(
        (MONDAY, "01", 10), (MONDAY, "01", 20), (MONDAY, None, 5), (TUESDAY, "01", 99)
    )
    daily_df = rollups.run_nightly(spark, source, str(tmp_path), warehouse, MONDAY)
    enriched_rows = [(MONDAY, "01", name, None, 15.0) for name in "ab"]
    assert_rows(daily_df, enriched_rows + with_null_route_names((MONDAY, None, 5.0)))
    assert warehouse.daily.path.endswith("aggregates/route_delay_daily")
    assert len(list_partition_files(warehouse, MONDAY)) == 1


def test_nightly_defaults_to_yesterday(spark, topic, warehouse, tmp_path):
    days = [utc_today() - timedelta(days_ago) for days_ago in range(3)]
    source = topic(*((day, "A", 1) for day in days))
    daily_df = rollups.run_nightly(spark, source, str(tmp_path), warehouse)
    assert_rows(daily_df, with_null_route_names((days[1], "A", 1.0)))


@pytest.mark.parametrize("append, copies", [(False, 1), (True, 2)])
def test_nightly_rerun(spark, frame, topic, warehouse, tmp_path, append, copies):
    existing_rows = with_null_route_names((TUESDAY, "A", 2.0))
    upkeep.load_history(frame(schemas.DAILY, existing_rows), warehouse)
    original_files = list_partition_files(warehouse, TUESDAY)
    source = topic((MONDAY, "A", 7))
    for _ in range(2):
        rollups.run_nightly(spark, source, str(tmp_path), warehouse, MONDAY, append)
    assert_rows(
        warehouse.read_daily(spark),
        existing_rows + with_null_route_names((MONDAY, "A", 7.0)) * copies,
    )
    assert list_partition_files(warehouse, TUESDAY) == original_files


def test_rerun_without_data_clears_target_partition(
    spark, frame, topic, warehouse, tmp_path
):
    history_rows = with_null_route_names((MONDAY, "A", 1.0), (TUESDAY, "A", 2.0))
    upkeep.load_history(frame(schemas.DAILY, history_rows), warehouse)
    rollups.run_nightly(
        spark, topic((TUESDAY, "A", 9)), str(tmp_path), warehouse, MONDAY
    )
    assert_rows(warehouse.read_daily(spark), history_rows[1:])


def test_backfill_recovers_from_crash_between_partition_drop_and_move(
    spark, frame, table, topic, warehouse, monkeypatch
):
    unchanged_rows = with_null_route_names(
        (MONDAY, "A", 1.0), (TUESDAY, "B", 2.0), (TUESDAY, "B", 2.0)
    )
    upkeep.load_history(
        frame(
            schemas.DAILY, unchanged_rows + with_null_route_names((TUESDAY, None, 3.0))
        ),
        warehouse,
    )
    original_files = list_partition_files(warehouse, MONDAY)
    source = topic((TUESDAY, None, 8), (WEDNESDAY, "A", 9))
    routes_df = table("routes", [])
    expected = unchanged_rows + with_null_route_names(
        (TUESDAY, None, 8.0), (WEDNESDAY, "A", 9.0)
    )

    def drop_partition_and_crash(*_):
        shutil.rmtree(warehouse.daily.partition_path(TUESDAY))
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "_write", drop_partition_and_crash)
        rollups.backfill(spark, source, routes_df, warehouse)
    database = scratch_database()
    for _ in range(2):
        rollups.backfill(spark, source, routes_df, warehouse, database)
        registered_df = spark.table(f"{database}.route_delay_daily")
        assert_rows(collect_rows(registered_df, *schemas.DAILY.names), expected)
    assert list_partition_files(warehouse, MONDAY) == original_files


def test_reregistering_discovers_new_partitions_and_supports_pruning(
    spark, frame, warehouse
):
    database = scratch_database()

    def register_and_get_counts() -> list[tuple]:
        summary_df = upkeep.register_table(spark, warehouse, database)
        return collect_rows(summary_df, "total_records", "partition_count")

    assert register_and_get_counts() == [(0, 0)]
    rows = with_null_route_names(
        (MONDAY, "A", 1.0), (MONDAY, "A", 1.0), (WEDNESDAY, None, None)
    )
    upkeep.load_history(frame(schemas.DAILY, rows), warehouse)
    assert register_and_get_counts() == register_and_get_counts() == [(3, 2)]
    assert (
        spark.catalog.getTable(f"{database}.route_delay_daily").tableType == "EXTERNAL"
    )

    list_partition_files(warehouse, MONDAY)[0].write_text(
        "made up: reading this file would fail"
    )
    recent_df = reports.recent_delays(
        spark.table(f"{database}.route_delay_daily"), WEDNESDAY, days=1
    )
    assert_rows(recent_df, [(WEDNESDAY, None, None)])


def test_hourly_table_can_be_queried_by_name(spark, topic, warehouse):
    rollups.build_hourly(
        spark, topic((MONDAY, "A", 10), (MONDAY, "A", 20)), warehouse, MONDAY
    )
    database = scratch_database()
    warehouse.register(spark, database)
    hourly_df = spark.table(f"{database}.route_delay_hourly")
    assert_rows(reports.hour_heatmap(hourly_df, MONDAY), [("A", 23, 15.0, 1)])


def test_register_rejects_table_owned_by_another_warehouse(spark, warehouse, tmp_path):
    database = scratch_database()
    warehouse.register(spark, database)
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(str(tmp_path / "other")).register(spark, database)


def test_legacy_files_without_route_names_are_read_and_migrated(
    spark, frame, table, warehouse, caplog
):
    legacy_df = frame(schemas.DAILY, with_null_route_names((MONDAY, "A", 1.0))).drop(
        *schemas.ROUTE_NAMES.names
    )
    write_partitions(legacy_df, warehouse.daily.path, "event_date")
    new_row = (TUESDAY, "A", None, "own", 2.0)
    upkeep.load_history(frame(schemas.DAILY, [new_row]), warehouse)

    with caplog.at_level("INFO", "delayline"):
        preview_df = upkeep.inspect_table(spark, warehouse)
    numbered_rows = [
        (1, *with_null_route_names((MONDAY, "A", 1.0))[0], 2),
        (2, *new_row, 2),
    ]
    assert_rows(
        preview_df,
        [(side, *row) for side in ("head", "tail") for row in numbered_rows],
        ordered=True,
    )
    assert "2 records in 2 files" in caplog.text

    routes_df = table("routes", [{"route_id": "A", "route_short_name": "a"}])
    upkeep.fill_names(spark, routes_df, warehouse)
    assert_rows(warehouse.read_daily(spark), [(MONDAY, "A", "a", None, 1.0), new_row])
    assert (
        "route_long_name"
        in spark.read.parquet(str(list_partition_files(warehouse, MONDAY)[0])).columns
    )


def test_inspect_table_returns_empty_result_for_missing_warehouse(spark, warehouse):
    preview_df = upkeep.inspect_table(spark, warehouse)
    assert preview_df.columns == [
        "side",
        "row_no",
        *schemas.DAILY.names,
        "total_records",
    ]
    assert preview_df.isEmpty()


def test_compaction_deduplicates_keeping_row_from_latest_file(spark, frame, warehouse):
    warehouse.daily.append(
        frame(
            schemas.DAILY, with_null_route_names((MONDAY, "A", 9.0), (MONDAY, "B", 3.0))
        )
    )
    os.utime(list_partition_files(warehouse, MONDAY)[0], (MIDNIGHT, MIDNIGHT))
    warehouse.daily.append(
        frame(schemas.DAILY, with_null_route_names((MONDAY, "A", 1.0)))
    )
    compacted_df = upkeep.compact(spark, warehouse)
    assert_rows(
        collect_rows(compacted_df, "route_id", "rows_removed"), [("A", 1), ("B", 0)]
    )
    assert_rows(
        warehouse.read_daily(spark),
        with_null_route_names((MONDAY, "A", 1.0), (MONDAY, "B", 3.0)),
    )
    assert len(list_partition_files(warehouse, MONDAY)) == 1


def test_retention_archives_each_row_once(spark, frame, warehouse):
    rows = [
        (MONDAY, "A", 1.0),
        (MONDAY, "A", None),
        (TUESDAY, "A", 4.0),
        (WEDNESDAY, "A", 9.0),
    ]
    upkeep.load_history(frame(schemas.DAILY, with_null_route_names(*rows)), warehouse)
    original_files = list_partition_files(warehouse, WEDNESDAY)
    database = scratch_database()
    Path(warehouse.archive_path(WEDNESDAY), "_temporary").mkdir(parents=True)
    assert warehouse.horizon(spark) is None

    upkeep.apply_retention(spark, warehouse, TUESDAY, 0, database)
    shutil.rmtree(warehouse.daily.partition_path(MONDAY))
    expected = [
        ("monthly", date(2024, 3, 1), "A", 2.5, 3, 2),
        ("daily", WEDNESDAY, "A", 9.0, 1, 1),
    ]
    for run_date in (WEDNESDAY, WEDNESDAY, MONDAY):
        assert_rows(
            upkeep.apply_retention(spark, warehouse, run_date, 0, database), expected
        )
    assert collect_rows(spark.table(f"{database}.route_delay_daily"), "event_date") == [
        (WEDNESDAY,)
    ]
    assert list_partition_files(warehouse, WEDNESDAY) == original_files


def test_nightly_rejects_expired_date(spark, frame, topic, warehouse, tmp_path):
    upkeep.load_history(
        frame(schemas.DAILY, with_null_route_names((MONDAY, "A", 1.0))), warehouse
    )
    upkeep.apply_retention(spark, warehouse, TUESDAY, 0)
    with pytest.raises(ValueError, match="expired"):
        rollups.run_nightly(
            spark, topic((MONDAY, "A", 7)), str(tmp_path), warehouse, MONDAY
        )


def test_jobs_do_not_modify_or_expose_expired_partitions(
    spark, frame, table, topic, warehouse, monkeypatch
):
    history_df = frame(
        schemas.DAILY, with_null_route_names((MONDAY, "A", 1.0), (TUESDAY, "A", 2.0))
    )
    upkeep.load_history(history_df, warehouse)
    upkeep.apply_retention(spark, warehouse, TUESDAY, 0)
    expired_files = list_partition_files(warehouse, MONDAY)
    routes_df = table("routes", [])
    expired_manifest = Path(warehouse.daily.path, "_EXPIRED").read_text()
    assert expired_manifest.splitlines() == [warehouse.daily.partition_path(MONDAY)]

    for result_df in (
        upkeep.compact(spark, warehouse),
        upkeep.fill_names(spark, routes_df, warehouse),
    ):
        assert collect_rows(result_df, "event_date") == [(TUESDAY,)]
    source = topic((MONDAY, "B", 5), (TUESDAY, "B", 6))
    outcomes_df = rollups.backfill(spark, source, routes_df, warehouse)
    assert_rows(outcomes_df, [(MONDAY, "B", "expired"), (TUESDAY, "B", "inserted")])
    with pytest.raises(ValueError, match="expired"):
        upkeep.load_history(history_df, warehouse)
    assert list_partition_files(warehouse, MONDAY) == expired_files

    database = scratch_database()
    original_sql = spark.sql
    seen_partitions = set()

    def run_sql_and_record_partitions(statement: str):
        result_df = original_sql(statement)
        table_name = f"{database}.route_delay_daily"
        if spark.catalog.tableExists(table_name):
            seen_partitions.update(
                collect_rows(original_sql(f"SHOW PARTITIONS {table_name}"))
            )
        return result_df

    monkeypatch.setattr(spark, "sql", run_sql_and_record_partitions)
    warehouse.register(spark, database)
    assert seen_partitions == {(f"event_date={TUESDAY}",)}


def test_catalog_script_restores_table_including_new_partitions(
    spark, frame, warehouse, tmp_path, caplog
):
    database = scratch_database()
    script_path = str(tmp_path / "catalog.sql")
    upkeep.load_history(
        frame(schemas.DAILY, with_null_route_names((MONDAY, "A", 1.0))), warehouse
    )
    upkeep.save_catalog_script(spark, warehouse, database, script_path)
    assert "end with the session" in caplog.text and not spark.catalog.databaseExists(
        database
    )

    upkeep.load_history(
        frame(schemas.DAILY, with_null_route_names((TUESDAY, None, 2.0))), warehouse
    )
    original_files = list_partition_files(warehouse, MONDAY)
    for _ in range(2):
        summary_df = upkeep.restore_table(spark, script_path, database)
        assert collect_rows(summary_df, "value_count") == [(1,), (0,), (0,), (2,), (2,)]
    assert list_partition_files(warehouse, MONDAY) == original_files


def test_sawtooth_delays_average_to_zero_after_crash_recovery(
    table, warehouse, monkeypatch
):
    def make_poll(minute: int) -> dict:
        update = {"stop_id": "s", "arrival": {"delay": minute % 15 - 7}}
        trips = [
            {"route_id": route_id, "trip_id": f"{route_id}-{minute // 10}"}
            for route_id in "ABC"
        ]
        entities = [
            {"trip_update": {"trip": t, "stop_time_update": [update]}} for t in trips
        ]
        epoch = MIDNIGHT + 60 * minute
        return {"feed_type": "trip_updates", "poll_epoch": epoch, "entity": entities}

    def simulate_crash(*_):
        raise SimulatedCrash

    polls_df = table("feed_polls", [make_poll(m) for m in range(1440)])
    routes_df = table("routes", [])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "register", simulate_crash)
        end_to_end.feeds_to_warehouse(polls_df, routes_df, warehouse)
    daily_df = end_to_end.feeds_to_warehouse(
        polls_df, routes_df, warehouse, scratch_database()
    )
    assert_rows(
        daily_df,
        with_null_route_names(*((MONDAY, route_id, 0.0) for route_id in "ABC")),
    )
    assert_rows(reports.on_time_by_date(daily_df), [(MONDAY, 1.0)])
