"""Tests for the command-line interface."""

import json
from datetime import date

import pytest

from delayline import cli
from delayline.jobs.health import StaleDataError
from delayline.queries.statements import load_sql
from tests import wire
from tests.comparing import assert_matches_sql, collect_rows
from tests.datasets import MIDNIGHT, timestamp_at, write_dataset

PARSER = cli.build_parser()


@pytest.fixture
def command(spark):
    return lambda line: cli.run(spark, PARSER.parse_args(line.split()))


def test_every_command_prints_help(capsys):
    for group, commands in cli.COMMANDS.items():
        for args in ([group], *([group, name] for name in commands)):
            with pytest.raises(SystemExit) as exc_info:
                PARSER.parse_args([*args, "--help"])
            assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_named_query_requires_date_argument(capsys):
    with pytest.raises(SystemExit):
        PARSER.parse_args("query daily_delays_last_7_days --data-dir anywhere".split())
    assert "required: --today" in capsys.readouterr().err


def test_events_to_reports_end_to_end(spark, command, tmp_path, capsys):
    events = [
        {"route_id": "A", "delay_seconds": delay, "timestamp": MIDNIGHT + second}
        for second, delay in ((0, 10), (30, 30), (60, 80), (600, 999))
    ]
    (tmp_path / "events").mkdir()
    (tmp_path / "events" / "0.json").write_text("\n".join(map(json.dumps, events)))
    (tmp_path / "routes.txt").write_text(
        "route_id,agency_id,route_short_name\nA,town,Harbour\n"
    )
    delays_dir = tmp_path / "delays"
    warehouse_dir = tmp_path / "warehouse"

    command(
        f"stream minute-delays --source {tmp_path}/events --sink {delays_dir}"
        f" --checkpoint {tmp_path}/checkpoint --start earliest"
    )
    command(
        f"job nightly --source {delays_dir} --timetable {tmp_path} --warehouse {warehouse_dir}"
        " --run-date 2024-03-04"
    )
    assert "Harbour" in capsys.readouterr().out
    command(f"report scorecard --daily {warehouse_dir} --routes {tmp_path}/routes.txt")
    assert "town" in capsys.readouterr().out
    command(f"warehouse register --warehouse {warehouse_dir} --database by_hand")
    command(
        f"report trend --daily table:by_hand.route_delay_daily --output {tmp_path}/trend"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/trend"), "avg_delay_seconds"
    ) == [(50.0,)]


def test_named_query_accepts_parameter(spark, command, awkward_dir, tmp_path):
    command(
        f"query local_day_route_delay --data-dir {awkward_dir} --zone Asia/Tokyo"
        f" --output {tmp_path}/days"
    )
    sql = load_sql("local_day_route_delay").replace("America/New_York", "Asia/Tokyo")
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/days"), awkward_dir, sql)


def test_feed_files_reach_downstream_stream_via_landed_tables(spark, command, tmp_path):
    feed_dir = tmp_path / "feeds/town/trip_updates"
    feed_dir.mkdir(parents=True)
    stages = {
        "ingest-binary": f"--feed-blobs files:{tmp_path}/feeds --destination {tmp_path}/events",
        "land": f"--source {tmp_path}/events --destination {tmp_path}/landed",
        "departure-board": (
            f"--trip-updates {tmp_path}/landed/trip_updates.parquet --destination {tmp_path}/board"
        ),
    }
    for second, delay in ((0, 40), (86400, 70)):
        update = {"stop_id": "s", "arrival": {"delay": delay}}
        entity = {
            "trip_update": {"trip": {"trip_id": "t"}, "stop_time_update": [update]}
        }
        (feed_dir / f"{MIDNIGHT + second}.pb").write_bytes(wire.encode_feed([entity]))
        for name, options in stages.items():
            command(
                f"stream {name} {options} --checkpoint {tmp_path}/checkpoints/{name}"
            )
        output_dir = f"{tmp_path}/shown-{second}"
        command(
            f"report departure-board --board {tmp_path}/board --stop-id s --output {output_dir}"
        )
        assert collect_rows(spark.read.parquet(output_dir), "delay_seconds") == [
            (delay,)
        ]


def test_health_check_fails_for_stale_stages(command, tmp_path):
    def make_message_rows(**fields) -> list[dict]:
        return [{"received_at": timestamp_at(1), "payload": json.dumps(fields)}]

    def make_blob(feed_id: str, second: int, body: bytes | None) -> dict:
        return {
            "feed_id": feed_id,
            "feed_type": "any",
            "poll_epoch": MIDNIGHT + second,
            "body": body,
        }

    # The HTML error page is synthetic.
    later_blobs = [
        make_blob("a", 200, None),
        make_blob("a", 290, b""),
        make_blob("b", 290, b"<html>"),
    ]
    tables = {
        "feed_blobs": [make_blob("a", 0, b""), *later_blobs],
        "event_messages": make_message_rows(timestamp=MIDNIGHT)
        + make_message_rows(timestamp=MIDNIGHT + 10**6),
        "delay_messages": make_message_rows(window_start=str(timestamp_at(-60))),
        "route_delay_history": [{"event_date": date(2024, 3, 3)}],
    }
    data_dir = write_dataset(tmp_path, tables)
    history_option = f"--route-delay-history {data_dir}/route_delay_history.parquet"
    command(f"warehouse load {history_option} --warehouse {data_dir}/warehouse")
    health_command = (
        f"job health --feed-blobs {data_dir}/feed_blobs.parquet --daily {data_dir}/warehouse"
        f" --event-topic {data_dir}/event_messages.parquet --minute-topic {data_dir}/delay_messages.parquet"
    )
    command(f"{health_command} --now 2024-03-04T00:02:00")
    with pytest.raises(StaleDataError, match="in: feeds, event_topic, feed a/any$"):
        command(f"{health_command} --now 2024-03-04T00:04:00")
    with pytest.raises(StaleDataError, match="in: event_topic, feed b/any$"):
        command(f"{health_command} --now 2024-03-04T00:05:00")
