"""Tests for the archive job. The malformed feed body is synthetic."""

from datetime import date

from pyspark.sql import functions as F

from delayline.jobs.archive import archive_day
from delayline.jobs.upkeep import load_history
from delayline.queries import quality, streams
from delayline.queries.places import open_archive
from delayline.sources.tables import read_table
from delayline.sources.warehouse import Warehouse
from tests import wire
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MIDNIGHT, timestamp_at

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


def test_archive_day_is_idempotent(spark, awkward_dir, tmp_path):
    archive_dir = str(tmp_path / "dataset")
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    history = read_table(spark, awkward_dir, "route_delay_history").drop("written_at")
    load_history(history.filter(F.col("event_date") >= MONDAY), warehouse)
    topics = {
        name: open_archive(awkward_dir, name)
        for name in ("event_messages", "delay_messages")
    }
    for day in (MONDAY, TUESDAY, MONDAY):
        archive_day(spark, archive_dir, None, *topics.values(), warehouse, day)

    in_date_range = (F.col("received_at") >= timestamp_at(0)) & (
        F.col("received_at") < timestamp_at(2 * 86400)
    )
    for name, topic in topics.items():
        assert_rows(
            read_table(spark, archive_dir, name),
            collect_rows(topic.read(spark).filter(in_date_range)),
        )
    daily = read_table(spark, archive_dir, "route_delay_history").drop("written_at")
    assert_rows(
        daily, collect_rows(history.filter(F.col("event_date").isin(MONDAY, TUESDAY)))
    )

    landed_events = streams.stream_split_event_topic(spark, archive_dir)
    for event_type, value_col in (
        ("trip_update", "delay_seconds"),
        ("vehicle_position", "latitude"),
    ):
        expected = collect_rows(
            landed_events.filter(F.col("outcome") == event_type), "msg_id", value_col
        )
        assert expected
        assert_rows(
            read_table(spark, archive_dir, f"{event_type}s").select(
                "msg_id", value_col
            ),
            expected,
        )


def test_feed_health_query_reads_archived_fetches(spark, table, tmp_path):
    valid_body = wire.encode_feed([{"vehicle": {}}])
    fetches = {
        0: valid_body,
        30: valid_body,
        60: b"",
        90: None,
        120: b"<html>",
        86400: valid_body,
    }
    blobs = [
        {
            "feed_id": "a",
            "feed_type": "trip_updates",
            "poll_epoch": MIDNIGHT + second,
            "body": body,
        }
        for second, body in fetches.items()
    ]
    archive_day(spark, str(tmp_path), table("feed_blobs", blobs), run_date=MONDAY)
    health = quality.feed_health_daily(spark, str(tmp_path))
    assert_rows(health, [("a", "trip_updates", MONDAY, 5, 2, 1, 1, None)])
