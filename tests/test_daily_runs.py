"""Tests that running a job for a single date produces the same rows for that date as a full run."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from delayline.jobs import derived, rollups
from delayline.queries.places import open_archive
from delayline.sources.tables import read_table, read_tables
from delayline.sources.warehouse import Warehouse
from tests.comparing import assert_rows, collect_rows

MONDAY = date(2024, 3, 4)


def arrivals(spark, data_dir, folder, day):
    tables = read_tables(spark, data_dir, "trip_updates", "stop_times")
    arrivals_df = derived.build_arrivals(*tables, folder, day)
    return arrivals_df.withColumnRenamed("service_date", "event_date")


def tracks(spark, data_dir, folder, day):
    positions = read_table(spark, data_dir, "vehicle_positions")
    derived.clean_tracks(positions, f"{folder}/tracks", f"{folder}/quarantine", day)
    valid_df = spark.read.parquet(f"{folder}/tracks").withColumn("verdict", F.lit("ok"))
    return valid_df.unionByName(spark.read.parquet(f"{folder}/quarantine"))


def activity(spark, data_dir, folder, day):
    activity_df = derived.sketch_activity(
        read_table(spark, data_dir, "trip_updates"), folder, day
    )
    return activity_df.drop("trips_week", "stops_week")


def hours(spark, data_dir, folder, day):
    inputs = spark, open_archive(data_dir, "delay_messages"), Warehouse(folder)
    if day is None:
        return rollups.rebuild_hourly(*inputs)
    rollups.build_hourly(*inputs, day)
    return Warehouse(folder).hourly.read(spark)


@pytest.mark.parametrize("job", [arrivals, tracks, activity, hours])
def test_single_date_run_matches_full_run_and_is_idempotent(
    spark, awkward_dir, tmp_path, job
):
    full_dir = str(tmp_path / "whole")
    daily_dir = str(tmp_path / "part")
    full_df = job(spark, awkward_dir, full_dir, None)
    all_rows = collect_rows(full_df)
    monday_rows = collect_rows(full_df.filter(F.col("event_date") == MONDAY))
    assert 0 < len(monday_rows) < len(all_rows)
    assert_rows(job(spark, awkward_dir, daily_dir, MONDAY), monday_rows)
    assert_rows(job(spark, awkward_dir, full_dir, MONDAY), all_rows)
