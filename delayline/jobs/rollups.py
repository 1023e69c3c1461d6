"""Nightly, hourly, backfill and replay jobs for rolling up minute delays into the warehouse."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.functions.times import utc_midnight, utc_yesterday
from delayline.operators.joins import lookup_join
from delayline.plans import rollups
from delayline.sources.payloads import (
    decode_minute_delays,
    encode_minute_delays,
    decode_minute_delays_for_date,
)
from delayline.sources.scratch import materialize
from delayline.sources.timetable_files import read_timetable_file
from delayline.sources.topics import MessageSource, Topic
from delayline.sources.warehouse import ROUTE_DAY_KEY, Warehouse


def _read_windows_for_day(
    spark: SparkSession, source: MessageSource, day: date
) -> DataFrame:
    # Windows are published after they end; start a day early to allow for broker clock skew.
    since = utc_midnight(day - timedelta(days=1))
    return decode_minute_delays_for_date(source.read(spark, since), day)


def run_nightly(
    spark: SparkSession,
    source: MessageSource,
    timetable: str,
    warehouse: Warehouse,
    run_date: date | None = None,
    append: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Average one UTC date's minute delays per route, join route names and write the partition.

    The date defaults to yesterday. Names come from the routes file in the ``timetable`` directory
    and are null if it is missing. A rerun overwrites only that date's partition, or appends the
    rows again if ``append`` is set. If ``database`` is given, the partition is registered there.
    Returns the rows stored for the date.
    """
    run_date = run_date or utc_yesterday()
    if run_date < (warehouse.horizon(spark) or date.min):
        raise ValueError(
            f"{run_date} has expired into the monthly archive and is no longer read."
        )
    minute_delays = _read_windows_for_day(spark, source, run_date)
    routes = read_timetable_file(spark, timetable, "routes", multi_line=True)
    enriched = rollups.with_all_route_names(rollups.daily_delays(minute_delays), routes)
    if append:
        warehouse.daily.append(enriched)
    else:
        warehouse.daily.replace_partition(run_date, enriched)
    if database:
        warehouse.register(spark, database)
    return warehouse.daily.read(spark, [run_date])


def backfill(
    spark: SparkSession,
    source: MessageSource,
    routes: DataFrame,
    warehouse: Warehouse,
    database: str | None = None,
) -> DataFrame:
    """Compute daily route delays for every date in the topic and upsert them into the warehouse.

    The topic may cover only part of a date, so existing routes missing from it are preserved. If
    ``database`` is given, new partitions are registered there. Returns each route-day key with its
    ``outcome``: "updated", "inserted", or "expired" if skipped because its date is archived.
    """
    route_days = rollups.daily_delays(decode_minute_delays(source.read(spark)))
    updates = materialize(
        rollups.with_first_route_names(route_days, routes), "route-days"
    )
    is_live = warehouse.is_live(spark)
    live_rows = updates.filter(is_live)
    existing = warehouse.daily.read_for_update(
        spark, warehouse.daily.partitions_of(live_rows)
    )
    existing_keys = existing.select(
        *ROUTE_DAY_KEY, F.lit(True).alias("is_stored")
    ).distinct()
    outcome = (
        F.when(~is_live, "expired")
        .when(F.col("is_stored"), "updated")
        .otherwise("inserted")
    )
    outcomes = lookup_join(updates, existing_keys, ROUTE_DAY_KEY, nulls_match=True)
    outcomes = materialize(
        outcomes.select(*ROUTE_DAY_KEY, outcome.alias("outcome")), "outcomes"
    )
    warehouse.daily.upsert(live_rows, ROUTE_DAY_KEY)
    if database:
        warehouse.register(spark, database)
    return outcomes


def build_hourly(
    spark: SparkSession,
    source: MessageSource,
    warehouse: Warehouse,
    run_date: date | None = None,
) -> DataFrame:
    """Write and return hourly mean delays per route for one UTC date (default: yesterday)."""
    run_date = run_date or utc_yesterday()
    hourly = rollups.hourly_delays(_read_windows_for_day(spark, source, run_date))
    warehouse.hourly.replace_partition(run_date, hourly)
    return warehouse.hourly.read(spark, [run_date])


def rebuild_hourly(
    spark: SparkSession, source: MessageSource, warehouse: Warehouse
) -> DataFrame:
    """Recompute hourly mean delays per route, overwriting every date present in the source.

    Use an archive as the source: a topic with limited retention has only part of its oldest date.
    """
    hourly = rollups.hourly_delays(decode_minute_delays(source.read(spark)))
    warehouse.hourly.replace_partitions(hourly)
    return warehouse.hourly.read(spark)


def replay_minutes(trip_updates: DataFrame, destination: Topic) -> DataFrame:
    """Recompute and publish all minute delays from archived events, including late data."""
    minute_delays = materialize(
        rollups.batch_minute_delays(trip_updates), "minute-delays"
    )
    destination.publish(encode_minute_delays(minute_delays))
    return minute_delays
