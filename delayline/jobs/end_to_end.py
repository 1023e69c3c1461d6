"""Run all pipeline stages as one batch job over a complete capture of feed polls."""

from pyspark.sql import DataFrame

from delayline import schemas
from delayline.jobs.ingest import ingest_polls
from delayline.plans import rollups
from delayline.sources.payloads import (
    decode_events,
    decode_minute_delays,
    encode_minute_delays,
)
from delayline.sources.scratch import scratch_path
from delayline.sources.topics import FolderTopic
from delayline.sources.warehouse import DEFAULT_DATABASE, Warehouse


def feeds_to_warehouse(
    feed_polls: DataFrame,
    routes: DataFrame,
    warehouse: Warehouse,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Process feed polls into events, minute and daily delays; return the registered daily table.

    The stages exchange the same JSON messages as the standalone jobs. Each run uses its own
    staging directories and overwrites the date partitions it covers, so an interrupted run is safe
    to retry. Dates that have expired into the monthly archive are left unchanged.
    """
    spark = feed_polls.sparkSession
    event_topic = FolderTopic(scratch_path(spark, "events"))
    delay_topic = FolderTopic(scratch_path(spark, "minute-delays"))

    ingest_polls(feed_polls, "trip_updates", event_topic)
    minute_delays = rollups.batch_minute_delays(decode_events(event_topic.read(spark)))
    delay_topic.publish(encode_minute_delays(minute_delays))
    route_days = rollups.daily_delays(decode_minute_delays(delay_topic.read(spark)))
    live_rows = route_days.filter(warehouse.is_live(spark))
    warehouse.daily.replace_partitions(rollups.with_all_route_names(live_rows, routes))
    return spark.table(warehouse.register(spark, database)).select(*schemas.DAILY.names)
