"""Archive a live deployment's data to a dataset directory, one date at a time.

Topics have limited retention and streams write many small files. The archive keeps everything in a
few large files per date, under the table names that the named queries read.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline import schemas
from delayline.functions.times import utc_date, utc_midnight, utc_yesterday
from delayline.plans.quality import with_outcome
from delayline.sources.feed_wire import decode_polls, limit_arrow_batch_size
from delayline.sources.partitioned import write_partitions
from delayline.sources.payloads import EVENT_TABLES, decode_events
from delayline.sources.scratch import cached
from delayline.sources.tables import table_path
from delayline.sources.topics import MessageSource
from delayline.sources.warehouse import Warehouse


def archive_day(
    spark: SparkSession,
    data_dir: str,
    feed_blobs: DataFrame | None = None,
    event_topic: MessageSource | None = None,
    minute_topic: MessageSource | None = None,
    warehouse: Warehouse | None = None,
    run_date: date | None = None,
) -> None:
    """Archive one UTC date (default: yesterday) from each given source to a dataset directory.

    Messages are partitioned by arrival date, so a partition is complete as soon as the day ends. A
    rerun overwrites the partition, unless the source no longer has any data for that date.
    """
    day = run_date or utc_yesterday()

    def archive_table(table: str, df: DataFrame) -> DataFrame:
        partition_df = df.to(schemas.TABLES[table]).withColumn(
            "archive_date", F.lit(day)
        )
        output_table = write_partitions(
            partition_df, table_path(data_dir, table), "archive_date"
        )
        return output_table.read(spark, [day])

    if feed_blobs is not None:
        blobs = archive_table(
            "feed_blobs", feed_blobs.filter(utc_date(F.col("poll_epoch")) == day)
        )
        with limit_arrow_batch_size(spark):
            archive_table("feed_polls", decode_polls(blobs))
    if event_topic:
        messages = archive_table(
            "event_messages", _read_messages_for_day(spark, event_topic, day)
        )
        with cached(with_outcome(decode_events(messages)).drop("payload")) as events:
            for event_type, table in EVENT_TABLES.items():
                archive_table(table, events.filter(F.col("outcome") == event_type))
    if minute_topic:
        archive_table(
            "delay_messages", _read_messages_for_day(spark, minute_topic, day)
        )
    if warehouse:
        daily = warehouse.daily.read(spark, [day], written_at=True)
        archive_table("route_delay_history", daily.filter(warehouse.is_live(spark)))


def _read_messages_for_day(
    spark: SparkSession, topic: MessageSource, day: date
) -> DataFrame:
    start = utc_midnight(day)
    end = utc_midnight(day + timedelta(days=1))
    received_at = F.col("received_at")
    return topic.read(spark, start).filter((received_at >= start) & (received_at < end))
