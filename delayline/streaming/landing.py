"""Ingest feed polls into the raw event topic, land events in typed tables and deduplicate them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from delayline import schemas
from delayline.functions.times import EpochUnit, utc_date
from delayline.operators.groups import bundle
from delayline.plans import feeds
from delayline.plans.events import with_event_time
from delayline.plans.quality import with_outcome
from delayline.session import run_concurrently
from delayline.sources.feed_wire import limit_arrow_batch_size, with_entities
from delayline.sources.partitioned import PartitionedTable
from delayline.sources.payloads import EVENT_TABLES, decode_events, encode_events
from delayline.sources.scratch import cached
from delayline.sources.tables import table_path
from delayline.sources.topics import MessageSource, StartPosition, Topic
from delayline.streaming import runtime
from delayline.streaming.runtime import Stream

QUARANTINE_TABLE = "quarantined_messages"
QUARANTINE = schemas.build_struct(schemas.MESSAGE, outcome=schemas.TEXT)

# Deduplication key for events. Message ID and arrival time are ignored.
DISTINCT_EVENT = schemas.build_struct(
    schemas.EVENT_IDS, schemas.PREDICTION, poll_epoch=schemas.LONG
)


def start_ingest(
    feed_polls: Stream,
    destination: Topic,
    checkpoint: str,
    every: str | None = None,
    keep_zero_delay: bool = False,
) -> StreamingQuery:
    """Publish events of both feed types from a stream of decoded polls."""
    messages = encode_events(feeds.extract_all_events(feed_polls, keep_zero_delay))
    writer = destination.stream_writer(messages, checkpoint)
    return runtime.start(feed_polls.sparkSession, writer, checkpoint, every)


def start_binary_ingest(
    feed_blobs: Stream,
    destination: Topic,
    checkpoint: str,
    every: str | None = None,
    keep_zero_delay: bool = False,
) -> StreamingQuery:
    """Publish events of both feed types from a stream of binary feed messages.

    Malformed messages produce no events and are counted as rejected. They remain in the source,
    where batch ingestion can quarantine them.
    """
    decoded = runtime.observe_rejected_rows(
        with_entities(feed_blobs), F.col("entity").isNull()
    )
    polls = decoded.withColumnRenamed("blob_id", "poll_id")
    with limit_arrow_batch_size(feed_blobs.sparkSession):
        return start_ingest(polls, destination, checkpoint, every, keep_zero_delay)


def land_batch(classified: DataFrame, batch_id: int, destination: str) -> None:
    """Idempotently write one micro-batch to the two event tables and the quarantine table."""
    outcome = F.col("outcome")
    # Partition by arrival date when a message has no valid event time.
    epoch = F.coalesce("poll_epoch", F.unix_seconds("received_at"))
    table_specs = {
        **{
            table: (outcome == event_type, schemas.TABLES[table])
            for event_type, table in EVENT_TABLES.items()
        },
        QUARANTINE_TABLE: (~outcome.isin(*EVENT_TABLES), QUARANTINE),
    }

    def write_table(table: str) -> None:
        predicate, schema = table_specs[table]
        rows = classified.filter(predicate).select(
            *schema.names, utc_date(epoch).alias("event_date")
        )
        runtime.append_batch(
            rows, batch_id, table_path(destination, table), "event_date"
        )

    with cached(classified):
        run_concurrently(classified.sparkSession, write_table, table_specs)


def start_landing(
    spark: SparkSession,
    source: MessageSource,
    destination: str,
    checkpoint: str,
    start: StartPosition = "earliest",
    every: str | None = None,
    epoch_unit: EpochUnit = "s",
) -> StreamingQuery:
    """Split the raw event topic into typed, date-partitioned tables; quarantine invalid messages.

    Batch queries can read ``destination`` as a dataset directory.
    """
    classified = with_outcome(
        decode_events(source.follow(spark, start, checkpoint), epoch_unit)
    )
    write_batch = partial(land_batch, destination=destination)
    paths = [
        table_path(destination, name)
        for name in (*EVENT_TABLES.values(), QUARANTINE_TABLE)
    ]
    return runtime.for_each_batch(classified, write_batch, checkpoint, every, paths)


def read_landed_messages(spark: SparkSession, destination: str) -> DataFrame:
    """Read all landed messages with their ``outcome`` for reconciliation against the topic."""

    def read_table(table: str, schema: StructType) -> DataFrame:
        return PartitionedTable(table_path(destination, table), schema).read(spark)

    landed = read_table(QUARANTINE_TABLE, QUARANTINE)
    for table in EVENT_TABLES.values():
        events = read_table(table, schemas.TABLES[table]).withColumnRenamed(
            "event_type", "outcome"
        )
        landed = landed.unionByName(events, allowMissingColumns=True)
    detail_columns = [
        "route_id",
        "trip_id",
        *schemas.PREDICTION.names,
        *schemas.POSITION.names,
    ]
    return with_event_time(landed).select(
        "msg_id", "outcome", "event_time", *detail_columns
    )


def start_deduplication(
    trip_updates: Stream,
    destination: str,
    checkpoint: str,
    every: str | None = None,
    lateness: str = "36 hours",
) -> StreamingQuery:
    """Deduplicate events that were sent or stored more than once and write the result.

    Events stay in state until the watermark passes them, and events behind the watermark are
    dropped, so ``lateness`` should cover the maximum delivery delay.
    """
    key_columns = DISTINCT_EVENT.names
    events = with_event_time(bundle(trip_updates.select(*key_columns), key_columns))
    deduplicated = (
        events.withWatermark("event_time", lateness).dropDuplicates().drop("event_time")
    )
    with runtime.disable_no_data_batches(trip_updates.sparkSession):
        return runtime.append_by_date(
            deduplicated, "poll_epoch", destination, checkpoint, every
        )
