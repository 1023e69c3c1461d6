"""Helpers for starting, watermarking and awaiting streaming queries.

Every job takes a ``checkpoint`` directory to resume from and a trigger interval ``every``, such as
"30 seconds". Without an interval, it processes the available data and stops. A job's outputs are
tied to its checkpoint: a new checkpoint requires new output locations.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from typing import Annotated

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from delayline.functions.times import utc_date
from delayline.session import default_settings, local_shuffle_settings
from delayline.sources import files
from delayline.sources.checkpoints import validate_output_folder, watermark_millis
from delayline.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

Stream = Annotated[DataFrame, "streaming"]

# Default watermark delay: how long a window waits for out-of-order events.
LATENESS = "30 seconds"

# Use RocksDB to keep state on executor disks instead of the heap. With changelog checkpointing,
# each batch uploads only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Renames are already atomic on a mounted disk; Spark's default manager spawns processes per file.
_MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_PROGRESS_POLL_SECONDS = 10
_REJECTS_OBSERVATION = "rejects"
_WINDOW_ENDS_OBSERVATION = "window_ends"
# Event counts are exact as long as a micro-batch spans at most this many windows.
_MAX_COUNTED_WINDOWS = 1_000_000


@dataclass
class _RunContext:
    """Per-run state that ``await_stream`` needs in addition to Spark's progress reports."""

    spark: SparkSession
    checkpoint: str
    late_by_batch: dict[int, int] = field(default_factory=dict)

    def late_rows(self, progress: StreamingQueryProgress) -> int:
        dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped and _WINDOW_ENDS_OBSERVATION in progress.observedMetrics:
            # Spark identifies late rows using the previous batch's watermark.
            watermark_ms = watermark_millis(
                self.spark, self.checkpoint, progress.batchId - 1
            )
            if watermark_ms is not None:
                window_ends = progress.observedMetrics[_WINDOW_ENDS_OBSERVATION][
                    "events"
                ]
                return sum(
                    end["count"]
                    for end in window_ends
                    if end["item"] * 1000 <= watermark_ms
                )
        return dropped + self.late_by_batch.pop(progress.batchId, 0)


_run_contexts: dict[str, _RunContext] = {}


def watermark_and_filter(
    events: Stream, condition: Column, lateness: str = LATENESS
) -> Stream:
    """Apply a watermark, then filter by ``condition``, so that all events advance the watermark.

    The optimizer would push a plain filter below the watermark, and a run of events without delay
    values would then keep every window open. Referencing the event time prevents that pushdown.
    """
    event_time = F.col("event_time")
    watermarked = events.filter(event_time.isNotNull()).withWatermark(
        "event_time", lateness
    )
    return watermarked.filter(condition | event_time.isNull())


def observe_rejected_rows(df: Stream, is_rejected: Column) -> Stream:
    """Count rejected rows in each micro-batch's progress report, without filtering them out."""
    return df.observe(_REJECTS_OBSERVATION, F.count_if(is_rejected).alias("rows"))


def observe_late_events(
    events: Stream, duration: str, slide: str | None = None
) -> Stream:
    """Observe event counts by earliest window end, so ``await_stream`` can report late events.

    Windows last ``duration`` and start every ``slide``, or are tumbling if it is omitted. Spark's
    own late-row metric is taken after partial aggregation to one row per task, window and key.
    """
    epoch = F.unix_seconds("event_time")
    slide_seconds = duration_to_seconds(slide or duration)
    window_end = (
        epoch
        + slide_seconds
        - F.pmod(epoch - duration_to_seconds(duration), slide_seconds)
    )
    max_windows = F.lit(_MAX_COUNTED_WINDOWS)
    counts = F.call_function("approx_top_k", window_end, max_windows, max_windows)
    return events.observe(_WINDOW_ENDS_OBSERVATION, counts.alias("events"))


def duration_to_seconds(duration: str) -> Column:
    """Convert a duration such as "10 minutes" to whole seconds."""
    return F.unix_seconds(
        F.timestamp_seconds(F.lit(0)) + F.lit(duration).cast("interval")
    )


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with the library's state settings, unless the session overrides them."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    fs_conf = (
        _MOUNTED_CHECKPOINT_SETTINGS
        if files.is_local_filesystem(spark, checkpoint)
        else {}
    )
    with default_settings(
        spark, {**_STATE_SETTINGS, **fs_conf, **local_shuffle_settings(spark)}
    ):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    _run_contexts[query.runId] = _RunContext(spark, checkpoint)
    return query


def disable_no_data_batches(spark: SparkSession) -> AbstractContextManager:
    """Disable no-data micro-batches for streams started in this context.

    Expired state is then evicted only when new data arrives. Use this for streams whose output
    doesn't wait for the watermark.
    """
    return default_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    )


def append_to_table(
    df: Stream, destination: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    validate_output_folder(df.sparkSession, checkpoint, destination)
    writer = df.writeStream.format("parquet").option("path", destination)
    return start(df.sparkSession, writer, checkpoint, every)


def for_each_batch(
    df: Stream,
    handler: Callable[[DataFrame, int], int | None],
    checkpoint: str,
    every: str | None,
    output_paths: Sequence[str] = (),
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and its ID. A batch may be replayed after a restart.

    The handler may return its count of late rows. ``output_paths`` lists the tables that it
    appends to by batch ID.
    """
    late_by_batch = {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if late_rows := handler(batch_df, batch_id):
            late_by_batch[batch_id] = late_rows

    for path in output_paths:
        validate_output_folder(df.sparkSession, checkpoint, path)
    writer = df.writeStream.foreachBatch(process_batch)
    query = start(df.sparkSession, writer, checkpoint, every)
    _run_contexts[query.runId].late_by_batch = late_by_batch
    return query


def append_batch(
    df: DataFrame, batch_id: int, path: str, *partition_by: str
) -> PartitionedTable:
    """Idempotently append a micro-batch to a table, in its own ``batch_id`` partitions.

    A replay overwrites those partitions only if the first attempt was incomplete, because a
    downstream stream reading the table would treat rewritten files as new rows.
    """
    spark = df.sparkSession
    batch_df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    table = PartitionedTable(path, batch_df.schema, (*partition_by, "batch_id"))
    commit_marker = files.join(path, "_batches", str(batch_id))
    if files.exists(spark, commit_marker):
        # Force evaluation: stateful operators commit their state only when the batch is computed.
        df.write.format("noop").mode("append").save()
    else:
        table.replace_partitions(batch_df)
        files.create_marker(spark, commit_marker)
    return table


def append_by_date(
    df: Stream, epoch_col: str, destination: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append a stream, exactly once, to a table partitioned by the UTC date of ``epoch_col``.

    A batch replayed after a restart is recomputed, so it advances the watermark as it did
    originally. The file sink would skip it, leaving expired state until newer data arrived.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("event_date", utc_date(F.col(epoch_col)))
        append_batch(dated_df, batch_id, destination, "event_date")

    return for_each_batch(df, write_batch, checkpoint, every, [destination])


@dataclass
class StreamReport:
    """Input, rejected and late row counts for one run of a stream.

    ``late_rows`` counts each late event once, regardless of how many windows it missed. For session
    windows only, it counts partial aggregates instead, one per task, session and key.
    """

    input_rows: int = 0
    rejected_rows: int = 0
    late_rows: int = 0
    watermark: str | None = None
    last_batch: int = -1

    def add(self, progress: StreamingQueryProgress, late: int) -> None:
        """Add a micro-batch's metrics to the totals, and warn about late or rejected rows."""
        rejected = progress.observedMetrics.get(_REJECTS_OBSERVATION, {"rows": 0})[
            "rows"
        ]
        if late or rejected:
            log.warning(
                "Batch %d: %d late and %d unusable rows.",
                progress.batchId,
                late,
                rejected,
            )
        self.input_rows += progress.numInputRows
        self.rejected_rows += rejected
        self.late_rows += late
        self.watermark, self.last_batch = (
            progress.eventTime.get("watermark"),
            progress.batchId,
        )


def await_stream(query: StreamingQuery) -> StreamReport:
    """Wait for a query from ``start`` to terminate, logging batches with late or rejected rows."""
    context = _run_contexts[query.runId]
    report = StreamReport()
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_PROGRESS_POLL_SECONDS)
        for progress in query.recentProgress:
            has_run = "addBatch" in progress.durationMs
            if has_run and progress.batchId > report.last_batch:
                report.add(progress, context.late_rows(progress))
    log.info("Stream %s ended: %s", query.id, report)
    return report
