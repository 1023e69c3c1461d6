"""Prediction change log: emit a stop's delay only when it differs from the previous value.

State is stored between micro-batches in tables under the checkpoint directory: the latest processed
prediction per stop, and a small buffer of rows held for out-of-order arrivals. This allows regular
joins and windows, which can split a hot key, whereas a stateful function would sort it in one task.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delayline import schemas
from delayline.functions.columns import all_not_null
from delayline.functions.times import service_date
from delayline.operators.joins import lookup_join
from delayline.operators.ordered import (
    Ordering,
    apply_by_group_size,
    previous,
    scan,
    task_rows,
)
from delayline.sources import files
from delayline.sources.keyed import KeyedTable
from delayline.sources.partitioned import PartitionedTable
from delayline.sources.scratch import cached
from delayline.streaming import runtime
from delayline.streaming.runtime import Stream

PREDICTION = schemas.build_struct(
    msg_id=schemas.LONG,
    service_date=schemas.DATE,
    trip_id=schemas.TEXT,
    stop_id=schemas.TEXT,
    poll_epoch=schemas.LONG,
    delay_seconds=schemas.INT,
)
CHANGE = schemas.build_struct(PREDICTION, previous_delay=schemas.INT)

_KEY_COLUMNS = ["service_date", "trip_id", "stop_id"]
_ORDER_COLUMNS = ["poll_epoch", "msg_id"]
_LATE_STATUSES = ("closed_date", "out_of_order")
_EPOCH_DATE = date(1970, 1, 1)


def late_predictions_table(destination: str) -> PartitionedTable:
    """Return the table of a change log's late rows, with the rejection reason in ``status``."""
    path = files.join(destination, "_set_aside", "late")
    return PartitionedTable(path, schemas.build_struct(PREDICTION, status=schemas.TEXT))


def _with_previous_delay(predictions: DataFrame, order: Ordering) -> DataFrame:
    # Duplicates repeat the previous delay and emit no change, so only deduplicate large groups.
    scan_input = predictions.distinct() if order.blocks else predictions
    return scan(scan_input, order, previous_delay=previous("delay_seconds"))


def _summarize_by_date(rows: DataFrame) -> list[Row]:
    """Collect the per-service-date statistics needed to write a batch, in a single pass."""
    is_new = F.col("is_new")
    trip_stats = rows.groupBy("service_date", "trip_id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_new).alias("new_rows"),
        F.count_if(F.col("status").isin(*_LATE_STATUSES)).alias("late_rows"),
        F.max(F.when(is_new, F.col("poll_epoch"))).alias("newest_poll"),
    )
    date_stats = trip_stats.groupBy("service_date").agg(
        F.max("rows").alias("largest_run"),
        F.sum("new_rows").alias("new_rows"),
        F.sum("late_rows").alias("late_rows"),
        F.max("newest_poll").alias("newest_poll"),
    )
    return date_stats.collect()


@dataclass(frozen=True)
class _Calendar:
    """Watermark state: the last batch's median service date and the earliest open date."""

    typical: date = _EPOCH_DATE
    first_open: date = _EPOCH_DATE

    def after(self, counts_by_date: dict[date, int], open_days: int) -> "_Calendar":
        """Return the next state, advancing by the earlier of the last two batch median dates."""
        if not counts_by_date:
            return self
        dates = sorted(counts_by_date)
        midpoint = sum(counts_by_date.values()) / 2
        running_totals = accumulate(counts_by_date[day] for day in dates)
        median_date = next(
            day for day, total in zip(dates, running_totals) if total >= midpoint
        )
        confirmed_date = min(median_date, self.typical)
        return _Calendar(
            median_date, max(self.first_open, confirmed_date - timedelta(open_days))
        )


class ChangeLogWriter:
    """A ``foreachBatch`` handler that writes the change log for one stream.

    Buffered rows and calendar state alternate between two slots, so a batch never overwrites the
    previous batch's state. Replaying a batch after a restart therefore produces the same changes.
    """

    def __init__(
        self, destination: str, checkpoint: str, open_days: int, lateness: int | None
    ):
        self._destination = destination
        self._checkpoint = checkpoint
        self._open_days = open_days
        self._lateness = lateness
        self._last = KeyedTable(
            files.join(checkpoint, "logged"), PREDICTION, _KEY_COLUMNS, _ORDER_COLUMNS
        )
        buffer_schema = schemas.build_struct(PREDICTION, slot=schemas.INT)
        self._waiting = PartitionedTable(
            files.join(checkpoint, "waiting"), buffer_schema, ("slot",)
        )

    def remembered(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the latest processed prediction per trip, stop and open date as of a batch."""
        is_open = F.col("service_date") >= self._calendar(spark, batch_id).first_open
        return self._last.newest(
            self._last.versions(spark, before=batch_id + 1).filter(is_open)
        )

    def __call__(self, predictions: DataFrame, batch_id: int) -> int:
        """Write the changes that are ready, update state and return the late row count."""
        spark = predictions.sparkSession
        status = F.col("status")
        with cached(self._with_status(predictions, batch_id)) as rows:
            date_stats = _summarize_by_date(rows)
            counts_by_date = {
                row.service_date: row.new_rows for row in date_stats if row.new_rows
            }
            latest_polls = {
                row.service_date: row.newest_poll for row in date_stats if row.new_rows
            }
            skewed_dates = [
                row.service_date
                for row in date_stats
                if row.largest_run > task_rows(rows)
            ]
            late_count = sum(row.late_rows for row in date_stats)

            calendar = self._calendar(spark, batch_id - 1).after(
                counts_by_date, self._open_days
            )
            is_open = F.col("service_date") >= calendar.first_open
            is_due = F.coalesce(
                ~is_open | self._is_overtaken(latest_polls), F.lit(False)
            )
            accepted = rows.filter(status == "in_time")
            due = accepted.filter(is_due)
            buffered = accepted.filter(~is_due)

            self._log(due, batch_id, skewed_dates)
            slot = batch_id % 2
            self._waiting.replace_partition(
                slot, buffered.withColumn("slot", F.lit(slot))
            )
            self._set_aside(
                rows.filter(status.isin(*_LATE_STATUSES)), late_count, batch_id
            )
            self._last.upsert(due, batch_id, keep=is_open)
        serialized_calendar = f"{calendar.typical} {calendar.first_open}"
        files.write_text(spark, self._calendar_path(batch_id), serialized_calendar)
        return late_count

    def _calendar_path(self, batch_id: int) -> str:
        return files.join(self._checkpoint, "calendar", str(batch_id % 2))

    def _calendar(self, spark: SparkSession, batch_id: int) -> _Calendar:
        if batch_id < 0:
            return _Calendar()
        dates = files.read_text(spark, self._calendar_path(batch_id)).split()
        return _Calendar(*map(date.fromisoformat, dates))

    def _is_overtaken(self, latest_polls: dict[date, int]) -> Column:
        """Return a predicate for rows that trail the latest poll by more than the allowed lateness.

        Only polls from the row's service date and the following date are considered.
        """
        if self._lateness is None:
            return F.lit(True)
        poll_map = F.map_from_arrays(
            F.lit(list(latest_polls)).cast("array<date>"),
            F.lit(list(latest_polls.values())).cast("array<bigint>"),
        )
        max_epochs = (
            F.try_element_at(poll_map, F.date_add("service_date", days))
            for days in (0, 1)
        )
        return F.col("poll_epoch") < F.greatest(*max_epochs) - self._lateness

    def _with_status(self, predictions: DataFrame, batch_id: int) -> DataFrame:
        """Union new and buffered rows, adding each stop's ``last_delay`` and a ``status``."""
        spark = predictions.sparkSession
        prev_batch_id = batch_id - 1
        buffered = self._waiting.read(
            spark, [prev_batch_id % 2] if batch_id else []
        ).drop("slot")
        row_version = F.struct(*_ORDER_COLUMNS, "delay_seconds")
        state = self.remembered(spark, prev_batch_id).select(
            *_KEY_COLUMNS, row_version.alias("last")
        )
        status = (
            F.when(
                F.col("service_date") < self._calendar(spark, prev_batch_id).first_open,
                "closed_date",
            )
            .when(row_version < F.col("last"), "out_of_order")
            .when(row_version == F.col("last"), "copy")
            .otherwise("in_time")
        )
        new_rows = predictions.withColumn("is_new", F.lit(True))
        rows = new_rows.unionByName(buffered.withColumn("is_new", F.lit(False)))
        return lookup_join(rows, state, _KEY_COLUMNS).select(
            *rows.columns,
            F.col("last.delay_seconds").alias("last_delay"),
            status.alias("status"),
        )

    def _log(self, due: DataFrame, batch_id: int, skewed_dates: list[date]) -> None:
        """Append the changes. Only keys on ``skewed_dates`` can exceed the per-task row limit."""
        order = Ordering(_KEY_COLUMNS, _ORDER_COLUMNS, [F.col("poll_epoch")])
        skew_candidates = due.filter(F.col("service_date").isin(skewed_dates))
        changes = (
            apply_by_group_size(due, order, _with_previous_delay, skew_candidates)
            .withColumn("previous_delay", F.coalesce("previous_delay", "last_delay"))
            .filter(~F.col("delay_seconds").eqNullSafe(F.col("previous_delay")))
            .select(*CHANGE.names)
        )
        runtime.append_batch(changes, batch_id, self._destination, "service_date")

    def _set_aside(self, late_rows: DataFrame, count: int, batch_id: int) -> None:
        if count:
            table = late_predictions_table(self._destination)
            runtime.append_batch(
                late_rows.select(*table.schema.names), batch_id, table.path
            )


def start_prediction_changes(
    trip_updates: Stream,
    destination: str,
    checkpoint: str,
    every: str | None = None,
    open_days: int = 2,
    lateness_seconds: int = 30,
    flush: bool = False,
) -> StreamingQuery:
    """Write the first prediction for each stop visit and every subsequent delay change.

    Rows are buffered until a poll more than ``lateness_seconds`` newer arrives, so out-of-order
    arrival within that bound does not affect the log. ``flush`` disables buffering and is intended
    for complete input.

    A service date is closed and its state evicted once the median dates of two consecutive batches
    are more than ``open_days`` later, so an outlier timestamp cannot close it. Rows for closed
    dates, and rows older than their stop's latest processed prediction, are counted and written to
    ``late_predictions_table``.
    """
    predictions = (
        trip_updates.filter(all_not_null("trip_id", "stop_id", "delay_seconds"))
        .withColumn("service_date", service_date(F.col("poll_epoch")))
        .select(*PREDICTION.names)
    )
    writer = ChangeLogWriter(
        destination, checkpoint, open_days, None if flush else lateness_seconds
    )
    return runtime.for_each_batch(predictions, writer, checkpoint, every, [destination])
