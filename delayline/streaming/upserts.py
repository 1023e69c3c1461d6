"""Streaming jobs that upsert into stored tables.

Each merge keeps the greatest of the existing and incoming rows under a deterministic ordering. No
event is dropped as late, and neither batch boundaries nor batch replays affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delayline import schemas
from delayline.functions.columns import all_not_null
from delayline.functions.times import HOUR, period_index
from delayline.operators.joins import lookup_join
from delayline.plans import rollups
from delayline.sources import files
from delayline.sources.keyed import KeyedTable
from delayline.sources.partitioned import PartitionedTable
from delayline.sources.payloads import decode_minute_delays
from delayline.sources.scratch import cached
from delayline.sources.topics import MessageSource, StartPosition
from delayline.sources.warehouse import ROUTE_DAY_KEY, Warehouse
from delayline.streaming import runtime
from delayline.streaming.runtime import Stream

_DEPARTURE_BOARD = schemas.build_struct(
    stop_id=schemas.TEXT,
    trip_id=schemas.TEXT,
    route_id=schemas.TEXT,
    delay_seconds=schemas.INT,
    poll_epoch=schemas.LONG,
    msg_id=schemas.LONG,
)
_ROUTE_HOUR = schemas.build_struct(
    hour=schemas.LONG, event_date=schemas.DATE, route_id=schemas.TEXT
)
_WINDOW = schemas.build_struct(
    _ROUTE_HOUR,
    window_start=schemas.TIMESTAMP,
    avg_delay_seconds=schemas.DOUBLE,
    received_at=schemas.TIMESTAMP,
    msg_id=schemas.LONG,
)
_HOUR_TOTAL = schemas.build_struct(
    _ROUTE_HOUR,
    delay_sum=schemas.DOUBLE,
    window_count=schemas.LONG,
    batch_id=schemas.LONG,
)


def departure_board_table(path: str) -> KeyedTable:
    """Return the table holding the latest prediction for each stop and trip."""
    keys = ["stop_id", "trip_id"]
    order_by = ["poll_epoch", "msg_id"]
    return KeyedTable(path, _DEPARTURE_BOARD, keys, order_by, in_chunks=True)


def read_departure_board(
    spark: SparkSession, board: str, stop_id: str | None = None
) -> DataFrame:
    """Read the latest prediction for each stop and trip, optionally filtered by ``stop_id``."""
    df = departure_board_table(board).read(spark).drop("msg_id")
    return df if stop_id is None else df.filter(F.col("stop_id") == stop_id)


def start_departure_board(
    trip_updates: Stream, destination: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest predicted delay for each stop and trip."""
    board = departure_board_table(destination)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        board.upsert(batch_df, batch_id)

    predictions = trip_updates.filter(
        all_not_null(*board.keys, "delay_seconds")
    ).select(*_DEPARTURE_BOARD.names)
    return runtime.for_each_batch(
        predictions, upsert_batch, checkpoint, every, [destination]
    )


def live_daily_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the daily table with a ``window_count`` column showing how complete each day is.

    Readers of the standard five-column schema don't see it, and it is null for dates written by
    the nightly job.
    """
    schema = schemas.build_struct(schemas.DAILY, window_count=schemas.LONG)
    return PartitionedTable(warehouse.daily.path, schema)


class DailyUpsertWriter:
    """Micro-batch handler that upserts one stream of per-minute delays into the daily table.

    A republished window must replace its previous value, and subtracting that value would
    accumulate rounding errors. Instead, each affected route-hour is recomputed from its windows and
    each affected day from its hours: at most 60 and 24 rows respectively, regardless of table size.
    """

    def __init__(self, routes: DataFrame, warehouse: Warehouse, checkpoint: str):
        self._routes, self._warehouse = routes, warehouse
        window_key = [*_ROUTE_HOUR.names, "window_start"]
        order_by = ["received_at", "msg_id"]
        self._windows = KeyedTable(
            files.join(checkpoint, "windows"), _WINDOW, window_key, order_by
        )
        self._hours = KeyedTable(
            files.join(checkpoint, "hours"),
            _HOUR_TOTAL,
            _ROUTE_HOUR.names,
            ["batch_id"],
        )

    def __call__(self, windows: DataFrame, batch_id: int) -> int:
        """Update the daily table and return the number of windows for expired dates."""
        is_live = self._warehouse.is_live(windows.sparkSession)
        hour = period_index(F.unix_seconds("window_start"), HOUR)
        new_windows = self._windows.upsert(windows.withColumn("hour", hour), batch_id)
        hourly_df = (
            _read_affected_groups(
                self._windows, new_windows.filter(is_live), _ROUTE_HOUR.names
            )
            .groupBy(*_ROUTE_HOUR.names)
            .agg(
                F.sum("avg_delay_seconds").alias("delay_sum"),
                F.count("*").alias("window_count"),
            )
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        daily_df = (
            _read_affected_groups(
                self._hours, self._hours.upsert(hourly_df, batch_id), ROUTE_DAY_KEY
            )
            .groupBy(*ROUTE_DAY_KEY)
            .agg(
                (F.sum("delay_sum") / F.sum("window_count")).alias("avg_delay_seconds"),
                F.sum("window_count").alias("window_count"),
            )
        )
        with cached(rollups.with_first_route_names(daily_df, self._routes)) as updates:
            live_daily_table(self._warehouse).upsert(updates, ROUTE_DAY_KEY)
        return new_windows.filter(~is_live).count()


def _read_affected_groups(
    table: KeyedTable, updates: DataFrame, keys: list[str]
) -> DataFrame:
    """Read the current rows of the updated groups. The first key, a time column, prunes the scan."""
    periods = [period for (period,) in updates.select(keys[0]).distinct().collect()]
    versions = table.versions(updates.sparkSession).filter(F.col(keys[0]).isin(periods))
    return table.newest(
        lookup_join(versions, updates.select(*keys).distinct(), keys, "left_semi")
    )


def start_daily_upsert(
    spark: SparkSession,
    source: MessageSource,
    routes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    start: StartPosition = "earliest",
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into the daily table from the per-minute topic, counting republished windows once.

    Windows for dates that have expired into the monthly archive are reported as late.
    """
    windows = decode_minute_delays(source.follow(spark, start, checkpoint))
    valid_windows = windows.filter(all_not_null("route_id", "avg_delay_seconds"))
    writer = DailyUpsertWriter(routes, warehouse, checkpoint)
    return runtime.for_each_batch(valid_windows, writer, checkpoint, every)
