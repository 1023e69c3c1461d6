"""Queries that run a streaming job to completion, processing a table as a single backlog."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from delayline import schemas
from delayline.queries import defaults
from delayline.queries.places import open_archive, scratch_topic, scratch_warehouse
from delayline.sources.partitioned import PartitionedTable
from delayline.sources.payloads import decode_events
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import read_table, stream_table
from delayline.streaming import changes, landing, route_windows, trips, upserts
from delayline.streaming.restarts import replay_with_restarts
from delayline.streaming.runtime import await_stream


def _run_job(
    spark: SparkSession, start: Callable[..., StreamingQuery], *inputs: object
) -> str:
    """Run ``start(*inputs, output_path, checkpoint)`` to completion and return the output path."""
    output_path = scratch_path(spark, "output")
    await_stream(start(*inputs, output_path, scratch_path(spark, "checkpoint")))
    return output_path


def _stream_trip_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "trip_updates")


def _run_ingest_job(
    start: Callable[..., StreamingQuery], polls: DataFrame
) -> DataFrame:
    """Run an ingest job and return the decoded events from its output topic."""
    spark = polls.sparkSession
    topic = scratch_topic(spark)
    await_stream(start(polls, topic, scratch_path(spark, "checkpoint")))
    return decode_events(topic.read(spark)).drop(
        *schemas.MESSAGE.names, "is_broken", "event_time"
    )


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream decoded polls of both feed types and publish their events.

    The checkpoint tracks processed polls, so a restart neither skips nor reprocesses any.
    """
    return _run_ingest_job(
        landing.start_ingest, stream_table(spark, data_dir, "feed_polls")
    )


def stream_ingest_binary_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream binary feed messages of both feed types and publish their events.

    This is the first job in a live deployment. The only component needed outside Spark is a poller
    that saves each response.
    """
    return _run_ingest_job(
        landing.start_binary_ingest, stream_table(spark, data_dir, "feed_blobs")
    )


def route_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each route's mean delay for every closed one-minute window of the raw event topic.

    A window closes once any event is seen 30 seconds past its end, so the latest window stays
    open. Malformed messages are counted and skipped.
    """
    source = open_archive(data_dir, "event_messages")
    sink = scratch_topic(spark)
    checkpoint = scratch_path(spark, "checkpoint")
    await_stream(
        route_windows.start_minute_delays(
            spark, source, sink, checkpoint, start="earliest"
        )
    )
    return spark.read.schema(schemas.MINUTE_DELAY).json(sink.path)


def stream_restart_late_events(
    spark: SparkSession, data_dir: str, stop_at: datetime = defaults.RESTART_AT
) -> DataFrame:
    """Compute per-minute delays with a stream that stops once and resumes from its checkpoint.

    This shows the effect of a restart at ``stop_at``: open windows are restored, and late events
    for closed windows are dropped. ``run_no`` identifies the run that published each window.
    """
    events = read_table(spark, data_dir, "trip_updates")
    return replay_with_restarts(events, scratch_path(spark, "restart"), [stop_at])


def stream_split_event_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each raw message to the table for its event type, or to quarantine.

    Downstream jobs can then read typed, date-partitioned Parquet instead of parsing JSON. Returns
    every message with its ``outcome``.
    """
    source = open_archive(data_dir, "event_messages")
    return landing.read_landed_messages(
        spark, _run_job(spark, landing.start_landing, spark, source)
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events that were resent or stored twice.

    Duplicates would be double-counted in every mean. Events are duplicates if they have the same
    content and poll, regardless of message id.
    """
    events_path = _run_job(
        spark, landing.start_deduplication, _stream_trip_updates(spark, data_dir)
    )
    return PartitionedTable(events_path, landing.DISTINCT_EVENT).read(spark)


def stream_prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit only the predictions that change a stop's delay.

    A feed resends every upcoming stop twice a minute, but passenger displays only need changes.
    Each row includes the previous delay.
    """
    start = partial(changes.start_prediction_changes, flush=True)
    changelog_path = _run_job(spark, start, _stream_trip_updates(spark, data_dir))
    return PartitionedTable(changelog_path, changes.CHANGE).read(spark)


def stream_sliding_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's delay and on-time rate over 15-minute windows sliding every 5 minutes.

    Overlapping windows smooth out per-minute values, which are too noisy for a control-room display.
    """
    windows_path = _run_job(
        spark, route_windows.start_sliding_delays, _stream_trip_updates(spark, data_dir)
    )
    return spark.read.parquet(windows_path).select(
        "window_start",
        "window_end",
        "route_id",
        "event_count",
        "avg_delay_seconds",
        "max_delay_seconds",
        "on_time_rate",
    )


def stream_hourly_worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the five most delayed routes as each hourly window closes.

    The ranking helps dispatchers prioritise. Ties are broken by route id.
    """
    routes = read_table(spark, data_dir, "routes")
    rankings_path = _run_job(
        spark,
        route_windows.start_hourly_ranking,
        _stream_trip_updates(spark, data_dir),
        routes,
    )
    return PartitionedTable(rankings_path, route_windows.HOURLY_RANKING).read(spark)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a route's delay exceeds five minutes for three consecutive minutes.

    Requiring three minutes filters out transient spikes. A long disruption triggers only one alert.
    """
    return spark.read.parquet(
        _run_job(
            spark, route_windows.start_alerts, _stream_trip_updates(spark, data_dir)
        )
    )


def stream_trip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each trip run as a session that closes after ten minutes of inactivity.

    Feeds do not signal the end of a trip, so it is inferred from inactivity. Open sessions are not
    emitted.
    """
    return spark.read.parquet(
        _run_job(
            spark, trips.start_trip_sessions, _stream_trip_updates(spark, data_dir)
        )
    )


def stream_departure_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest predicted delay for each trip and stop.

    The resulting table backs stop displays. A late-arriving prediction never overwrites a more
    recent one.
    """
    board_path = _run_job(
        spark, upserts.start_departure_board, _stream_trip_updates(spark, data_dir)
    )
    return upserts.read_departure_board(spark, board_path)


def stream_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily means and their window counts from the per-minute delay topic.

    Reports can then include the current day before the nightly job has run. If a window is
    republished, its latest message is used.
    """
    source = open_archive(data_dir, "delay_messages")
    routes = read_table(spark, data_dir, "routes")
    warehouse = scratch_warehouse(spark)
    checkpoint = scratch_path(spark, "checkpoint")
    await_stream(
        upserts.start_daily_upsert(spark, source, routes, warehouse, checkpoint)
    )
    return upserts.live_daily_table(warehouse).read(spark)


def stream_positions_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live position to its trip's current stop predictions, for a delay map.

    The two feeds are polled at different times, so the join matches predictions made in the 30
    seconds up to the position.
    """
    positions = stream_table(spark, data_dir, "vehicle_positions")
    joined_path = _run_job(
        spark,
        trips.start_position_predictions,
        positions,
        _stream_trip_updates(spark, data_dir),
    )
    return PartitionedTable(joined_path, trips.POSITION_PREDICTION).read(spark)
