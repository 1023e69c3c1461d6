"""Windowed route delay aggregations. Each result is appended once, when its window closes.

Partial aggregation runs before the shuffle, so even a heavily skewed route contributes only one
row per task and window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delayline import schemas
from delayline.functions.delays import on_time_rate
from delayline.functions.times import EpochUnit
from delayline.operators.groups import top_per_key
from delayline.plans import rollups
from delayline.plans.events import has_route_delay, with_event_time
from delayline.sources.payloads import decode_events, encode_minute_delays
from delayline.sources.topics import MessageSource, StartPosition, Topic
from delayline.streaming import runtime
from delayline.streaming.runtime import LATENESS, Stream

HOURLY_RANKING = schemas.build_struct(
    hour_start=schemas.TIMESTAMP,
    delay_rank=schemas.INT,
    route_id=schemas.TEXT,
    route_short_name=schemas.TEXT,
    avg_delay_seconds=schemas.DOUBLE,
)


def _watermark_route_events(events: Stream, lateness: str) -> Stream:
    return runtime.watermark_and_filter(
        with_event_time(events), has_route_delay(), lateness
    )


def aggregate_minute_delays(events: Stream, lateness: str = LATENESS) -> Stream:
    """Compute each route's mean delay per minute, dropping late events for closed windows."""
    observed = runtime.observe_late_events(
        _watermark_route_events(events, lateness), "1 minute"
    )
    return rollups.minute_delays(observed)


def start_minute_delays(
    spark: SparkSession,
    source: MessageSource,
    sink: Topic,
    checkpoint: str,
    start: StartPosition = "latest",
    every: str | None = None,
    lateness: str = LATENESS,
    epoch_unit: EpochUnit = "s",
) -> StreamingQuery:
    """Publish each route's mean delay per minute from the raw event topic.

    Each window is published once, when event time advances ``lateness`` past its end. Late events
    for that window are dropped and counted, as are messages without a parseable timestamp.
    """
    decoded = decode_events(source.follow(spark, start, checkpoint), epoch_unit)
    projected = decoded.select("route_id", "delay_seconds", "poll_epoch")
    events = runtime.observe_rejected_rows(projected, F.col("poll_epoch").isNull())
    messages = encode_minute_delays(aggregate_minute_delays(events, lateness))
    return runtime.start(
        spark, sink.stream_writer(messages, checkpoint), checkpoint, every
    )


def start_sliding_delays(
    trip_updates: Stream,
    destination: str,
    checkpoint: str,
    every: str | None = None,
    length: str = "15 minutes",
    step: str = "5 minutes",
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Write each route's delay and on-time rate over sliding windows for use in a dashboard."""
    windows = rollups.aggregate_route_windows(
        runtime.observe_late_events(
            _watermark_route_events(trip_updates, lateness), length, step
        ),
        F.window("event_time", length, step),
        F.max("delay_seconds").alias("max_delay_seconds"),
        on_time_rate(F.col("delay_seconds")).alias("on_time_rate"),
    )
    return runtime.append_to_table(
        windows.drop("window"), destination, checkpoint, every
    )


def start_hourly_ranking(
    trip_updates: Stream,
    routes: DataFrame,
    destination: str,
    checkpoint: str,
    every: str | None = None,
    count: int = 5,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Write the top ``count`` routes by mean delay for each hour, including route names.

    An hourly window closes for all routes in one micro-batch, so batches are ranked independently.
    """

    def write_ranking(batch: DataFrame, batch_id: int) -> None:
        hourly_delays = batch.withColumnRenamed("window_start", "hour_start")
        order_by = [F.desc("avg_delay_seconds"), "route_id"]
        top_routes = top_per_key(
            hourly_delays, ["hour_start"], order_by, count, "delay_rank"
        )
        ranking = rollups.with_first_route_names(top_routes, routes).select(
            *HOURLY_RANKING.names
        )
        runtime.append_batch(ranking, batch_id, destination)

    events = runtime.observe_late_events(
        _watermark_route_events(trip_updates, lateness), "1 hour"
    )
    hourly = rollups.aggregate_route_windows(events, F.window("event_time", "1 hour"))
    return runtime.for_each_batch(
        hourly, write_ranking, checkpoint, every, [destination]
    )


def detect_delay_alerts(
    minute_delays: DataFrame, threshold: float, run_minutes: int
) -> DataFrame:
    """Return one alert per episode of at least ``run_minutes`` consecutive minutes over threshold.

    Each episode matches exactly one sliding window of ``run_minutes`` + 1 minutes in which every
    minute but the first exceeds the threshold. That window closes with its last minute, so no
    custom state is needed.
    """
    breaches = minute_delays.filter(F.col("avg_delay_seconds") > threshold)
    sliding_window = F.window("window", f"{run_minutes + 1} minutes", "1 minute")
    return (
        breaches.select(
            sliding_window.alias("span"),
            "route_id",
            "window_start",
            "avg_delay_seconds",
        )
        .groupBy("span", "route_id")
        .agg(
            F.count("*").alias("bad_minutes"),
            F.min("window_start").alias("episode_start"),
            F.max("avg_delay_seconds").alias("peak_delay_seconds"),
        )
        .filter(F.col("bad_minutes") == run_minutes)
        .filter(F.col("episode_start") > F.col("span.start"))
        .select(
            "route_id",
            "episode_start",
            F.col("span.end").alias("raised_at"),
            "peak_delay_seconds",
        )
    )


def start_alerts(
    trip_updates: Stream,
    destination: str,
    checkpoint: str,
    every: str | None = None,
    threshold: float = 300,
    run_minutes: int = 3,
    lateness: str = LATENESS,
) -> StreamingQuery:
    """Write an alert once a route's mean delay stays above ``threshold`` for ``run_minutes``."""
    alerts = detect_delay_alerts(
        aggregate_minute_delays(trip_updates, lateness), threshold, run_minutes
    )
    return runtime.append_to_table(alerts, destination, checkpoint, every)
