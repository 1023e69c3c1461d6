"""Replay archived events through the per-minute aggregation to measure the impact of restarts."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import sum_of
from delayline.sources import files
from delayline.sources.tables import stream_parquet
from delayline.streaming import runtime
from delayline.streaming.route_windows import aggregate_minute_delays

log = logging.getLogger(__name__)


def replay_with_restarts(
    trip_updates: DataFrame, work_dir: str, restart_times: Sequence[datetime]
) -> DataFrame:
    """Run the minute stream once per arrival-time interval and return the windows with ``run_no``.

    All runs share one checkpoint and one sink under ``work_dir``. Open windows are restored after
    a restart, and late events for closed windows are dropped and reported.
    """
    spark = trip_updates.sparkSession
    source, sink, checkpoint = (
        files.join(work_dir, name) for name in ("inbox", "sink", "checkpoint")
    )
    after_restart_flags = [
        (F.col("received_at") >= ts).cast("int") for ts in restart_times
    ]
    event_run_no = sum_of([F.lit(1), *after_restart_flags])
    for run_no in range(1, len(restart_times) + 2):
        run_events = trip_updates.filter(event_run_no == run_no)
        run_input = run_events.select("route_id", "delay_seconds", "poll_epoch")
        run_input.write.mode("append").parquet(source)
        minute_delays = aggregate_minute_delays(
            stream_parquet(spark, source, run_input.schema)
        )
        run_output = minute_delays.drop("window").withColumn("run_no", F.lit(run_no))
        report = runtime.await_stream(
            runtime.append_to_table(run_output, sink, checkpoint, every=None)
        )
        log.info("Run %d dropped %d late rows.", run_no, report.late_rows)
    return spark.read.parquet(sink)
