"""Data freshness checks: the time since each pipeline stage last produced valid output.

A service can pass a liveness check while producing nothing, so health is derived from the data.
Start troubleshooting at the first stale stage. Only recent rows are read and parsed, so the check
is cheap enough to run every few minutes.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.times import DAY, HOUR, MINUTE, midnight_epoch
from delayline.sources.feed_wire import decode_polls
from delayline.sources.payloads import decode_events, decode_minute_delays

# Maximum allowed lag per stage. A day's data is due in the warehouse two hours after the day ends.
MAX_LAG_SECONDS = {
    "feeds": 2 * MINUTE,
    "event_topic": 3 * MINUTE,
    "minute_topic": 5 * MINUTE,
    "warehouse": DAY + 2 * HOUR,
}
_FEED_KEY = ["feed_id", "feed_type"]


def stage_lags(
    fetches: DataFrame,
    event_messages: DataFrame,
    delay_messages: DataFrame,
    daily: DataFrame,
    now: datetime,
    lookback_seconds: int = HOUR,
    lookback_days: int = 3,
    max_lag_seconds: Mapping[str, int] = MAX_LAG_SECONDS,
) -> DataFrame:
    """Return the valid row count, latest timestamp, lag and health of each stage and feed.

    Messages and ``fetches`` (decoded or binary) are read from ``lookback_seconds`` before ``now``,
    and warehouse dates from ``lookback_days`` before it. Every feed polled in those days is
    expected to produce data. Rows timestamped or received after ``now`` are excluded, so that clock
    skew can't hide a stall and the check can run as of a past time. A stage or feed with no rows
    is unhealthy.
    """
    now_epoch = int(now.timestamp())
    poll_epoch = F.col("poll_epoch")
    start_epoch = now_epoch - lookback_seconds
    is_recent = F.col("received_at").between(
        *(F.timestamp_seconds(F.lit(t)) for t in (start_epoch, now_epoch))
    )
    start_date = now.astimezone(UTC).date() - timedelta(lookback_days)

    recent_fetches = fetches.filter(poll_epoch.between(start_epoch, now_epoch))
    polls = (
        decode_polls(recent_fetches)
        if "body" in recent_fetches.columns
        else recent_fetches
    )
    successful_polls = polls.filter(all_not_null("entity")).select(
        *_FEED_KEY, "poll_epoch"
    )
    expected_feeds = fetches.filter(
        poll_epoch.between(now_epoch - lookback_days * DAY, now_epoch)
    ).select(*_FEED_KEY)
    by_feed = successful_polls.unionByName(expected_feeds, allowMissingColumns=True)
    minute_delays = decode_minute_delays(delay_messages.filter(is_recent))
    recent_daily = daily.filter(F.col("event_date") >= start_date)

    def check_freshness(
        stage: str, df: DataFrame, data_epoch: Column, *keys: str
    ) -> DataFrame:
        valid_epoch = F.when(data_epoch <= now_epoch, data_epoch)
        lag = now_epoch - F.max(valid_epoch)
        return df.groupBy(*keys).agg(
            *(
                F.lit(None).cast("string").alias(key)
                for key in _FEED_KEY
                if key not in keys
            ),
            F.lit(stage).alias("stage"),
            F.count(valid_epoch).alias("row_count"),
            F.timestamp_seconds(F.max(valid_epoch)).alias("current_to"),
            lag.alias("lag_seconds"),
            F.coalesce(lag <= max_lag_seconds[stage], F.lit(False)).alias("is_healthy"),
        )

    checks = [
        check_freshness("feeds", successful_polls, poll_epoch),
        check_freshness("feeds", by_feed, poll_epoch, *_FEED_KEY),
        check_freshness(
            "event_topic", decode_events(event_messages.filter(is_recent)), poll_epoch
        ),
        check_freshness(
            "minute_topic", minute_delays, F.unix_seconds("window_start") + MINUTE
        ),
        check_freshness(
            "warehouse", recent_daily, midnight_epoch(F.col("event_date")) + DAY
        ),
    ]
    metric_cols = ["row_count", "current_to", "lag_seconds", "is_healthy"]
    return reduce(DataFrame.unionByName, checks).select(
        "stage", *_FEED_KEY, *metric_cols
    )
