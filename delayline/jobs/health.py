"""Data freshness check for a live deployment."""

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.times import HOUR
from delayline.plans.freshness import stage_lags
from delayline.sources.scratch import cached
from delayline.sources.topics import MessageSource

log = logging.getLogger(__name__)

_MAX_REPORTED_FEEDS = 20


class StaleDataError(RuntimeError):
    """Raised when a stage or feed has no recent data."""


def check_health(
    feed_blobs: DataFrame,
    event_topic: MessageSource,
    minute_topic: MessageSource,
    daily: DataFrame,
    now: datetime | None = None,
    look_back_seconds: int = HOUR,
) -> None:
    """Log each stage's lag and fail if any stage is stale, so that a scheduler can alert.

    The check also fails if any single feed returns only error pages.
    """
    spark = daily.sparkSession
    now = now or datetime.now(UTC)
    since = now - timedelta(seconds=look_back_seconds)
    messages = (topic.read(spark, since) for topic in (event_topic, minute_topic))
    with cached(
        stage_lags(feed_blobs, *messages, daily, now, look_back_seconds)
    ) as lags:
        stages = lags.filter(~all_not_null("feed_id")).collect()
        stale_feeds = lags.filter(all_not_null("feed_id") & ~F.col("is_healthy"))
        stale_feed_count = stale_feeds.count()
        reported_feeds = stale_feeds.orderBy("feed_id", "feed_type").take(
            _MAX_REPORTED_FEEDS
        )
    for row in stages:
        status = (
            f"{row.lag_seconds} seconds behind" if row.row_count else "nothing recent"
        )
        log.info("%s: %s", row.stage, status)
    failures = [row.stage for row in stages if not row.is_healthy]
    failures += [f"feed {row.feed_id}/{row.feed_type}" for row in reported_feeds]
    if stale_feed_count > len(reported_feeds):
        failures.append(f"{stale_feed_count - len(reported_feeds)} more feeds")
    if failures:
        raise StaleDataError(f"No recent data in: {', '.join(failures)}")
