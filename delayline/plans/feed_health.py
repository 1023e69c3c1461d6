"""Feed health metrics: failed fetches, empty messages and frozen content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.times import HOUR, period_index, utc_date
from delayline.operators.ordered import Ordering, next_non_null, previous, scan
from delayline.sources.scratch import materialize

_FEED_KEY = ["feed_id", "feed_type"]


def _poll_order() -> Ordering:
    return Ordering(
        _FEED_KEY, ["poll_epoch", "poll_id"], [period_index(F.col("poll_epoch"), HOUR)]
    )


def _fingerprint(entities: Column) -> Column:
    """Hash an entity list, so that lists can be compared without shuffling their contents."""
    normalized_json = F.regexp_replace(
        F.to_json(entities), r'-(?=0\.0[,}])(?<=[a-z]":-)', ""
    )
    return F.unhex(F.sha2(normalized_json, 256))


def daily_health(polls: DataFrame) -> DataFrame:
    """Compute failed, empty and frozen poll counts and the maximum data age per feed and UTC date.

    A poll is frozen if its entities are unchanged since the feed's previous successful poll.
    """
    summaries = polls.select(
        *_FEED_KEY,
        "poll_id",
        "poll_epoch",
        F.try_subtract("poll_epoch", "feed_epoch").alias("age"),
        F.array_size("entity").alias("entities"),
        _fingerprint(F.col("entity")).alias("content"),
    )
    # Materialize because the scan reads its input twice and fingerprints are expensive to compute.
    summaries = materialize(summaries, "poll-summaries")
    is_frozen = (F.col("entities") > 0) & (
        F.col("content") == F.col("previous_content")
    )
    return (
        scan(summaries, _poll_order(), previous_content=previous("content"))
        .groupBy(*_FEED_KEY, utc_date(F.col("poll_epoch")).alias("poll_date"))
        .agg(
            F.count("*").alias("poll_count"),
            F.count_if(F.col("entities").isNull()).alias("failed_count"),
            F.count_if(F.col("entities") == 0).alias("empty_count"),
            F.count_if(is_frozen).alias("frozen_count"),
            F.max("age").alias("max_age_seconds"),
        )
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Find runs of consecutive failed polls by grouping failures on the next successful poll."""
    poll = F.struct("poll_epoch", "poll_id")
    results = polls.select(
        *_FEED_KEY,
        "poll_id",
        "poll_epoch",
        F.when(F.col("entity").isNotNull(), poll).alias("success"),
    )
    return (
        scan(results, _poll_order(), recovery=next_non_null("success"))
        .filter(F.col("success").isNull())
        .groupBy(*_FEED_KEY, "recovery")
        .agg(
            F.min(poll)["poll_id"].alias("first_poll_id"),
            F.min("poll_epoch").alias("first_epoch"),
            F.max("poll_epoch").alias("last_epoch"),
            F.count("*").alias("failed_polls"),
        )
        .withColumn("recovered_epoch", F.col("recovery.poll_epoch"))
        .drop("recovery")
    )
