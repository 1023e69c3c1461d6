"""Delay propagation between trips, through passenger transfers and shared vehicles."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.delays import ON_TIME_SECONDS
from delayline.operators.joins import lookup_join, tiled_join
from delayline.operators.ordered import (
    Ordering,
    apply_by_group_size,
    previous,
    scan,
    sum_before,
    task_rows,
)
from delayline.plans.timetable import first_record_per_key
from delayline.sources.scratch import materialize

# Up to this many visits per stop-day, a self-join is cheaper than shuffling each visit to its spans.
_MAX_PAIRWISE_VISITS = 500
# Onward visits are aggregated into spans of one second and spans of this many seconds.
_SPAN_SECONDS = 30
_STOP_DAY_KEY = ["stop_id", "service_date"]
_ROUTE_TIME_COLUMNS = ["route_id", "scheduled", "observed"]
_VISIT_COLUMNS = [*_STOP_DAY_KEY, *_ROUTE_TIME_COLUMNS]
_SPAN_KEY = [*_STOP_DAY_KEY, "to_route_id", "length", "start"]
_ROUTE_PAIR_KEY = ["stop_id", "from_route_id", "to_route_id"]


def count_transfers(
    timed_visits: DataFrame, min_seconds: int = 60, max_seconds: int = 900
) -> DataFrame:
    """Count planned and missed connections for each stop and pair of routes.

    A connection has a scheduled transfer time of ``min_seconds`` to ``max_seconds``, and is missed
    if the observed time is below ``min_seconds``. Small stop-days use a self-join, which takes one
    shuffle. That join is quadratic in the visits, so large stop-days are counted by time span.
    """
    visits = materialize(
        timed_visits.filter(all_not_null("scheduled")).select(*_VISIT_COLUMNS), "visits"
    )
    is_large = F.col("count") > min(_MAX_PAIRWISE_VISITS, task_rows(visits))
    large_keys = materialize(
        visits.groupBy(*_STOP_DAY_KEY).count().filter(is_large), "busy-days"
    )
    small_groups, large_groups = (
        lookup_join(visits, large_keys, _STOP_DAY_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return (
        _count_transfers_pairwise(small_groups, min_seconds, max_seconds)
        .unionByName(_count_transfers_by_span(large_groups, min_seconds, max_seconds))
        .groupBy(*_ROUTE_PAIR_KEY)
        .agg(
            F.sum("connections").alias("connection_count"),
            F.sum("missed").alias("missed_count"),
        )
    )


def _count_transfers_pairwise(
    visits: DataFrame, min_seconds: int, max_seconds: int
) -> DataFrame:
    """Return partial ``connections`` and ``missed`` counts, with one row per connection."""
    # The two sides differ only in column names, so Spark reuses one shuffle for both.
    feeders, onward_visits = (
        visits.withColumnsRenamed(
            {name: f"{side}_{name}" for name in _ROUTE_TIME_COLUMNS}
        )
        for side in ("from", "to")
    )
    is_missed = F.col("to_observed") < F.col("from_observed") + min_seconds
    return (
        tiled_join(feeders, onward_visits, _STOP_DAY_KEY)
        .filter(
            (F.col("to_scheduled") - F.col("from_scheduled")).between(
                min_seconds, max_seconds
            )
        )
        .filter(F.col("from_route_id") != F.col("to_route_id"))
        .select(
            *_ROUTE_PAIR_KEY,
            F.lit(1).alias("connections"),
            F.when(is_missed, 1).otherwise(0).alias("missed"),
        )
    )


def _count_transfers_by_span(
    visits: DataFrame, min_seconds: int, max_seconds: int
) -> DataFrame:
    """Return partial ``connections`` and ``missed`` counts without a pairwise join.

    Each route's visits are aggregated into spans of scheduled time, so a feeder joins to fewer than
    a hundred spans per route regardless of the visit count. Usually a span's connections are all
    made or all missed; otherwise a running count gives the number missed.
    """
    visit_counts = materialize(visits.groupBy(*_VISIT_COLUMNS).count(), "stop-calls")
    exploded_visits = visit_counts.withColumn(
        "length", F.explode(F.lit([1, _SPAN_SECONDS]))
    )
    onward_visits = exploded_visits.withColumnRenamed(
        "route_id", "to_route_id"
    ).withColumn("start", F.col("scheduled") - F.col("scheduled") % F.col("length"))
    ready_time = F.col("observed") + min_seconds
    connections = F.col("count") * F.col("visits")
    is_partly_missed = (ready_time > F.col("earliest")) & (
        ready_time <= F.col("latest")
    )
    split_point = F.when(
        is_partly_missed, F.struct(*_SPAN_KEY, ready_time.alias("time"))
    ).alias("split")
    span_matches = materialize(
        _join_feeders_to_spans(exploded_visits, onward_visits, min_seconds, max_seconds)
        .groupBy(*_ROUTE_PAIR_KEY, split_point)
        .agg(
            F.sum("count").alias("feeders"),
            F.sum(connections).alias("connections"),
            F.sum(F.when(ready_time > F.col("latest"), connections).otherwise(0)).alias(
                "missed"
            ),
        ),
        "meetings",
    )
    counts = span_matches.unionByName(
        _count_missed_within_spans(span_matches, onward_visits),
        allowMissingColumns=True,
    )
    return counts.select(*_ROUTE_PAIR_KEY, "connections", "missed")


def _join_feeders_to_spans(
    visits: DataFrame, onward_visits: DataFrame, min_seconds: int, max_seconds: int
) -> DataFrame:
    """Join each visit to the spans of other routes that cover its transfer window.

    The window is covered by the long spans it fully contains, plus one-second spans at both ends.
    """
    spans = onward_visits.groupBy(*_SPAN_KEY).agg(
        F.sum("count").alias("visits"),
        F.min("observed").alias("earliest"),
        F.max("observed").alias("latest"),
    )
    start, length = F.col("start"), F.col("length")
    window_start, window_end = (
        F.col("scheduled") + offset for offset in (min_seconds, max_seconds)
    )

    def to_band(time: Column) -> Column:
        return F.floor(time / (length * _SPAN_SECONDS))

    def is_within_window(span_start: Column, seconds: Column | int) -> Column:
        return (span_start >= window_start) & (span_start + seconds - 1 <= window_end)

    boundary_bands = F.array_distinct(
        F.array(to_band(window_start), to_band(window_end))
    )
    bands = F.when(length == 1, boundary_bands).otherwise(
        F.sequence(to_band(window_start), to_band(window_end))
    )
    feeders = visits.withColumns(
        {"from_route_id": F.col("route_id"), "band": F.explode(bands)}
    )
    is_covered = (length == 1) & is_within_window(
        start - start % _SPAN_SECONDS, _SPAN_SECONDS
    )
    return (
        tiled_join(
            feeders,
            spans.withColumn("band", to_band(start)),
            [*_STOP_DAY_KEY, "length", "band"],
        )
        .filter(is_within_window(start, length) & ~is_covered)
        .filter(F.col("from_route_id") != F.col("to_route_id"))
    )


def _count_missed_within_spans(
    span_matches: DataFrame, onward_visits: DataFrame
) -> DataFrame:
    """Count the departures before each feeder's ready time in partly missed spans."""
    probes = span_matches.filter(all_not_null("split")).select(
        "split.*", "from_route_id", "feeders", F.lit(0).alias("count")
    )
    matched_visits = lookup_join(
        onward_visits, probes.select(*_SPAN_KEY).distinct(), _SPAN_KEY, "left_semi"
    )
    departures = matched_visits.select(
        *_SPAN_KEY, F.col("observed").alias("time"), "count"
    )
    timeline = probes.unionByName(departures, allowMissingColumns=True)
    # Probe rows have a count of 0, so they sort before departures in the same second.
    order = Ordering(_SPAN_KEY, ["time", "count"], [F.col("time")])
    return (
        apply_by_group_size(timeline, order, partial(scan, gone=sum_before("count")))
        .filter(all_not_null("feeders"))
        .select(*_ROUTE_PAIR_KEY, (F.col("gone") * F.col("feeders")).alias("missed"))
    )


def knock_on_delays(
    runs: DataFrame, trips: DataFrame, threshold: float = ON_TIME_SECONDS
) -> DataFrame:
    """Return each run in a vehicle block with the trip where its starting delay originated.

    A run inherits its delay if it starts late and the vehicle's previous run ended late.
    """
    trip_blocks = first_record_per_key(trips, "trip_id", "block_id").filter(
        all_not_null("block_id")
    )
    duties = materialize(runs.join(trip_blocks, "trip_id"), "block-runs")
    vehicle_day_key = ["block_id", "service_date"]
    order = Ordering(
        vehicle_day_key, ["first_epoch", "trip_id"], [F.col("first_epoch")]
    )
    return apply_by_group_size(
        duties, order, partial(_trace_delay_origins, threshold=threshold)
    )


def _trace_delay_origins(
    duties: DataFrame, order: Ordering, threshold: float
) -> DataFrame:
    inherits_delay = (F.col("previous_end_delay") > threshold) & (
        F.col("start_delay") > threshold
    )
    lag_columns = {
        "previous_trip_id": previous("trip_id"),
        "previous_end_delay": previous("end_delay"),
    }
    flagged_runs = (
        scan(duties, order, **lag_columns)
        .withColumn("is_knock_on", F.coalesce(inherits_delay, F.lit(False)))
        .withColumn("fresh_start", F.when(~F.col("is_knock_on"), F.col("trip_id")))
    )
    return scan(flagged_runs, order, last_fresh_start=previous("fresh_start")).select(
        "service_date",
        "trip_id",
        "block_id",
        "start_delay",
        "end_delay",
        "previous_trip_id",
        "is_knock_on",
        F.coalesce("fresh_start", "last_fresh_start").alias("origin_trip_id"),
    )
