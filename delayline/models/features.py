"""Features shared by the models of trip runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.times import HOUR, is_weekend, service_date, utc_hour
from delayline.operators.joins import lookup_join

# Larger delays are clock or date errors, and these outliers would dominate any fit.
MAX_DELAY = HOUR

# First and last UTC hour of each peak.
PEAK_HOURS = {"morning_peak": (7, 9), "evening_peak": (16, 18)}

# Target encoding levels, from coarse to fine, with their smoothing weights: the number of runs at
# which a level's own mean has the same weight as its parent level's.
TARGET_ENCODING_LEVELS = {"route_key": 3, "trip_id": 5}


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with an absolute delay of at most ``MAX_DELAY`` for training."""
    return events.filter(F.col("delay_seconds").between(-MAX_DELAY, MAX_DELAY))


def calendar_features(epoch: Column) -> dict[str, Column]:
    """Return 0/1 indicator columns for each peak period and for the weekend."""
    conditions = {
        name: utc_hour(epoch).between(*hours) for name, hours in PEAK_HOURS.items()
    }
    conditions["weekend"] = is_weekend(service_date(epoch))
    return {name: condition.cast("double") for name, condition in conditions.items()}


def compute_target_stats(runs: DataFrame, target: Column) -> DataFrame:
    """Compute the run count (``runs``) and target sum (``total``) per route and per trip."""
    return runs.groupingSets(
        [[level] for level in TARGET_ENCODING_LEVELS], *TARGET_ENCODING_LEVELS
    ).agg(F.count("*").alias("runs"), F.sum(target).alias("total"))


def with_target_encoding(
    runs: DataFrame,
    target_stats: DataFrame,
    global_mean: float,
    own_target: Column | None = None,
) -> DataFrame:
    """Add ``<level>_record``: the target mean at each level, smoothed towards its parent level.

    An unseen trip falls back to its route and an unseen route to ``global_mean``. For training
    runs, pass ``own_target`` to apply leave-one-out encoding and avoid target leakage.
    """
    prior_mean = F.lit(global_mean)
    for level, prior_weight in TARGET_ENCODING_LEVELS.items():
        count, total = F.col("runs"), F.col("total")
        if own_target is not None:
            count, total = count - 1, total - own_target
        smoothed_mean = F.coalesce(
            (total + prior_weight * prior_mean) / (count + prior_weight), prior_mean
        )
        runs = (
            lookup_join(runs, target_stats.select(level, "runs", "total"), [level])
            .withColumn(f"{level}_record", smoothed_mean)
            .drop("runs", "total")
        )
        prior_mean = F.col(f"{level}_record")
    return runs
