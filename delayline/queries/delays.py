"""Exact and sketch-based queries on the distribution of event-level delays."""

from pyspark.sql import DataFrame, SparkSession

from delayline.jobs.derived import sketch_activity
from delayline.plans import distributions, sketches
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import read_table, read_tables


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delay percentiles per route and day.

    An acceptable mean can hide a long tail. Percentiles use the nearest-rank method, so each is an
    observed delay.
    """
    return distributions.daily_percentiles(read_table(spark, data_dir, "trip_updates"))


def worst_stops_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most delayed stops on each route.

    They show where on a route to intervene. Stops missing from the timetable are kept with a null
    name.
    """
    return distributions.most_delayed_stops(
        *read_tables(spark, data_dir, "trip_updates", "stops")
    )


def geo_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay by map cell and hour of day.

    Cells are 0.01 degrees wide, and each event uses the coordinates of its stop.
    """
    return distributions.delay_heatmap(
        *read_tables(spark, data_dir, "trip_updates", "stops")
    )


def route_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 100 events per route, with weights.

    The sample is small enough for a notebook but still covers low-volume routes; ``sample_weight``
    restores their true proportions.
    """
    return distributions.stratified_sample(read_table(spark, data_dir, "trip_updates"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles per route and hour of day.

    Each group keeps a small sketch, so the whole archive is processed in one pass. The rank error
    is at most 0.1%.
    """
    return sketches.hourly_quantiles(read_table(spark, data_dir, "trip_updates"))


def approx_active_trips_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting trips and stops, per day and trailing week.

    A drop indicates a partial feed outage. Weekly counts are merged from stored daily sketches.
    """
    events = read_table(spark, data_dir, "trip_updates")
    return sketch_activity(events, scratch_path(spark, "activity"))


def approx_heavy_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.5% of a day's late events.

    Fixing these heavy hitters has the most impact. They are found with a fixed-size sketch per day.
    """
    return sketches.frequent_late_routes(read_table(spark, data_dir, "trip_updates"))
