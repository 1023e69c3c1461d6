"""K-means clustering of routes by their day-of-week delay profile."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null, sum_of
from delayline.plans.history import daily_means
from delayline.schemas import WEEKDAYS
from delayline.sources.scratch import materialize

_ROUTES_PER_TASK = 100_000
_MIN_TASKS = 4


def weekday_profiles(daily_delays: DataFrame) -> DataFrame:
    """Build a mean-centred delay profile for each route with data on all seven days of the week.

    ``mean_delay`` averages the seven weekday means. Each weekday column is its deviation from that.
    """
    weekday_means = [
        F.avg(F.when(F.weekday("event_date") == index, F.col("day_delay"))).alias(day)
        for index, day in enumerate(WEEKDAYS)
    ]
    return (
        daily_delays.groupBy("route_id")
        .agg(*weekday_means)
        .filter(all_not_null(*WEEKDAYS))
        .withColumn("mean_delay", sum_of(map(F.col, WEEKDAYS)) / len(WEEKDAYS))
        .withColumns({day: F.col(day) - F.col("mean_delay") for day in WEEKDAYS})
    )


def _with_cluster_id(profiles: DataFrame, groups: int, seed: int) -> DataFrame:
    distinct_count = profiles.select(*WEEKDAYS).distinct().count()
    if distinct_count < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector(F.array(*WEEKDAYS)))
    # Initial centroids are sampled by row position, so partition and sort for reproducibility.
    num_partitions = max(_MIN_TASKS, math.ceil(distinct_count / _ROUTES_PER_TASK))
    partitioned = vectors.repartition(num_partitions, "route_id").sortWithinPartitions(
        "route_id"
    )
    model = KMeans(k=groups, seed=seed, predictionCol="cluster_id").fit(partitioned)
    return model.transform(vectors).drop("features")


def cluster_routes(
    daily: DataFrame, destination: str, groups: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster routes by weekly profile with k-means, and save each cluster's centroid and size.

    Returns each route with its ``cluster_id`` and ``centre_distance``, the Euclidean distance to
    the centroid.
    """
    profiles = materialize(weekday_profiles(daily_means(daily)), "weekday-profiles")
    clustered = _with_cluster_id(profiles, groups, seed)
    centroids = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("route_count"), *(F.avg(day).alias(day) for day in WEEKDAYS)
    )
    centroids.write.parquet(destination)
    saved_centroids = daily.sparkSession.read.schema(centroids.schema).parquet(
        destination
    )
    centroid_lookup = saved_centroids.select(
        "cluster_id", F.struct(*WEEKDAYS).alias("centre")
    )
    distance = F.sqrt(
        sum_of(F.pow(F.col(day) - F.col("centre")[day], 2) for day in WEEKDAYS)
    )
    return clustered.join(F.broadcast(centroid_lookup), "cluster_id").select(
        "route_id", "mean_delay", "cluster_id", distance.alias("centre_distance")
    )
