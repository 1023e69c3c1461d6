"""Stop network analysis: connected components, centrality, delay hotspots and reachability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import all_not_null
from delayline.functions.delays import ON_TIME_SECONDS
from delayline.functions.times import timetable_seconds
from delayline.operators.components import connected_components
from delayline.operators.joins import lookup_join
from delayline.operators.journeys import earliest_arrivals
from delayline.operators.pagerank import pagerank
from delayline.operators.spatial import with_cluster
from delayline.plans.events import mean_stop_delays
from delayline.plans.timetable import valid_calls, stop_locations, with_next_call
from delayline.sources.scratch import materialize

# Node id prefixes. Stops and trips share one graph, and their ids may collide.
_STOP, _TRIP = "s", "t"


def find_network_components(stop_times: DataFrame) -> DataFrame:
    """Assign each stop to its connected component, identified by the component's lowest stop id.

    The graph is bipartite: each call adds one edge between a stop and a trip.
    """
    edges = stop_times.filter(all_not_null("trip_id", "stop_id")).select(
        F.concat(F.lit(_STOP), "stop_id").alias("src"),
        F.concat(F.lit(_TRIP), "trip_id").alias("dst"),
    )
    node = F.col("node")
    node_components = connected_components(edges).withColumn(
        "stop_id", F.when(node.startswith(_STOP), F.substr(node, F.lit(len(_STOP) + 1)))
    )
    networks = node_components.groupBy("component").agg(
        F.min("stop_id").alias("network_id"),
        F.count("stop_id").alias("stop_count"),
        F.count_if(F.col("stop_id").isNull()).alias("trip_count"),
    )
    stops = node_components.filter(all_not_null("stop_id"))
    return lookup_join(stops, networks, ["component"]).drop("node", "component")


def find_delay_hotspots(
    events: DataFrame,
    stops: DataFrame,
    radius_m: float = 500.0,
    threshold: float = ON_TIME_SECONDS,
) -> DataFrame:
    """Cluster late stops by transitively linking those within ``radius_m`` of each other."""
    late_stops = mean_stop_delays(events).filter(F.col("avg_delay_seconds") > threshold)
    late_locations = materialize(
        late_stops.join(stop_locations(stops), "stop_id"), "late-stops"
    )
    clustered = with_cluster(late_locations, radius_m)
    clusters = clustered.groupBy("cluster").agg(
        F.min("stop_id").alias("hotspot_id"), F.count("*").alias("hotspot_size")
    )
    return lookup_join(clustered, clusters, ["cluster"]).select(
        "stop_id", "avg_delay_seconds", "hotspot_id", "hotspot_size"
    )


def stop_importance(
    stop_times: DataFrame, events: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return each stop's mean delay and its PageRank in the graph of consecutive timetable stops."""
    nodes = valid_calls(stop_times).select(F.col("stop_id").alias("node")).distinct()
    edges = (
        with_next_call(valid_calls(stop_times), "stop_id")
        .filter(F.col("stop_id") != F.col("next.stop_id"))
        .groupBy(F.col("stop_id").alias("src"), F.col("next.stop_id").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    scores = pagerank(nodes, edges, iterations).toDF("stop_id", "importance")
    return scores.join(mean_stop_delays(events), "stop_id", "left")


def earliest_arrivals_from_stations(
    stops: DataFrame,
    active_trips: DataFrame,
    stop_times: DataFrame,
    departure_seconds: int,
) -> DataFrame:
    """Compute the earliest arrival at each stop from any station platform, using ``active_trips``."""
    timed_calls = valid_calls(stop_times).select(
        "trip_id",
        "stop_id",
        "stop_sequence",
        "line_no",
        timetable_seconds(F.col("arrival_time")).alias("arrives"),
        timetable_seconds(F.col("departure_time")).alias("departs"),
    )
    active_calls = lookup_join(
        timed_calls.filter(all_not_null("arrives", "departs")),
        active_trips,
        ["trip_id"],
        "left_semi",
    )
    hops = (
        with_next_call(active_calls, "stop_id", "arrives")
        .withColumns(
            {"next_stop_id": F.col("next.stop_id"), "arrives": F.col("next.arrives")}
        )
        .filter(F.col("arrives") >= F.col("departs"))
    )
    platforms = stops.filter(all_not_null("stop_id", "parent_station")).select(
        "stop_id", F.lit(departure_seconds).alias("arrival_seconds")
    )
    return earliest_arrivals(hops, platforms)
