"""Graph queries on the stop network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delayline.functions.times import HOUR
from delayline.plans import network
from delayline.plans.timetable import running_trips
from delayline.queries import defaults
from delayline.sources.tables import read_table, read_tables


def stop_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the stop network and their sizes.

    Delay can't propagate between components, and a very small one often indicates a route with
    incorrect stop ids.
    """
    return network.find_network_components(read_table(spark, data_dir, "stop_times"))


def delay_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster delayed stops that are within 500 metres of one another.

    Many delayed stops close together suggest a local traffic problem rather than a single route.
    """
    return network.find_delay_hotspots(
        *read_tables(spark, data_dir, "trip_updates", "stops")
    )


def stop_importance_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's centrality alongside its delay.

    Delay at a central stop affects the most journeys. Centrality is PageRank over the timetable's
    stop-to-stop edges.
    """
    return network.stop_importance(
        *read_tables(spark, data_dir, "stop_times", "trip_updates")
    )


def earliest_arrival_from_stations(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.WORKDAY,
    leave_seconds: int = 7 * HOUR,
) -> DataFrame:
    """Compute the earliest arrival at each stop when leaving any station at a given time.

    This measures accessibility according to the timetable. Unlimited transfers are allowed, but
    walking between stops is not.
    """
    stops, stop_times = read_tables(spark, data_dir, "stops", "stop_times")
    active_trips = running_trips(
        *read_tables(spark, data_dir, "trips", "calendars"), day, day
    )
    return network.earliest_arrivals_from_stations(
        stops, active_trips, stop_times, leave_seconds
    )
