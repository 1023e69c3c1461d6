"""Queries on vehicle positions and movement."""

from pyspark.sql import DataFrame, SparkSession

from delayline.jobs.derived import clean_tracks
from delayline.jobs.ingest import publish_position_delays
from delayline.plans import tracks
from delayline.plans.shapes import route_shapes
from delayline.plans.trip_matching import match_trips
from delayline.queries.places import scratch_topic, export_timetable_csv
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import read_table, read_tables


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_positions")


def clean_vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid positions as tracks and return the validation result for every position.

    Positions with a missing trip id or invalid coordinates, duplicates within a poll and GPS spikes
    go to a quarantine table.
    """
    output_paths = scratch_path(spark, "tracks"), scratch_path(spark, "quarantine")
    classified_positions = clean_tracks(_read_positions(spark, data_dir), *output_paths)
    return classified_positions.select("msg_id", "trip_id", "poll_epoch", "verdict")


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and speed of each trip run.

    Both are derived from consecutive positions, since reported speeds are unreliable.
    """
    return tracks.run_distances(_read_positions(spark, data_dir))


def position_nearest_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest stop within 200 metres of each position.

    This maps positions to the network without relying on trip ids. The search is exact at all
    latitudes and longitudes.
    """
    return tracks.nearest_stops(
        _read_positions(spark, data_dir), read_table(spark, data_dir, "stops")
    )


def position_latest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the trip's latest reported delay as of each position.

    Use it to colour archived tracks by delay. Reports more than five minutes old are ignored.
    """
    events = read_table(spark, data_dir, "trip_updates")
    return tracks.latest_delays(_read_positions(spark, data_dir), events)


def delays_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stop delays from vehicle positions and publish them as delay events.

    Feeds that have positions but no predictions would otherwise be missing from every delay report.
    A vehicle is considered to be at a stop while within 50 metres of it.
    """
    timetable_dir = export_timetable_csv(
        spark, data_dir, "stop_times", "stops", "trips"
    )
    positions = _read_positions(spark, data_dir)
    topic = scratch_topic(spark)
    return publish_position_delays(positions, timetable_dir, topic, multi_line=True)


def vehicle_standstills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when vehicles were stationary for at least two minutes.

    Standstills reveal blockages and long dwell times. Movements of up to 30 metres count as GPS noise.
    """
    return tracks.find_standstills(_read_positions(spark, data_dir))


def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vehicle speed by grid cell and hour of day.

    Low speeds indicate congestion. The exact median is included because stationary vehicles skew
    the mean downwards.
    """
    return tracks.speed_by_cell_and_hour(_read_positions(spark, data_dir))


def infer_route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's shapes as polylines from vehicle positions.

    Delays can then be drawn along streets even though the timetable has no shapes. There is one
    shape per direction and destination.
    """
    return route_shapes(
        _read_positions(spark, data_dir), read_table(spark, data_dir, "trips")
    )


def recover_missing_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the most likely scheduled trip for each position without a trip id.

    These positions would otherwise be excluded from all trip-level analysis. They are matched
    against gaps in other tracks first, then against the timetable.
    """
    timetable = read_tables(
        spark, data_dir, "trips", "stop_times", "stops", "calendars"
    )
    return match_trips(_read_positions(spark, data_dir), *timetable)
