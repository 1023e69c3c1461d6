"""Tables derived from the event archive.

Each job overwrites the ``run_date`` partition, or every date in its input if none is given.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.times import DAY, SERVICE_DAY_START, utc_date
from delayline.plans import sketches, tracks, visits
from delayline.plans.events import filter_by_poll_time
from delayline.sources.partitioned import write_partitions
from delayline.sources.scratch import materialize


def build_arrivals(
    trip_updates: DataFrame,
    stop_times: DataFrame,
    destination: str,
    run_date: date | None = None,
) -> DataFrame:
    """Write scheduled and observed stop arrivals, partitioned by service date; return the table."""
    events = filter_by_poll_time(trip_updates, run_date, start=SERVICE_DAY_START)
    arrivals = visits.arrival_timestamps(
        visits.with_arrival_times(visits.stop_visits(events), stop_times)
    )
    return write_partitions(arrivals, destination, "service_date").read(
        arrivals.sparkSession
    )


def clean_tracks(
    vehicle_positions: DataFrame,
    destination: str,
    quarantine: str,
    run_date: date | None = None,
) -> DataFrame:
    """Write valid positions as tracks and quarantine the rest; return all with their ``verdict``.

    A single-date run also reads the previous and next day, since spike detection depends on
    neighbouring positions.
    """
    with_context = tracks.classify_positions(
        filter_by_poll_time(vehicle_positions, run_date, start=-DAY, days=3)
    )
    in_range = filter_by_poll_time(with_context, run_date).withColumn(
        "event_date", utc_date(F.col("poll_epoch"))
    )
    classified = materialize(in_range, "judged-positions")
    is_valid = F.col("verdict") == "ok"
    write_partitions(
        classified.filter(is_valid).drop("verdict"), destination, "event_date"
    )
    write_partitions(classified.filter(~is_valid), quarantine, "event_date")
    return classified


def sketch_activity(
    trip_updates: DataFrame, destination: str, run_date: date | None = None
) -> DataFrame:
    """Write daily sketches of trips and stops; return activity metrics for all stored dates.

    Weekly metrics are computed from the stored sketches alone, so a daily run needs only that
    day's events.
    """
    daily_sketches = sketches.daily_activity_sketches(
        filter_by_poll_time(trip_updates, run_date)
    )
    sketch_table = write_partitions(daily_sketches, destination, "event_date")
    return sketches.weekly_activity(sketch_table.read(daily_sketches.sparkSession))
