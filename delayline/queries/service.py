"""Queries on scheduled and observed transit service."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from delayline.functions.times import SERVICE_DAY_START
from delayline.jobs.derived import build_arrivals
from delayline.plans import call_delays, headways, knock_on, segments, timetable, visits
from delayline.plans.events import filter_by_poll_time
from delayline.plans.runs import trip_runs
from delayline.queries import defaults
from delayline.sources.scratch import scratch_path
from delayline.sources.tables import read_table, read_tables


def _load_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.stop_visits(read_table(spark, data_dir, "trip_updates"))


def _load_timed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.with_arrival_times(
        _load_visits(spark, data_dir), read_table(spark, data_dir, "stop_times")
    )


def _load_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = read_table(spark, data_dir, "trips")
    return headways.stop_passes(_load_timed_visits(spark, data_dir), trips)


def complete_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stop time in seconds, interpolating missing values.

    Many timetables only provide times for major stops. ``time_source`` indicates whether a time
    was provided, interpolated or unknown.
    """
    return timetable.interpolate_arrival_times(
        read_table(spark, data_dir, "stop_times")
    )


def scheduled_service_daily(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.FIRST_DATE,
    last: date = defaults.LAST_DATE,
) -> DataFrame:
    """Compute scheduled trips, service time and peak vehicle count per route and day.

    This is the baseline for evaluating delays and coverage.
    """
    trips, calendars, stop_times = read_tables(
        spark, data_dir, "trips", "calendars", "stop_times"
    )
    scheduled_trips = timetable.running_trips(trips, calendars, first, last)
    return timetable.scheduled_service(scheduled_trips, stop_times)


def realtime_coverage(
    spark: SparkSession,
    data_dir: str,
    first: date = defaults.FIRST_DATE,
    last: date = defaults.LAST_DATE,
) -> DataFrame:
    """Compute the share of scheduled trips with realtime data, per route and day.

    Low coverage makes a route's delay metrics unreliable. Routes with no realtime data are included.
    """
    trips, calendars, events = read_tables(
        spark, data_dir, "trips", "calendars", "trip_updates"
    )
    events_in_range = filter_by_poll_time(
        events, first, start=SERVICE_DAY_START, days=(last - first).days + 1
    )
    return timetable.coverage(
        timetable.running_trips(trips, calendars, first, last), events_in_range
    )


def observed_stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of scheduled and observed arrival times for every stop visit.

    The last prediction for a stop is used as the observed arrival. The table is partitioned by
    service date, which starts at 03:00 UTC.
    """
    events, stop_times = read_tables(spark, data_dir, "trip_updates", "stop_times")
    return build_arrivals(events, stop_times, scratch_path(spark, "arrivals"))


def propagate_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival times at all of a trip's remaining stops, as of each poll.

    Feeds predict only the next few stops, but passengers at downstream stops need estimates too.
    Each reported delay is forward-filled along the trip until the next stop with a reported delay.
    """
    events, stop_times = read_tables(spark, data_dir, "trip_updates", "stop_times")
    return call_delays.propagate_delays(events, stop_times)


def route_punctuality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-time performance per route and day from stop visits.

    Each arrival counts once, which reflects passenger experience better than a threshold on the
    daily mean.
    """
    return visits.punctuality(_load_visits(spark, data_dir))


def prediction_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by route and lead time in minutes.

    The baseline is the stop's last prediction. A negative mean error indicates underestimated delay.
    """
    return visits.prediction_errors(read_table(spark, data_dir, "trip_updates"))


def headway_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and scheduled headways and the frequency of bunching at each stop.

    On high-frequency routes, regular headways matter more than punctuality. A headway under a
    quarter of the scheduled one counts as bunching.
    """
    return headways.bunching(headways.compute_headways(_load_passes(spark, data_dir)))


def route_excess_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess passenger wait time per route and day.

    This is the standard metric for high-frequency routes, where a uniform delay adds no wait time.
    """
    return headways.excess_wait(_load_passes(spark, data_dir))


def segment_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay that vehicles gain between consecutive stops.

    Most delay at a stop carries over from upstream, so the increase shows where it originates.
    """
    return segments.delay_gains(
        _load_visits(spark, data_dir), read_table(spark, data_dir, "stop_times")
    )


def segment_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 85th percentile running time of each stop-to-stop segment.

    Comparing it with the scheduled time shows schedulers where to add or remove slack.
    """
    stop_times = read_table(spark, data_dir, "stop_times")
    return segments.running_times(_load_timed_visits(spark, data_dir), stop_times)


def missed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed transfers between routes.

    A scheduled transfer allows 1 to 15 minutes at the same stop. It is missed if the observed
    transfer time is under a minute.
    """
    return knock_on.count_transfers(_load_timed_visits(spark, data_dir))


def block_knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each knock-on delay in a vehicle block to the trip where it originated.

    Long chains show where layovers are too short for a vehicle to recover.
    """
    events, trips = read_tables(spark, data_dir, "trip_updates", "trips")
    return knock_on.knock_on_delays(trip_runs(events), trips)
