"""Match vehicle positions that have no trip id to scheduled trips.

Matching runs in two stages. Each is a nearest-neighbour search, which avoids a cross join of
positions and trips in busy areas. A position with a route id only matches trips on that route.

1. By track. A vehicle that loses its trip id for a few polls leaves a gap in that trip's track.
   The position is assigned to the trip that missed this poll and was closest at the time.
2. By timetable, for vehicles that lack a trip id for longer. For each distinct hop (a leg between
   consecutive stops) near the position, the non-reporting trip with the best timing becomes a
   candidate, and the lowest-cost candidate is selected.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayline.functions.columns import fold_id, all_not_null, sum_of
from delayline.functions.geo import EARTH_RADIUS_M, to_cartesian, to_geographic
from delayline.functions.times import (
    MINUTE,
    midnight_epoch,
    period_index,
    service_date,
    utc_date,
)
from delayline.operators.asof import asof_join
from delayline.operators.groups import first_per_key
from delayline.operators.joins import lookup_join, tiled_join
from delayline.operators.spatial import (
    AXES,
    find_nearest_site,
    containing_cell_id,
    with_ecef_coordinates,
    explode_cells_within_radius,
)
from delayline.plans import timetable, tracks
from delayline.sources.scratch import materialize

# Poll times drift by a few seconds from the nominal interval.
_POLL_DRIFT_SECONDS = 5
# Number of polls by which to extend each end of a track when matching.
_POLLS_PAST_END = 2
# A trip is non-reporting in a time bucket of this length if no position has its trip id.
_SILENCE_SECONDS = 5 * MINUTE
# A hop that would need more waypoints than this uses a grid coarser by _GRID_SCALE_FACTOR.
_WAYPOINTS_PER_HOP = 128
_GRID_SCALE_FACTOR = 16
# Timetable times stay below 100 hours, so a trip ends at most this long after its service date.
_MAX_TRIP_DURATION = timedelta(days=5)

_MATCH_COLUMNS = ["msg_id", "trip_id", "service_date", "matched_by", "offset_m"]
_GRID_CELL_KEY = ["level", "cell"]
# A hop segment and the hop's running time. Trips that share these values differ only in start time.
_SEGMENT_COLUMNS = ["here", "next", "seconds", "piece", "pieces"]
_SEGMENT_ROUTE_KEY = ["stretch", "route_key"]


@dataclass(frozen=True)
class MatchModel:
    """Maximum and typical deviations of a vehicle from a trip's track or timetable."""

    poll_seconds: int = 30
    max_hole_seconds: int = 5 * MINUTE
    max_track_offset_m: float = 500.0
    max_path_offset_m: float = 150.0
    max_early_seconds: int = 5 * MINUTE
    max_late_seconds: int = 30 * MINUTE
    typical_offset_m: float = 15.0
    typical_early_seconds: float = 40.0
    typical_late_seconds: float = 150.0

    def timing_misfit(self, delay: Column) -> Column:
        """Return the matching cost of a delay, allowing for late being far likelier than early."""
        return F.greatest(
            delay / self.typical_late_seconds, -delay / self.typical_early_seconds
        )


def match_trips(
    positions: DataFrame,
    trips: DataFrame,
    stop_times: DataFrame,
    stops: DataFrame,
    calendars: DataFrame,
    model: MatchModel = MatchModel(),
) -> DataFrame:
    """Return one row per message without a trip id, with its best match or nulls if unmatched.

    ``matched_by`` is "track" or "timetable", and ``offset_m`` is the distance from the trip's
    estimated position. Timetable matches also include the implied ``delay_seconds``.
    """
    unassigned = materialize(
        positions.filter(F.col("trip_id").isNull())
        .select(
            "msg_id",
            "poll_epoch",
            "latitude",
            "longitude",
            _route_key().alias("route_key"),
        )
        .distinct(),
        "unnamed-positions",
    )
    unique_trips = timetable.first_record_per_key(
        trips, "trip_id", "route_id", "service_id"
    )
    valid_unassigned = unassigned.filter(tracks.has_valid_position())

    gap_estimates = lookup_join(
        _estimate_missing_positions(positions, model), unique_trips, ["trip_id"]
    )
    track_matches = materialize(
        _match_by_track(valid_unassigned, gap_estimates, model), "track-matches"
    )

    unmatched = valid_unassigned.join(track_matches, "msg_id", "left_anti")
    hops = materialize(_build_hops(stop_times, stops, unique_trips, model), "hops")
    timetable_matches = _match_by_timetable(
        unmatched, hops, calendars, positions, model
    )

    matches = timetable_matches.unionByName(track_matches, allowMissingColumns=True)
    return unassigned.join(
        lookup_join(matches, unique_trips, ["trip_id"]), "msg_id", "left"
    ).select("msg_id", "poll_epoch", "route_id", *_MATCH_COLUMNS[1:], "delay_seconds")


def _route_key() -> Column:
    """Return the normalized route id as a join key. An empty key means any route."""
    return F.coalesce(F.concat(F.lit("route "), fold_id(F.col("route_id"))), F.lit(""))


def _explode_route_keys(df: DataFrame) -> DataFrame:
    """Emit each row under its own route key and the empty key used by positions with no route."""
    route_keys = F.array_distinct(F.array(_route_key(), F.lit("")))
    return df.withColumn("route_key", F.explode(route_keys))


def _estimate_missing_positions(positions: DataFrame, model: MatchModel) -> DataFrame:
    """Estimate each trip's position at missing polls within its track or just beyond either end."""
    window = tracks.run_window()
    epoch = F.col("poll_epoch")
    step = F.col("step")
    with_neighbours = tracks.extract_gps_fixes(positions).withColumns(
        {"since": epoch - F.lag(epoch).over(window), "next": F.lead("fix").over(window)}
    )
    gap_seconds = F.col("next.poll_epoch") - epoch
    can_interpolate = gap_seconds <= model.max_hole_seconds
    polls_to_next = F.greatest(
        F.round(gap_seconds / model.poll_seconds).cast("int"), F.lit(1)
    )
    first_step = F.when(F.col("since") <= model.max_hole_seconds, 0).otherwise(
        -_POLLS_PAST_END
    )
    last_step = F.when(can_interpolate, polls_to_next - 1).otherwise(_POLLS_PAST_END)
    fraction = F.when(can_interpolate & (step > 0), step / polls_to_next)
    start_xyz, end_xyz = (
        to_cartesian(F.col(f"{fix}.latitude"), F.col(f"{fix}.longitude"))
        for fix in ("fix", "next")
    )
    estimated_xyz = {
        a: start_xyz[a] + F.coalesce(fraction * (end_xyz[a] - start_xyz[a]), F.lit(0.0))
        for a in AXES
    }
    return (
        with_neighbours.withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .filter(step != 0)
        .withColumns(
            {
                **estimated_xyz,
                "due": epoch
                + F.coalesce(fraction * gap_seconds, step * model.poll_seconds),
            }
        )
        .withColumns(to_geographic(*map(F.col, AXES)))
        .select("trip_id", "due", "latitude", "longitude")
    )


def _match_by_track(
    unmatched: DataFrame, gap_estimates: DataFrame, model: MatchModel
) -> DataFrame:
    expected_bucket, poll_bucket = (
        period_index(F.col(t), _POLL_DRIFT_SECONDS) for t in ("due", "poll_epoch")
    )
    sites = _explode_route_keys(gap_estimates).withColumns(
        {"site_id": F.col("trip_id"), "moment": expected_bucket}
    )
    points = unmatched.withColumn(
        "moment", F.explode(F.sequence(poll_bucket - 1, poll_bucket + 1))
    )
    join_keys = ["moment", "route_key"]
    nearest = find_nearest_site(
        points.withColumn("point_id", F.struct("msg_id", "poll_epoch")),
        materialize(
            lookup_join(
                sites, points.select(*join_keys).distinct(), join_keys, "left_semi"
            ),
            "holes",
        ),
        model.max_track_offset_m,
        keys=join_keys,
    )
    return nearest.filter(all_not_null("site_id")).select(
        "point_id.msg_id",
        F.col("site_id").alias("trip_id"),
        service_date(F.col("point_id.poll_epoch")).alias("service_date"),
        F.lit("track").alias("matched_by"),
        F.col("distance_m").alias("offset_m"),
    )


def _axis_delta(axis: str) -> Column:
    return F.col("next")[axis] - F.col("here")[axis]


def _vector_norm(vector: list[Column]) -> Column:
    return F.sqrt(sum_of(F.pow(component, 2) for component in vector))


def _interpolate_on_hop(fraction: Column) -> dict[str, Column]:
    """Interpolate along a hop's chord and project the point onto the Earth's surface.

    The projection is needed because the chord of a long hop passes well below the surface.
    """
    chord_point = [F.col("here")[axis] + fraction * _axis_delta(axis) for axis in AXES]
    scale = F.try_divide(F.lit(EARTH_RADIUS_M), _vector_norm(chord_point))
    return {axis: component * scale for axis, component in zip(AXES, chord_point)}


def _build_hops(
    stop_times: DataFrame, stops: DataFrame, unique_trips: DataFrame, model: MatchModel
) -> DataFrame:
    """Build each trip's hops, with their grid ``level`` and segment count (``pieces``)."""
    call_columns = [*AXES, "arrival_seconds"]
    calls_with_coords = lookup_join(
        timetable.interpolate_arrival_times(stop_times).filter(
            all_not_null("arrival_seconds")
        ),
        with_ecef_coordinates(timetable.stop_locations(stops)),
        ["stop_id"],
        "inner",
    ).select("trip_id", "stop_sequence", "line_no", *call_columns)
    hops = timetable.with_next_call(
        materialize(calls_with_coords, "located-calls"), *call_columns
    ).select(
        "trip_id",
        F.struct(*AXES).alias("here"),
        F.col("next").dropFields("arrival_seconds").alias("next"),
        F.col("arrival_seconds").alias("departs"),
        (F.col("next.arrival_seconds") - F.col("arrival_seconds")).alias("seconds"),
    )
    length_in_base_cells = (
        _vector_norm([_axis_delta(axis) for axis in AXES]) / model.max_path_offset_m
    )
    required_scale = F.greatest(length_in_base_cells / _WAYPOINTS_PER_HOP, F.lit(1.0))
    return (
        lookup_join(
            hops.filter(F.col("seconds") >= 0), unique_trips, ["trip_id"], "inner"
        )
        .withColumn("level", F.ceil(F.log(float(_GRID_SCALE_FACTOR), required_scale)))
        .withColumn(
            "pieces",
            F.floor(length_in_base_cells / F.pow(_GRID_SCALE_FACTOR, "level")) + 1,
        )
    )


def _piece_midpoint_fraction() -> Column:
    return (F.col("piece") - 0.5) / F.col("pieces")


def _build_waypoints(hops: DataFrame, cell_sizes: dict[int, float]) -> DataFrame:
    """Explode hops into segments, each with the grid ``cell`` that contains its midpoint."""
    cell_ids = (
        F.when(F.col("level") == level, containing_cell_id(size))
        for level, size in cell_sizes.items()
    )
    return (
        hops.withColumn("piece", F.explode(F.sequence(F.lit(1), "pieces")))
        .withColumns(_interpolate_on_hop(_piece_midpoint_fraction()))
        .withColumns(
            {"cell": F.coalesce(*cell_ids), "stretch": F.xxhash64(*_SEGMENT_COLUMNS)}
        )
        .drop(*AXES)
    )


def _build_probes(
    positions: DataFrame, cell_sizes: dict[int, float], max_offset_m: float
) -> DataFrame:
    """Explode positions to each cell that may hold a waypoint of a path within ``max_offset_m``."""

    def build_level_probes(level: int, cell_size: float) -> DataFrame:
        radius_m = (max_offset_m**2 + (cell_size / 2) ** 2) ** 0.5
        cells = explode_cells_within_radius(
            with_ecef_coordinates(positions), radius_m, cell_size
        )
        return cells.withColumn("level", F.lit(level).cast("long"))

    return reduce(
        DataFrame.unionByName, map(build_level_probes, cell_sizes, cell_sizes.values())
    )


def _match_probes_to_segments(
    probes: DataFrame, waypoints: DataFrame, model: MatchModel
) -> DataFrame:
    """Join each position to nearby segments and compute the implied ``start`` time of the hop."""
    join_keys = [*_GRID_CELL_KEY, "route_key"]
    segments = waypoints.select(*join_keys, "stretch", *_SEGMENT_COLUMNS).distinct()
    projection = F.try_divide(
        sum_of(
            (F.col(axis) - F.col("here")[axis]) * _axis_delta(axis) for axis in AXES
        ),
        sum_of(F.pow(_axis_delta(axis), 2) for axis in AXES),
    )
    fraction = F.col("share")
    offset = _vector_norm(
        [F.col(axis) - coord for axis, coord in _interpolate_on_hop(fraction).items()]
    )
    hop_start = F.col("poll_epoch") - F.round(fraction * F.col("seconds")).cast("long")
    return (
        tiled_join(probes, segments, join_keys)
        .withColumn("share", F.least(F.greatest(projection, F.lit(0.0)), F.lit(1.0)))
        .filter(
            F.col("piece")
            == F.least(F.floor(fraction * F.col("pieces")) + 1, F.col("pieces"))
        )
        .select(
            "msg_id",
            "poll_epoch",
            *_SEGMENT_ROUTE_KEY,
            offset.alias("offset_m"),
            hop_start.alias("start"),
        )
        .filter(F.col("offset_m") <= model.max_path_offset_m)
    )


def _candidate_service_dates(calendars: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the services and dates whose trips could overlap the positions' date range."""
    poll_date = utc_date(F.col("poll_epoch"))
    min_date, max_date = positions.agg(F.min(poll_date), F.max(poll_date)).first()
    if min_date is None:
        return calendars.select(
            "service_id", F.col("start_date").alias("service_date")
        ).limit(0)
    return timetable.service_dates(
        calendars, min_date - _MAX_TRIP_DURATION, max_date + timedelta(days=1)
    )


def _find_unreported_passes(
    waypoints: DataFrame,
    service_dates: DataFrame,
    positions: DataFrame,
    model: MatchModel,
) -> DataFrame:
    """Return each segment's scheduled hop ``start`` times for trips not reporting at the time."""
    reporting_periods = positions.select(
        "trip_id", period_index(F.col("poll_epoch"), _SILENCE_SECONDS).alias("period")
    )
    expected_epoch = (
        F.col("start")
        + _piece_midpoint_fraction() * F.col("seconds")
        + model.typical_late_seconds
    )
    passes = (
        lookup_join(waypoints, service_dates, ["service_id"], "inner")
        .withColumn("start", midnight_epoch(F.col("service_date")) + F.col("departs"))
        .withColumn("period", period_index(expected_epoch, _SILENCE_SECONDS))
    )
    unreported = lookup_join(
        passes, reporting_periods.distinct(), reporting_periods.columns, "left_anti"
    )
    return unreported.select(*_SEGMENT_ROUTE_KEY, "start", "trip_id", "service_date")


def _match_by_timetable(
    unmatched: DataFrame,
    hops: DataFrame,
    calendars: DataFrame,
    positions: DataFrame,
    model: MatchModel,
) -> DataFrame:
    levels = {0, *(level for (level,) in hops.select("level").distinct().collect())}
    cell_sizes = {
        level: model.max_path_offset_m * _GRID_SCALE_FACTOR**level for level in levels
    }
    probes = materialize(
        _build_probes(unmatched, cell_sizes, model.max_path_offset_m), "probes"
    )
    probe_keys = probes.select(*_GRID_CELL_KEY, "route_key").distinct()
    all_waypoints = _explode_route_keys(_build_waypoints(hops, cell_sizes))
    waypoints = materialize(
        lookup_join(all_waypoints, probe_keys, probe_keys.columns, "left_semi"),
        "waypoints",
    )
    segment_matches = materialize(
        _match_probes_to_segments(probes, waypoints, model), "sightings"
    )

    matched_waypoints = lookup_join(
        waypoints,
        segment_matches.select(*_SEGMENT_ROUTE_KEY).distinct(),
        _SEGMENT_ROUTE_KEY,
        "left_semi",
    )
    passes = _find_unreported_passes(
        matched_waypoints,
        _candidate_service_dates(calendars, segment_matches),
        positions,
        model,
    )
    pass_matches = asof_join(
        segment_matches,
        # Trips with the same segment and start second tie for every position, so keep only one.
        first_per_key(passes, [*_SEGMENT_ROUTE_KEY, "start"], ["trip_id"]),
        _SEGMENT_ROUTE_KEY,
        "start",
        "pass",
        before=model.max_late_seconds,
        after=model.max_early_seconds,
        cost=lambda early_seconds: model.timing_misfit(-early_seconds),
    )
    delay = (F.col("start") - F.col("pass.start")).cast("int")
    match_cost = F.col("offset_m") / model.typical_offset_m + model.timing_misfit(delay)
    candidates = pass_matches.filter(all_not_null("pass")).select(
        "msg_id",
        "pass.trip_id",
        "pass.service_date",
        F.lit("timetable").alias("matched_by"),
        "offset_m",
        delay.alias("delay_seconds"),
        match_cost.alias("misfit"),
    )
    return first_per_key(candidates, ["msg_id"], ["misfit"]).drop("misfit")
