"""Coordinates and distances on a spherical Earth. Angles are in degrees, lengths in metres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
MAP_CELLS_PER_DEGREE = 100


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which indicates a missing GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Clamp to 1, which rounding can exceed for antipodal points. ``least`` skips nulls, so they
    # need the explicit check below.
    angle = 2 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when((lat_a + lon_a + lat_b + lon_b).isNotNull(), EARTH_RADIUS_M * angle)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y``, ``z``, avoiding pole and antimeridian edge cases."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    }


def to_geographic(x: Column, y: Column, z: Column) -> dict[str, Column]:
    """Convert Earth-centred coordinates to ``latitude`` and ``longitude``."""
    return {
        "latitude": F.degrees(F.atan2(z, F.hypot(x, y))),
        "longitude": F.degrees(F.atan2(y, x)),
    }


def map_cell(latitude: Column, longitude: Column) -> list[Column]:
    """Return the heatmap grid indices ``cell_lat`` and ``cell_lon`` for valid coordinates."""
    return [
        F.floor(latitude * MAP_CELLS_PER_DEGREE).cast("int").alias("cell_lat"),
        F.floor(longitude * MAP_CELLS_PER_DEGREE).cast("int").alias("cell_lon"),
    ]
