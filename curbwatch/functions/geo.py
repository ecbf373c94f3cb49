"""Distance calculations using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(least(sqrt(haversine), lit(1.0)))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding pole and antimeridian edge cases."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_M * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_M * sin(lat),
    }


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))
