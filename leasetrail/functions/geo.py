"""Coordinates and distances on a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are in range and are not the (0, 0) sentinel for an unknown location."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.pow(sin(radians(lon_b - lon_a) / 2), 2)
        * cos(radians(lat_a))
        * cos(radians(lat_b))
    )
    return asin(sqrt(least(lat_term + lon_term, lit(1.0)))) * (2 * EARTH_RADIUS_M)


def to_cartesian_m(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y, z in metres. A grid on these is continuous at the poles and the antimeridian."""
    axis_distance = cos(radians(lat)) * EARTH_RADIUS_M
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_M,
    }
