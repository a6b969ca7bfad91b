"""Geospatial helpers for a spherical Earth. Angles are in degrees and distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Check whether the coordinates are in range. NaN is invalid, and nulls propagate."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle (haversine) distance, rounded to the nearest millimetre."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return F.round(
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))), 6
    )


def to_cartesian(latitude: Column | str, longitude: Column | str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, avoiding special cases at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
