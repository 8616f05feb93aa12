"""Geospatial expressions for coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, get, radians, sin, split, sqrt, when

from crosswind.functions.text import to_decimal

MEAN_EARTH_RADIUS_KM = 6371.0088


def split_coordinates(text: Column) -> tuple[Column, Column]:
    """Parse the numbers before and after the first comma; both are null if either is invalid."""
    parts = split(text, ",", 2)
    first = to_decimal(get(parts, 0))
    second = to_decimal(get(parts, 1))
    return when(second.isNotNull(), first), when(first.isNotNull(), second)


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in kilometres between two points given in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * MEAN_EARTH_RADIUS_KM * asin(sqrt(clamped))


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert a point to ``x``, ``y`` and ``z`` on the unit sphere, avoiding pole and antimeridian edge cases."""
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
