"""Positions on the globe, taken as a sphere of radius 6371 km."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def sphere_point(lat: Column, lon: Column) -> dict[str, Column]:
    """Coordinates x, y and z on the unit sphere of a position in degrees.

    Straight distances between such points grow with distances on the globe,
    and neither the poles nor the date line need special care.
    """
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def great_circle_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in metres along the globe between two positions in degrees."""
    half_square = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half_square(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_square(lon, other_lon)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
