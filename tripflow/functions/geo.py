"""Geospatial distance and bearing functions. Angles are in degrees and distances in miles.

The formulas are SQL strings, which stay close to the mathematical notation and need one JVM call
instead of one per operator.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
CELLS_PER_DEGREE = 100


class Point(NamedTuple):
    """A latitude and longitude, each given as a column name or SQL expression."""

    latitude: str
    longitude: str


def trip_endpoint(prefix: str) -> Point:
    """Return the coordinate columns for the ``pickup`` or ``dropoff`` prefix."""
    return Point(f"{prefix}_latitude", f"{prefix}_longitude")


def literal_point(latitude: float, longitude: float) -> Point:
    return Point(f"{latitude!r}D", f"{longitude!r}D")


def _half_angle(start: str, end: str) -> str:
    """Return SQL for half the difference in radians. Halving before subtracting avoids overflow."""
    return f"radians(({end}) * 0.5D - ({start}) * 0.5D)"


def haversine_miles(start: Point, end: Point) -> Column:
    """Return the great-circle distance between two points."""
    hav_lat, hav_lon = (f"pow(sin({_half_angle(a, b)}), 2)" for a, b in zip(start, end))
    hav = f"({hav_lat} + cos(radians({start.latitude})) * cos(radians({end.latitude})) * {hav_lon})"
    # Rounding can push the haversine just outside [0, 1], where sqrt without abs returns NaN.
    return F.expr(
        f"atan2(sqrt(abs({hav})), sqrt(abs(1 - {hav}))) * {2 * EARTH_RADIUS_MILES}D"
    )


def manhattan_miles(start: Point, end: Point) -> Column:
    """Return the sum of the north-south and east-west distances, both measured from ``start``."""
    north_south = haversine_miles(start, Point(end.latitude, start.longitude))
    east_west = haversine_miles(start, Point(start.latitude, end.longitude))
    return north_south + east_west


def bearing_degrees(start: Point, end: Point) -> Column:
    """Return the initial bearing, clockwise from north, in [0, 360); 0 for identical points."""
    lat1 = f"radians({start.latitude})"
    lat2 = f"radians({end.latitude})"
    delta_lon = f"{_half_angle(start.longitude, end.longitude)} * 2"
    east = f"sin({delta_lon}) * cos({lat2})"
    north = f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    return F.expr(f"pmod(degrees(atan2({east}, {north})), 360)")


def unit_vector(point: Point) -> list[Column]:
    """Return the point's Cartesian coordinates on the unit sphere."""
    lat, lon = (f"radians({angle})" for angle in point)
    components = f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})"
    return [F.expr(component) for component in components]


def has_valid_coordinates(point: Point) -> Column:
    return F.expr(f"abs({point.latitude}) <= 90 AND abs({point.longitude}) <= 180")


def grid_cell(point: Point) -> list[Column]:
    """Return ``cell_lat`` and ``cell_lon`` of the 0.01-degree grid cell containing the point."""
    angles = zip(("cell_lat", "cell_lon"), point)
    return [
        F.expr(f"floor(({angle}) * {CELLS_PER_DEGREE}) AS {name}")
        for name, angle in angles
    ]


def speed_mph(miles: Column, seconds: Column) -> Column:
    """Return the average speed, or null if the duration is zero."""
    return F.try_divide(miles, seconds / 3600.0)
