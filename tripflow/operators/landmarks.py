"""Nearest-landmark search for trip pickup and dropoff points.

Landmarks are compared by chord distance on the unit sphere, which gives the same ordering as
great-circle distance and needs no trigonometry per landmark.
"""

import json
import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripflow.functions.geo import Point, haversine_miles, trip_endpoint, unit_vector
from tripflow.functions.numeric import is_finite, balanced_sum
from tripflow.operators.lookups import Lookup
from tripflow.sources.storage import materialize

MAX_SCANNED_LANDMARKS = 512
# Subdivision depths of the 3D grid. The finest cells have an edge length of about 100 metres.
GRID_DEPTHS = (4, 8, 10, 12, 14, 16, 18)

_ENDPOINTS = ("pickup", "dropoff")
_END = Point("end_latitude", "end_longitude")
_LANDMARK = Point("latitude", "longitude")
_LANDMARK_TYPE = "struct<landmark: string, latitude: double, longitude: double>"


def _squared_distance(end: str, landmark: Row) -> str:
    lat = math.radians(landmark.latitude)
    lon = math.radians(landmark.longitude)
    coords = math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    deltas = (f"(_{end}_{i} - {coord!r}D)" for i, coord in enumerate(coords))
    return " + ".join(f"{delta} * {delta}" for delta in deltas)


def _nearest_by_scan(trips: DataFrame, landmarks: list[Row]) -> DataFrame:
    """Find the nearest landmarks by a brute-force scan of a small list, without a shuffle."""
    landmarks = sorted(landmarks)
    landmarks_json = json.dumps([row.asDict() for row in landmarks])
    candidates = F.from_json(F.lit(landmarks_json), f"array<{_LANDMARK_TYPE}>")
    for end in _ENDPOINTS:
        coords = {
            f"_{end}_{i}": coord
            for i, coord in enumerate(unit_vector(trip_endpoint(end)))
        }
        distances = F.expr(
            f"array({', '.join(_squared_distance(end, row) for row in landmarks)})"
        )
        nearest_index = F.array_position(f"_{end}", F.array_min(f"_{end}")).cast("int")
        with_distances = trips.withColumns(coords).withColumn(f"_{end}", distances)
        trips = with_distances.withColumn(
            f"_{end}", F.element_at(candidates, nearest_index)
        )
    return trips


def _grid_cell(point: Point, depth: int) -> Column:
    """Return the cell containing a point after halving the box around the sphere ``depth`` times."""
    return F.array(
        *(F.floor((coord + 2) * 2.0 ** (depth - 2)) for coord in unit_vector(point))
    )


def _chord_distance(coords: list[Column]) -> Column:
    """Return the Euclidean distance from a 3D point to the row's landmark."""
    deltas = [a - b for a, b in zip(coords, unit_vector(_LANDMARK))]
    return F.sqrt(balanced_sum([delta * delta for delta in deltas]))


def _find_candidates(points: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Find the nearest-landmark candidates for each occupied cell of the finest grid.

    Cells are subdivided level by level, and each child inherits its parent's candidates. A landmark
    is pruned once its distance from the cell center exceeds the minimum by more than the diagonal.
    """
    cells = materialize(points.selectExpr("cube AS finest").distinct(), "cubes")
    candidates = landmarks.withColumn("cube", F.lit([0, 0, 0]).cast("array<bigint>"))
    parent_depth = 0

    def get_cell(depth: int) -> Column:
        return F.transform(
            "finest", lambda coord: F.shiftright(coord, GRID_DEPTHS[-1] - depth)
        )

    for depth in GRID_DEPTHS:
        cell_size = 2.0 ** (2 - depth)
        children = cells.select(
            get_cell(parent_depth).alias("cube"), get_cell(depth).alias("part")
        )
        center = [(F.get("part", axis) + 0.5) * cell_size - 2 for axis in range(3)]
        inherited = Lookup(children.distinct(), ["cube"]).attach(candidates)
        distances = inherited.withColumn("gap", _chord_distance(center))
        min_distances = Lookup(
            distances.groupBy("part").agg(F.min("gap").alias("least")), ["part"]
        )
        retained = min_distances.attach(distances).filter(
            F.col("gap") - F.col("least") <= cell_size * math.sqrt(3)
        )
        candidates = materialize(
            retained.selectExpr(*landmarks.columns, "part AS cube"), "landmarks"
        )
        parent_depth = depth
    return candidates


def _nearest_by_grid(trips: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Search a landmark table of any size, comparing endpoints only with their cell's candidates."""
    stack_args = (
        arg for end in _ENDPOINTS for arg in (F.lit(end), *trip_endpoint(end))
    )
    points = trips.select(
        "id", F.stack(F.lit(len(_ENDPOINTS)), *stack_args).alias("end", *_END)
    )
    points = points.withColumn("cube", _grid_cell(_END, GRID_DEPTHS[-1]))
    sort_key = F.struct(
        _chord_distance(unit_vector(_END)), F.struct(*landmarks.columns).alias("place")
    )
    nearest = (
        F.min(F.when(F.col("end") == e, sort_key))["place"].alias(f"_{e}")
        for e in _ENDPOINTS
    )
    with_candidates = Lookup(_find_candidates(points, landmarks), ["cube"]).attach(
        points
    )
    return trips.join(with_candidates.groupBy("id").agg(*nearest), "id")


def with_nearest_landmarks(trips: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Add the nearest landmark's name and distance in miles for both endpoints of cleaned trips.

    Ties are broken by name, ascending. With no valid landmarks, all four columns are null.
    """
    valid_landmarks = (
        landmarks.filter(is_finite(F.col("latitude")) & is_finite(F.col("longitude")))
        .groupBy("latitude", "longitude")
        .agg(F.min("landmark").alias("landmark"))
        .select("landmark", "latitude", "longitude")
    )
    landmark_rows = valid_landmarks.limit(MAX_SCANNED_LANDMARKS + 1).collect()
    if not landmark_rows:
        matched = trips.withColumns(
            {f"_{end}": F.lit(None).cast(_LANDMARK_TYPE) for end in _ENDPOINTS}
        )
    elif len(landmark_rows) <= MAX_SCANNED_LANDMARKS:
        matched = _nearest_by_scan(trips, landmark_rows)
    else:
        matched = _nearest_by_grid(trips, valid_landmarks)
    landmark_cols = {}
    for end in _ENDPOINTS:
        location = Point(f"_{end}.latitude", f"_{end}.longitude")
        landmark_cols[f"{end}_landmark"] = F.col(f"_{end}.landmark")
        landmark_cols[f"{end}_landmark_dist"] = haversine_miles(
            trip_endpoint(end), location
        )
    return matched.withColumns(landmark_cols).select(*trips.columns, *landmark_cols)
