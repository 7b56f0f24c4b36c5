"""Feature engineering. Training and serving both use ``add_features``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import geo, temporal
from tripflow.schemas import COORDINATES, TARGET, require_columns
from tripflow.session import built_once

# Latitude and longitude of the two airports.
AIRPORTS = {"jfk": (40.6413, -73.7781), "lga": (40.7769, -73.8740)}


def _parse_pickup_time(text: Column) -> Column:
    error_message = F.concat(
        F.lit("Unreadable pickup_datetime: "), F.coalesce(text, F.lit("null"))
    )
    return F.coalesce(temporal.parse_iso_time(text), F.raise_error(error_message))


def _spatial_features(landmarks: dict[str, tuple[float, float]]) -> dict[str, Column]:
    endpoints = {end: geo.trip_endpoint(end) for end in ("pickup", "dropoff")}
    return {
        "haversine_dist": geo.haversine_miles(*endpoints.values()),
        "manhattan_dist": geo.manhattan_miles(*endpoints.values()),
        "direction_bearing": geo.bearing_degrees(*endpoints.values()),
        **{
            f"{landmark}_{end}_dist": geo.haversine_miles(
                point, geo.literal_point(*location)
            )
            for landmark, location in landmarks.items()
            for end, point in endpoints.items()
        },
    }


@built_once
def _time_features() -> dict[str, Column]:
    pickup_time = F.col("pickup_datetime")
    return {
        "pickup_hour": F.hour(pickup_time),
        "pickup_dayofweek": F.weekday(pickup_time),
        "pickup_month": F.month(pickup_time),
        "is_weekend": temporal.is_weekend(pickup_time).cast("int"),
        "is_rush_hour": temporal.is_rush_hour(pickup_time).cast("int"),
        "hour_sin": temporal.encode_cyclical_hour(pickup_time, math.sin),
        "hour_cos": temporal.encode_cyclical_hour(pickup_time, math.cos),
    }


def add_features(
    trips: DataFrame,
    include_target: bool = True,
    landmarks: dict[str, tuple[float, float]] = AIRPORTS,
) -> DataFrame:
    """Add the distance, bearing, landmark and time features in a single projection.

    The pickup time may be a timestamp or a string. An unparseable string fails the job, since
    validation should have removed it. The log-transformed target is added if ``include_target``
    is set and the ``trip_duration`` column is present.
    """
    require_columns(
        trips, ("pickup_datetime", *COORDINATES), "columns to derive features from"
    )
    if dict(trips.dtypes)["pickup_datetime"] == "string":
        trips = trips.withColumn(
            "pickup_datetime", _parse_pickup_time(F.col("pickup_datetime"))
        )
    features = _spatial_features(landmarks) | _time_features()
    if include_target and "trip_duration" in trips.columns:
        features[TARGET] = F.log1p("trip_duration")
    return trips.withColumns(features)


def add_all_features(trips: DataFrame) -> DataFrame:
    """Apply ``add_features`` to trips that are being cleaned and will be written with all columns.

    Whole-stage codegen would fuse both steps into one method too large to JIT-compile, halving
    throughput. Passing each row through a generator (``inline``) keeps the steps separate.
    """
    return add_features(trips.select(F.inline(F.array(F.struct("*")))))
