"""Schema definitions for the standard tables and the model's feature names."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

TRIP_TYPES = {
    "id": "string",
    "vendor_id": "bigint",
    "pickup_datetime": "string",
    "dropoff_datetime": "string",
    "passenger_count": "bigint",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "store_and_fwd_flag": "string",
    "trip_duration": "bigint",
}
TRIP_COLUMNS = tuple(TRIP_TYPES)
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
COORDINATES = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Numeric features grouped by family, in the column order used for training.
FEATURE_FAMILIES = {
    "passengers": ("passenger_count",),
    "coordinates": COORDINATES,
    "spatial": ("haversine_dist", "manhattan_dist", "direction_bearing"),
    "airport": (
        "jfk_pickup_dist",
        "jfk_dropoff_dist",
        "lga_pickup_dist",
        "lga_dropoff_dist",
    ),
    "temporal": (
        "pickup_hour",
        "pickup_dayofweek",
        "pickup_month",
        "is_weekend",
        "is_rush_hour",
        "hour_sin",
        "hour_cos",
    ),
}
NUMERIC_FEATURES = tuple(
    name for family in FEATURE_FAMILIES.values() for name in family
)
CATEGORICAL_FEATURES = ("vendor_id", "store_and_fwd_flag")
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
TARGET = "log_trip_duration"

CLEAN_TRIP_TYPES = TRIP_TYPES | dict.fromkeys(TIME_COLUMNS, "timestamp_ntz")
DATASET_TYPES = (
    CLEAN_TRIP_TYPES
    | dict.fromkeys(FEATURE_FAMILIES["spatial"] + FEATURE_FAMILIES["airport"], "double")
    | dict.fromkeys(FEATURE_FAMILIES["temporal"], "int")
    | dict.fromkeys(("hour_sin", "hour_cos", TARGET), "double")
)


def as_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_TRAFFIC_SCHEMA = (
    "observed_at timestamp_ntz, trip_distance double, passenger_count bigint, vendor_id bigint, "
    "pickup_longitude double, pickup_latitude double, store_and_fwd_flag string, "
    "is_shared boolean, surge_factor double, gps_error_m double"
)

TABLE_SCHEMAS = {
    "raw_trips": as_ddl(TRIP_TYPES),
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    "eta_requests": "request_id bigint, received_at timestamp_ntz, payload string",
    "model_terms": (
        "model_name string, term_no bigint, feature string, category string, "
        "center double, spread double, weight double"
    ),
    "landmarks": "landmark string, latitude double, longitude double",
    "baseline_traffic": f"{_TRAFFIC_SCHEMA}, rate_code bigint",
    "live_traffic": f"ride_id bigint, {_TRAFFIC_SCHEMA}, rate_code string",
    "served_etas": "ride_id bigint, model_name string, served_at timestamp_ntz, eta_minutes double",
    "trip_outcomes": "ride_id bigint, reported_at timestamp_ntz, trip_duration bigint",
    "run_files": "file_path string, file_text string",
}


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ValueError at plan construction time, listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"Missing {description}: {', '.join(missing)}")
