import json
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import INF, NAN, collect_by_key, collect_records, table, make_trip
from tripflow.operators import lookups, validation
from tripflow.operators.features import add_features
from tripflow.schemas import DATASET_TYPES, TARGET

NEARBY_DROPOFF = {"dropoff_longitude": -73.98, "dropoff_latitude": 40.752}
ZERO_DISTANCE_DROPOFF = {"dropoff_longitude": -73.98, "dropoff_latitude": 40.75}
BOUNDARY_COORDINATES = {
    "pickup_longitude": -74.25,
    "pickup_latitude": 40.50,
    "dropoff_longitude": -73.70,
    "dropoff_latitude": 40.92,
}
VALID_TRIPS = [
    make_trip("plain"),
    make_trip("PLAIN", store_and_fwd_flag=None),
    make_trip("plain ", passenger_count=8, vendor_id=2),
    make_trip("shortest", trip_duration=11, **NEARBY_DROPOFF),
    make_trip("longest", trip_duration=7200, **BOUNDARY_COORDINATES),
    make_trip("twin has no time"),
]
REJECTED_CASES = [
    (
        make_trip("twin has no time", pickup_datetime="soon"),
        "times",
        ["pickup_datetime"],
    ),
    (
        make_trip(None, dropoff_datetime=None, vendor_id=9),
        "times",
        ["dropoff_datetime"],
    ),
    (make_trip(None), "schema", ["id"]),
    (make_trip("copy"), "schema", ["id"]),
    (make_trip("copy"), "schema", ["id"]),
    (make_trip("reused"), "schema", ["id"]),
    (make_trip("reused", vendor_id=3), "schema", ["id", "vendor_id"]),
    (make_trip("a", passenger_count=0), "schema", ["passenger_count"]),
    (make_trip("too short", trip_duration=10), "schema", ["trip_duration"]),
    (
        make_trip("b", passenger_count=9, trip_duration=0),
        "schema",
        ["passenger_count", "trip_duration"],
    ),
    (
        make_trip("c", trip_duration=7201, vendor_id=None),
        "schema",
        ["trip_duration", "vendor_id"],
    ),
    (make_trip("d", pickup_latitude=NAN), "schema", ["pickup_latitude"]),
    (make_trip("e", dropoff_longitude=-INF), "schema", ["dropoff_longitude"]),
    (make_trip("standing", **ZERO_DISTANCE_DROPOFF), "physics", ["distance", "speed"]),
    (make_trip("flying", trip_duration=30), "physics", ["speed"]),
]
RAW_TRIPS = VALID_TRIPS + [row for row, _, _ in REJECTED_CASES]


@pytest.fixture
def raw(spark):
    return table(spark, "raw_trips", RAW_TRIPS)


@pytest.mark.parametrize("broadcast_rows, hot_ids", [(100, 100), (0, 100), (0, 1)])
def test_failure_reasons_list_all_violations_in_first_failed_stage(
    raw, monkeypatch, broadcast_rows, hot_ids
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(lookups, "HOT_KEYS", hot_ids)
    assert set(collect_by_key(validation.filter_valid_trips(raw), "id")) == {
        row[0] for row in VALID_TRIPS
    }
    actual = [
        (r["id"], r["stage"], r["failed_rules"])
        for r in collect_records(validation.with_failure_reasons(raw))
    ]
    expected = [(row[0], None, None) for row in VALID_TRIPS] + [
        (row[0], stage, rules) for row, stage, rules in REJECTED_CASES
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_funnel_counts_each_rejected_row_once(raw):
    stages = validation.count_rows_by_stage(raw).collect()
    assert [stage.rows_removed for stage in stages] == [2, 5, 6, 1, 1]
    assert (stages[0].rows_in, stages[-1].rows_out) == (
        len(RAW_TRIPS),
        len(VALID_TRIPS),
    )


def test_error_lists_missing_columns(raw):
    with pytest.raises(ValueError, match="vendor_id, trip_duration"):
        validation.filter_valid_trips(raw.drop("vendor_id", "trip_duration"))


def test_types_are_coerced_and_extra_columns_pass_through(spark):
    raw_df = table(
        spark, "raw_trips", [make_trip("2.0"), make_trip("1.5"), make_trip("many")]
    ).withColumns(
        {
            "passenger_count": F.col("id"),
            "trip_duration": F.lit(600.0),
            "pickup_datetime": F.col("pickup_datetime").cast("timestamp_ntz"),
            "note": F.lit("kept"),
        }
    )
    (valid_row,) = validation.filter_valid_trips(raw_df).collect()
    assert (valid_row.passenger_count, valid_row.trip_duration, valid_row.note) == (
        2,
        600,
        "kept",
    )


def test_features_for_weekday_rush_hour_and_weekend_noon(spark):
    rows = [make_trip("work"), make_trip("rest", pickup_datetime="2024-06-02 12:00:00")]
    features_df = add_features(
        validation.filter_valid_trips(table(spark, "raw_trips", rows))
    )
    assert dict(features_df.dtypes) == DATASET_TYPES
    weekday_trip, weekend_trip = (
        collect_by_key(features_df, "id")[trip_id] for trip_id in ("work", "rest")
    )
    time_features = (
        "pickup_hour",
        "pickup_dayofweek",
        "pickup_month",
        "is_weekend",
        "is_rush_hour",
    )
    assert [weekday_trip[name] for name in time_features] == [8, 2, 3, 0, 1]
    assert [weekend_trip[name] for name in time_features] == [12, 6, 6, 1, 0]
    assert (weekend_trip["hour_sin"], weekend_trip["hour_cos"]) == (0, -1)
    assert weekday_trip[TARGET] == pytest.approx(math.log(601))


def test_target_is_omitted_when_disabled_or_duration_is_missing(raw):
    assert TARGET not in add_features(raw, include_target=False).columns
    assert TARGET not in add_features(raw.drop("trip_duration")).columns


def test_add_features_raises_on_unparseable_pickup_time(spark):
    raw_df = table(spark, "raw_trips", [make_trip("a", pickup_datetime="soon")])
    with pytest.raises(PySparkException, match="Unreadable pickup_datetime: soon"):
        add_features(raw_df).collect()
