import numpy as np
import pytest

from tests.support import INF, NAN, assert_matches_sql, make_trip, write_tables
from tripflow.operators import landmarks
from tripflow.plans.profiles import nearest_landmarks
from tripflow.plans.profiles_sql import NEAREST_LANDMARKS

RNG = np.random.default_rng(5)
TRIPS = [make_trip("on a landmark")] + [
    make_trip(
        f"trip {n}", pickup_latitude=lat, pickup_longitude=lon, trip_duration=3000
    )
    for n, (lat, lon) in enumerate(RNG.uniform([40.5, -74.25], [40.9, -73.7], (200, 2)))
]
INVALID_LANDMARKS = [("nowhere", NAN, -73.98), ("everywhere", 40.75, INF)]
LANDMARKS = [
    ("b twin", 40.75, -73.98),
    ("B twin", 40.75, -73.98),
    ("far", -33.9, 151.2),
] + [
    (f"place {n}", lat, lon)
    for n, (lat, lon) in enumerate(RNG.normal([40.75, -73.98], 0.03, (60, 2)))
]


@pytest.mark.parametrize(
    "places, scanned",
    [
        (LANDMARKS + INVALID_LANDMARKS, 512),
        (LANDMARKS + INVALID_LANDMARKS, 5),
        (INVALID_LANDMARKS, 512),
    ],
    ids=["few", "many", "none"],
)
def test_nearest_landmarks_match_brute_force_search(
    spark, tmp_path, monkeypatch, places, scanned
):
    monkeypatch.setattr(landmarks, "MAX_SCANNED_LANDMARKS", scanned)
    data_dir = write_tables(tmp_path, raw_trips=TRIPS, landmarks=places)
    assert_matches_sql(nearest_landmarks(spark, data_dir), data_dir, NEAREST_LANDMARKS)
