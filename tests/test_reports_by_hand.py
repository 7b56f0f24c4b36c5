"""Test reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from tests.support import (
    NAN,
    make_csv_line,
    july,
    collect_by_key,
    make_trip,
    write_tables,
)
from tripflow.models.routes import RouteTable
from tripflow.plans import performance, profiles, refresh
from tripflow.plans.inputs import history_features
from tripflow.schemas import COORDINATES

# Population stability index of two values in the same bin versus one in each outermost bin.
ONE_SIDED_PSI = round(0.5 * math.log(2) + (1e-6 - 0.5) * math.log(2e-6), 6)
JFK = (40.6413, -73.7781)
LGA = (40.7769, -73.8740)


@pytest.fixture
def rows_of(spark, tmp_path):
    def run_report(report, **tables) -> list[tuple]:
        return sorted(
            map(tuple, report(spark, write_tables(tmp_path, **tables)).collect())
        )

    return run_report


def make_trip_on(day: str, trip_id: str, **overrides) -> tuple:
    return make_trip(trip_id, pickup_datetime=f"2024-{day} 12:00:00", **overrides)


def make_ride(day: int, miles: float | None, vendor_id: int | None = None) -> tuple:
    return july(day), miles, None, vendor_id, *[None] * 7


def test_label_delays_exclude_unlabelled_rides(rows_of):
    predictions = [(ride_id, "champion", july(1), 9.0) for ride_id in range(4)]
    outcomes = [
        (ride_id, july(1, 12 + hours), 60) for ride_id, hours in enumerate((1, 2, 11))
    ]
    actual = rows_of(
        performance.label_delay_profile, served_etas=predictions, trip_outcomes=outcomes
    )
    assert actual == [(date(2024, 7, 1), 4, 0.75, 2.0, pytest.approx(10.1))]


def test_leaderboard_clips_negative_etas_and_breaks_ties_by_name(rows_of):
    etas = [(1, "b", 2.0), (2, "b", 2.0), (1, "a", -5.0), (1, "c", NAN)]
    actual = rows_of(
        performance.production_leaderboard,
        served_etas=[(ride_id, model, july(1), eta) for ride_id, model, eta in etas],
        trip_outcomes=[(1, july(2), 60), (2, july(2), 180)],
    )
    rmsle = math.hypot(math.log(121 / 61), math.log(121 / 181)) / math.sqrt(2)
    assert [row[1:] for row in actual] == [
        ("a", 1, pytest.approx(math.log(61)), 60.0, 60.0, None, 1),
        ("b", 2, pytest.approx(rmsle), 60.0, 60.0, 0.0, 2),
    ]


def test_eta_buckets_include_lower_bound(rows_of):
    actual = rows_of(
        performance.eta_calibration,
        served_etas=[
            (ride_id, "a", july(1), eta) for ride_id, eta in enumerate((-1.0, 5.0, 9.0))
        ],
        trip_outcomes=[(0, july(1), 60), (1, july(1), 300), (2, july(1), 660)],
    )
    assert actual == [("a", 0, 1, -1.0, 1.0, 1.0), ("a", 5, 2, 7.0, 8.0, 0.5)]


def test_prediction_interval_uses_only_labels_known_before_week_start(rows_of):
    # (day served, day reported, duration in seconds) for rides with a ten-minute ETA.
    rides = list(
        enumerate([(1, 2, 600), (7, 7, 1800), (7, 8, 9000), (8, 9, 600), (14, 20, 900)])
    )
    (actual,) = rows_of(
        performance.eta_range_coverage,
        served_etas=[
            (ride_id, "a", july(served_day), 10.0)
            for ride_id, (served_day, _, _) in rides
        ],
        trip_outcomes=[
            (ride_id, july(reported_day), seconds)
            for ride_id, (_, reported_day, seconds) in rides
        ],
    )
    assert actual[:2] == ("a", date(2024, 7, 8))
    assert actual[2:] == pytest.approx((2, 1.1, 2.9, 2, 0.5))


def test_segments_include_lower_bounds_and_roll_up(rows_of):
    predictions = [(0, july(1, 7), 13.0), (1, july(1, 10), 6.0), (2, july(1, 19), 10.0)]
    actual = rows_of(
        performance.error_by_segment,
        served_etas=[
            (ride_id, "champion", served_at, eta)
            for ride_id, served_at, eta in predictions
        ],
        trip_outcomes=[(ride_id, july(2), 600) for ride_id in range(3)],
        live_traffic=[(0, *make_ride(1, 2.0, 1)), (1, *make_ride(1, 10.0, 1))] * 2,
    )
    metrics = {row[:3]: row[3:] for row in actual}
    assert len(metrics) == 20
    assert metrics["1", "rush", "medium"] == (1, 3, 3, 3)
    assert metrics["all", "off_peak", "long"] == (1, -4, 4, 4)
    assert metrics["unknown", "rush", "unknown"] == (1, 0, 0, 0)
    assert metrics["all", "all", "all"] == pytest.approx(
        (3, -1 / 3, 7 / 3, math.sqrt(25 / 3))
    )


def test_trip_between_airports_counts_for_both(rows_of):
    coordinates = dict(zip(COORDINATES, (*reversed(JFK), *reversed(LGA))))
    trips = [
        make_trip(str(seconds), trip_duration=seconds, **coordinates)
        for seconds in (1000, 2000)
    ]
    metrics = 1, 2, pytest.approx(10.63, abs=0.01), 1500.0, 1950.0
    actual = rows_of(
        profiles.airport_trip_profile, raw_trips=[*trips, make_trip("downtown")]
    )
    assert actual == [("jfk", "from", *metrics), ("lga", "to", *metrics)]


def test_grid_cells_floor_coordinates_and_report_share_of_trips(rows_of):
    pickup = {"pickup_latitude": 40.755, "pickup_longitude": -73.981}
    dropoffs = [(100, 40.771), (200, 40.779), (700, 40.781)]
    trips = [
        make_trip(str(seconds), trip_duration=seconds, dropoff_latitude=lat, **pickup)
        for seconds, lat in dropoffs
    ]
    adjacent_cell_trip = make_trip("alone", **pickup | {"pickup_longitude": -73.979})
    assert rows_of(
        profiles.pickup_cell_profile, raw_trips=[*trips, adjacent_cell_trip]
    ) == [
        (4075, -7399, 3, 0.75, 2, 200.0, pytest.approx(650)),
        (4075, -7398, 1, 0.25, 1, 600.0, 600.0),
    ]


def test_version_diff_counts_added_and_removed_trips_by_month(rows_of):
    april = {"pickup_datetime": "2024-04-01 00:00:00"}
    lines = [
        "header",
        make_csv_line("b", **april),
        make_csv_line("c", trip_duration=900, **april),
    ]
    assert rows_of(
        refresh.dataset_version_diff,
        raw_trips=[make_trip("a"), make_trip("b", trip_duration=800)],
        trip_csv_lines=[
            ("1.csv", line_number, line) for line_number, line in enumerate(lines, 1)
        ],
    ) == [
        (date(2024, 3, 1), 2, 1, 0, 1, 700.0, 600.0),
        (date(2024, 4, 1), 0, 1, 1, 0, None, 900.0),
    ]


def test_challenger_requires_thirty_rides_and_statistical_significance(rows_of):
    etas_by_model = {
        "champion": [12.0] * 30,
        "ahead": [11.0] * 30,
        "behind": [7.0] * 30,
        "erratic": [10.0] * 16 + [14.0] * 14,
        "new": [10.0] * 29 + [NAN],
    }
    predictions = [
        (n, model, july(1), eta)
        for model, etas in etas_by_model.items()
        for n, eta in enumerate(etas)
    ]
    outcomes = [(n, july(2), 600) for n in range(30)]
    tables = {"served_etas": predictions * 2, "trip_outcomes": outcomes}
    margin = 1.96 * math.sqrt((120**2 - 8**2) / 29)
    assert rows_of(performance.challenger_confidence, **tables) == [
        ("ahead", 30, 1, 60, 60, 60, "better"),
        ("behind", 30, 0, -60, -60, -60, "worse"),
        pytest.approx(("erratic", 30, 16 / 30, 8, 8 - margin, 8 + margin, "undecided")),
        ("new", 29, 1, 120, None, None, "undecided"),
    ]


def test_route_baseline_uses_each_fallback_level(spark, tmp_path, as_if_large):
    other_route = {"pickup_longitude": -73.88, "dropoff_longitude": -73.86}
    trips = [
        *(
            make_trip(f"train {seconds}", trip_duration=seconds)
            for seconds in (399, 899)
        ),
        *(
            make_trip_on("03-06", f"train noon {n}", trip_duration=599, **other_route)
            for n in range(2)
        ),
        make_trip("route_and_period"),
        make_trip_on("03-06", "route"),
        make_trip(
            "distance_and_period", pickup_longitude=-73.93, dropoff_longitude=-73.91
        ),
        make_trip("overall", dropoff_latitude=40.8),
    ]
    features_df = history_features(spark, write_tables(tmp_path, raw_trips=trips))
    is_train = features_df.id.startswith("train")
    predictions_df = RouteTable.fit(features_df.filter(is_train), min_trips=2).predict(
        features_df.filter(~is_train)
    )
    for trip_id, row in collect_by_key(predictions_df, "id").items():
        assert (row["basis"], row["predicted_log"]) == (
            trip_id,
            pytest.approx(math.log(600)),
        )
    assert predictions_df.count() == 4
