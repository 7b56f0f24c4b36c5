import math

import pytest

from tests.support import NAN, july, collect_by_key, table
from tripflow.operators import outcomes, predictions
from tripflow.operators.lookups import create_local_df

SERVED_ETAS = [
    (1, "champion", july(1), 12.0),
    (1, "champion", july(1), 12.0),
    (2, "champion", july(1), 18.0),
    (3, "champion", july(10, micro=250_000), 33.0),
    (4, "champion", july(2), 300.0),
    (1, "sharp", july(1), 10.5),
    (2, "sharp", july(1), NAN),
    (1, "twin of sharp", july(1), 9.5),
    (1, "level", july(1), 8.0),
    (4, "unproven", july(2), 300.5),
]
DURATION_REPORTS = [
    (1, july(2), 900),
    (1, july(3), 600),
    (1, july(4), 0),
    (2, july(2), 1100),
    (2, july(2), 1200),
    (3, july(10), 1800),
    (4, july(3), None),
    (5, july(3), 60),
]


@pytest.fixture
def served(spark):
    return table(spark, "served_etas", SERVED_ETAS)


@pytest.fixture
def reports(spark):
    return table(spark, "trip_outcomes", DURATION_REPORTS)


@pytest.fixture
def flawless(spark):
    return create_local_df(
        spark, [(1.5, ""), (2.5, "nan"), (2.5, "NAN")], "`a.b` double, text string"
    )


def test_invalid_eta_nulls_summary_for_affected_model_only(served):
    actual = collect_by_key(
        predictions.summarize_predictions(predictions.deduplicate_predictions(served)),
        "model_name",
    )
    assert list(actual["sharp"].values())[1:] == [2, 1, *[None] * 6]
    assert list(actual["level"].values())[1:] == [1, 0, 8.0, 8.0, 0.0, 8.0, 8.0, 8.0]
    assert (
        actual["champion"]["prediction_count"],
        actual["champion"]["median_eta"],
    ) == (4, 25.5)


def test_eta_range_bounds_are_inclusive(served):
    checks = predictions.check_eta_range(served, (0.0, 300.0)).collect()
    assert {row.model_name for row in checks if not row.quality_passed} == {
        "sharp",
        "unproven",
    }


def test_label_uses_latest_positive_duration_report(served, reports):
    rides = collect_by_key(
        outcomes.join_outcomes(served, reports, "champion"), "ride_id"
    )
    assert [rides[n]["actual_minutes"] for n in range(1, 6)] == [10, 20, 30, None, 1]
    statuses = [rides[n]["match_status"] for n in (3, 4, 5)]
    assert statuses == ["matched", "no_outcome", "no_prediction"]
    assert rides[3]["label_delay_seconds"] == -0.25


def test_error_metrics_use_only_matched_predictions(served, reports):
    actual = collect_by_key(outcomes.model_errors(served, reports), "model_name")
    expected = ["champion", 4, 1, 0, 3, 7 / 3, math.sqrt(17 / 3)]
    assert list(actual["champion"].values()) == pytest.approx(expected)
    assert list(actual["sharp"].values()) == ["sharp", 2, 0, 1, 1, 0.5, 0.5]
    assert actual["unproven"]["rmse_minutes"] is None


def test_promotes_at_most_one_strictly_better_challenger(served, reports):
    evaluations = outcomes.evaluate_challengers(served, reports, "champion").collect()
    assert {row.model_name: row[-3:] for row in evaluations} == {
        "sharp": (0.25, True, True),
        "twin of sharp": (0.25, True, False),
        "level": (1.0, False, False),
        "unproven": (None, False, False),
    }
    assert not any(
        row.promote
        for row in outcomes.evaluate_challengers(served, reports, "sharp").collect()
    )


def test_rolling_errors_have_one_row_per_day(served, reports):
    rolling_df = outcomes.rolling_errors(outcomes.pairs(served, reports, "champion"))
    daily_rows = rolling_df.orderBy("served_date").collect()
    assert [row.window_pairs for row in daily_rows] == [2] * 7 + [0, 0, 1]
    assert [row.window_rmse for row in daily_rows[6:]] == [2.0, None, None, 3.0]
