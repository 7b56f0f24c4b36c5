from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, collect_by_key
from tripflow.operators import drift
from tripflow.operators.lookups import create_local_df


def numpy_psi(reference, current, edges) -> float:
    histograms = (np.histogram(sample, edges)[0] for sample in (reference, current))
    reference_probs, current_probs = (
        np.maximum(counts / max(counts.sum(), 1), 1e-6) for counts in histograms
    )
    return float(
        (current_probs - reference_probs) @ np.log(current_probs / reference_probs)
    )


def compute_drift_by_name(spark, cases: dict) -> dict:
    reference_df, current_df = (
        create_local_df(
            spark,
            [(name, value) for name, samples in cases.items() for value in samples[i]],
            "name string, value double",
        )
        for i in (0, 1)
    )
    return collect_by_key(
        drift.compute_drift(reference_df, current_df, ["name"], how="full"), "name"
    )


def test_psi_matches_numpy_histograms(spark):
    rng = np.random.default_rng(3)
    cases = {
        "same law": (rng.normal(10, 2, 900), rng.normal(10, 2, 700)),
        "shifted": (rng.normal(10, 2, 900), rng.normal(12, 3, 700)),
        "few levels": (rng.integers(1, 4, 500) * 1.0, rng.integers(1, 5, 300) * 1.0),
        "all outside": (rng.random(100), rng.random(50) + 5),
        "identical": (np.arange(21.0), np.arange(21.0)),
    }
    actual = compute_drift_by_name(spark, cases)
    for name, (reference, current) in cases.items():
        edges = np.unique(np.percentile(reference, range(0, 101, 10)))
        assert actual[name]["index"] == pytest.approx(
            numpy_psi(reference, current, edges)
        )
        assert actual[name]["out_of_range"] == np.sum(
            (current < edges[0]) | (current > edges[-1])
        )
    assert [actual[name]["drift"] for name in cases] == [
        "LOW",
        "HIGH",
        "LOW",
        "HIGH",
        "LOW",
    ]


def test_handles_constant_and_empty_samples(spark):
    cases = {
        "steady": ([3.0] * 5, [3.0, 3.0 - 1e-10, 3.09]),
        "moved": ([3.0] * 5, [3.5 + 1e-10, 3.6]),
        "no reference": ([None], [1.0]),
        "no current": ([1.0], []),
    }
    actual = compute_drift_by_name(spark, cases)
    assert actual["steady"]["current_counts"] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]
    assert (actual["moved"]["drift"], actual["moved"]["out_of_range"]) == ("HIGH", 1)
    unavailable = [0, None, "UNAVAILABLE"]
    assert [actual["no reference"][name] for name in drift.DRIFT_COLUMNS] == [
        0,
        1,
        *unavailable,
    ]
    assert [actual["no current"][name] for name in drift.DRIFT_COLUMNS] == [
        1,
        0,
        *unavailable,
    ]


def test_drift_class_changes_exactly_at_thresholds(spark):
    psi_df = create_local_df(
        spark, zip([0.0999999, 0.1, 0.2499999, 0.25, None]), "index double"
    )
    result_df = psi_df.select(
        drift.classify_drift(F.col("index")), drift.needs_retraining()
    )
    classes, retraining_flags = zip(*result_df.collect())
    assert classes == ("LOW", "MODERATE", "MODERATE", "HIGH", "UNAVAILABLE")
    assert not any(retraining_flags)


def test_scores_only_columns_numeric_in_both_datasets(spark):
    rows = [(value, True, 1, 1) for value in (1.0, 2.0, NAN, INF, None)]
    reference_df = create_local_df(
        spark, rows, "`gps.error` double, flag boolean, code int, old int"
    )
    current_df = reference_df.withColumn("code", F.lit("R1")).withColumnRenamed(
        "old", "new"
    )
    actual = collect_by_key(
        drift.compute_numeric_drift(reference_df, current_df, bins=4), "feature"
    )
    finite_counts = {name: row["current_values"] for name, row in actual.items()}
    assert finite_counts == {"gps.error": 2, "flag": 5}
    assert drift.compute_numeric_drift(
        reference_df.select("code"), current_df
    ).isEmpty()


def test_rolling_windows_include_days_without_rows(spark):
    reference_df = create_local_df(spark, zip([1.0, 2.0]), "x double")
    current_df = create_local_df(
        spark, [(date(2024, 7, d), 1.0) for d in (1, 2, 6)], "day date, x double"
    )
    rolling_df = drift.Baseline.learn(reference_df, ["x"]).rolling_drift(
        current_df, "day", days=3
    )
    actual = rolling_df.orderBy("day").collect()
    assert [row.current_values for row in actual] == [1, 2, 2, 1, 0, 1]
    assert actual[4].drift == "UNAVAILABLE"
