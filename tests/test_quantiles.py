import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, collect_records
from tripflow.operators import quantiles
from tripflow.operators.drift import compute_numeric_drift
from tripflow.operators.lookups import create_local_df
from tripflow.plans.inputs import history_features
from tripflow.plans.profiles import approx_feature_quantiles

PROBABILITIES = {
    "low": 0.0,
    "tenth": 0.1,
    "third": 1 / 3,
    "half": 0.5,
    "tail": 0.95,
    "high": 1.0,
}
RNG = np.random.default_rng(7)
GROUPS = {
    "smooth": RNG.normal(40.75, 0.01, 1001),
    "ties": RNG.integers(1, 4, 600).astype(float),
    "hot value": np.append(np.full(300, 0.25), RNG.random(600)),
    "outliers": np.append([-1.7e308, 1.7e308, 1e150], RNG.random(200)),
    "tiny": RNG.integers(0, 2, 100) * 5e-324,
    "constant": np.full(80, 3.0),
    "few": np.array([1.0, 2.0, 4.0, 9.0]),
    "single": np.array([-5.0]),
}


def assert_exact_quantiles(spark) -> None:
    rows = [
        (name, value) for name, values in GROUPS.items() for value in [*values, None]
    ]
    values_df = create_local_df(
        spark, [*rows, ("empty", None)], "name string, value double"
    )
    quantiles_df = quantiles.aggregate_with_quantiles(
        values_df,
        ["name"],
        F.col("value"),
        PROBABILITIES,
        F.count("value").alias("size"),
    )
    actual = collect_by_key(quantiles_df, "name")
    assert actual.pop("empty") == {"name": "empty", "size": 0} | dict.fromkeys(
        PROBABILITIES
    )
    for name, group in GROUPS.items():
        expected = [len(group), *np.quantile(group, list(PROBABILITIES.values()))]
        assert list(actual[name].values())[1:] == pytest.approx(expected, rel=1e-13)


def test_quantiles_of_small_groups(spark):
    assert_exact_quantiles(spark)


def test_quantiles_of_large_groups(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SMALL_GROUP", 20)
    monkeypatch.setattr(quantiles, "SLICES", 8)
    assert_exact_quantiles(spark)


def test_quantiles_of_large_groups_above_broadcast_limit(spark, as_if_large):
    assert_exact_quantiles(spark)


@pytest.mark.parametrize(
    "values", ["1720000001", "1720000001 + id % 3", "1720000001 + id / 7"]
)
def test_large_and_small_group_paths_give_identical_drift(spark, monkeypatch, values):
    reference_df = spark.range(1008).selectExpr(f"double({values}) AS seconds")
    current_df = reference_df.limit(100).selectExpr("seconds + 0.25 AS seconds")

    def collect_quantiles_and_drift() -> list[dict]:
        single_group_df = reference_df.withColumn("name", F.lit(1))
        quantiles_df = quantiles.aggregate_with_quantiles(
            single_group_df, ["name"], F.col("seconds"), PROBABILITIES
        )
        return collect_records(quantiles_df) + collect_records(
            compute_numeric_drift(reference_df, current_df)
        )

    expected = collect_quantiles_and_drift()
    monkeypatch.setattr(quantiles, "MAX_SMALL_GROUP", 1000)
    assert collect_quantiles_and_drift() == expected


def assert_near_rank(
    estimate: float, values, probability: float, relative_error: float
) -> None:
    sorted_values = np.sort(values)
    count = len(values)
    rank_bounds = (
        math.floor((probability - relative_error) * count),
        math.ceil((probability + relative_error) * count) + 1,
    )
    low, high = (sorted_values[min(max(rank, 1), count) - 1] for rank in rank_bounds)
    assert low <= estimate <= high


def test_approx_feature_deciles_are_within_rank_tolerance(spark, any_dir):
    trips = history_features(spark, any_dir).toArrow()
    estimates = collect_records(approx_feature_quantiles(spark, any_dir))
    assert len(estimates) == 220
    for row in estimates:
        values = trips[row["feature"]].to_numpy()
        assert row["value_count"] == len(values)
        assert_near_rank(row["estimate"], values, row["decile"] / 10, 0.001)
        if row["decile"] in (0, 10):
            assert row["estimate"] == (values.max() if row["decile"] else values.min())
