"""Physical plan checks for performance problems that small datasets would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tripflow.operators import lookups, validation
from tripflow.plans import performance, profiles, runs
from tripflow.plans.inputs import history_features
from tripflow.sources.tables import read_table, stream_table
from tripflow.streaming.runtime import deduplicate_stream


@pytest.fixture
def plan_of(capsys):
    def explain_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize("report", [history_features, profiles.nearest_landmarks])
def test_plan_after_id_count_is_filtered_scan_without_shuffle(
    spark, small_dir, plan_of, report
):
    plan = plan_of(report(spark, small_dir))
    assert (count_operators(plan, "Scan"), count_operators(plan, "Exchange")) == (1, 0)
    assert "GreaterThanOrEqual(pickup_latitude,40.5)" in plan
    assert not re.search("Python|Aggregate|Sort", plan)


def test_failure_reasons_plan_does_not_recount_ids(spark, small_dir, plan_of):
    plan = plan_of(
        validation.with_failure_reasons(read_table(spark, small_dir, "raw_trips"))
    )
    assert count_operators(plan, "Scan") == 1 and "Aggregate" not in plan


def test_streams_are_deduplicated_without_python(spark, small_dir, plan_of):
    plan = plan_of(
        deduplicate_stream(
            stream_table(spark, small_dir, "eta_requests"), ["request_id"]
        )
    )
    assert "Deduplicate" in plan and not re.search("Python|Arrow", plan)


def test_unused_columns_are_pruned(spark, small_dir, plan_of):
    assert "store_and_fwd_flag" not in plan_of(
        profiles.hourly_trip_profile(spark, small_dir)
    )
    assert "surge_factor" not in plan_of(performance.error_by_segment(spark, small_dir))


def test_filters_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(performance.align_predictions_with_outcomes(spark, small_dir))
    assert (
        "EqualTo(model_name,champion)" in plan
        and "GreaterThan(trip_duration,0)" in plan
    )


@pytest.mark.parametrize(
    "report", [performance.worst_predictions, runs.best_runs_per_experiment]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, plan_of, report):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(report(spark, small_dir)))


@pytest.mark.parametrize(
    "report",
    [
        performance.rolling_production_error,
        profiles.nearest_landmarks,
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, small_dir, plan_of, report):
    assert not re.search("Cartesian|NestedLoop", plan_of(report(spark, small_dir)))


@pytest.mark.parametrize("hot_id", ["placeholder", None])
def test_duplicate_rows_do_not_skew_join(spark, small_dir, monkeypatch, hot_id):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    raw_df = read_table(session, small_dir, "raw_trips")
    row = validation.filter_valid_trips(raw_df).first().asDict() | {"id": hot_id}
    literal_cols = (
        F.lit(row[name] and str(row[name])).cast(dtype).alias(name)
        for name, dtype in raw_df.dtypes
    )
    duplicates_df = session.range(0, 6400, 1, 64).select(*literal_cols)
    validated_df = validation.with_failure_reasons(raw_df.union(duplicates_df))
    partition_counts_df = validated_df.groupBy(F.spark_partition_id()).agg(
        F.count("stage").alias("rows")
    )
    max_count_df = partition_counts_df.agg(F.max("rows"))
    assert max_count_df.first()[0] < 6400 / 3
