import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripflow.operators import sampling
from tripflow.operators.lookups import Lookup, collect_at_most
from tripflow.operators.ordering import number_rows
from tripflow.plans.ingestion import sample_raw_trips
from tripflow.plans.preparation import approx_stable_split
from tripflow.sources.tables import read_table


def ids(spark, count: int):
    return spark.range(count).select(F.concat(F.lit("id"), "id").alias("id"))


def collect_validation_ids(split_df) -> set[str]:
    return {row.id for row in split_df.collect() if row.split == "validation"}


def test_sample_is_subset_independent_of_partitioning(spark, any_dir):
    raw_df = read_table(spark, any_dir, "raw_trips")
    sample = Counter(map(repr, sample_raw_trips(spark, any_dir).collect()))
    assert sample.total() == 1000
    assert sample <= Counter(map(repr, raw_df.collect()))
    assert sample == Counter(
        map(repr, sampling.exact_sample(raw_df.repartition(7), 1000).collect())
    )
    assert sample != Counter(
        map(repr, sampling.exact_sample(raw_df, 1000, seed=1).collect())
    )


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(30_000).select(F.expr("if(id % 3 = 0, NULL, id) AS id"))
    sample = Counter(row.id for row in sampling.exact_sample(df, 3000).collect())
    assert sample.total() == 3000
    assert sample[None] == pytest.approx(1000, abs=100)


def test_sample_is_unchanged_above_single_task_sort_limit(spark, monkeypatch):
    df = spark.range(3000).select(F.expr("if(id % 3 = 0, -1, id) AS id"))
    expected = sorted(sampling.exact_sample(df, 500).collect())
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 10)
    assert sorted(sampling.exact_sample(df, 500).collect()) == expected


def test_long_keys_are_not_collected_or_broadcast(spark):
    keys_df = spark.range(3).selectExpr("repeat('x', int(id) * 5000) AS key")
    lookup = Lookup(keys_df.withColumn("size", F.length("key")), ["key"])
    assert not lookup.is_small
    assert sorted(row.size for row in lookup.attach(keys_df).collect()) == [
        0,
        5000,
        10_000,
    ]


def test_sample_larger_than_table_returns_all_rows(spark):
    df = spark.range(9).select((F.col("id") % 2).alias("id"))
    assert sorted(sampling.exact_sample(df, 10).collect()) == sorted(df.collect())


@pytest.mark.parametrize("count", [0, 1, 5, 6, 15, 2001])
def test_exact_split_holds_out_first_20_percent_in_hash_order(
    spark, monkeypatch, count
):
    monkeypatch.setattr(sampling, "PREFIX_DIGITS", 1)
    monkeypatch.setattr(sampling, "MAX_SORTED_ROWS", 20)
    trip_ids = (f"id{i}" for i in range(count))
    sorted_ids = sorted(
        trip_ids, key=lambda trip_id: hashlib.md5(f"42|{trip_id}".encode()).hexdigest()
    )
    assert collect_validation_ids(sampling.exact_split(ids(spark, count))) == set(
        sorted_ids[: -(-count // 5)]
    )


def test_stable_split_preserves_assignments_when_table_grows(spark):
    ids_before, ids_after = (
        collect_validation_ids(sampling.stable_split(ids(spark, n)))
        for n in (2000, 10_000)
    )
    assert ids_before == {trip_id for trip_id in ids_after if int(trip_id[2:]) < 2000}
    assert len(ids_after) == pytest.approx(2000, abs=201)


def test_stable_split_holds_out_about_20_percent_of_history(spark, any_dir):
    counts = Counter(row.split for row in approx_stable_split(spark, any_dir).collect())
    assert (
        abs(counts["validation"] - counts.total() / 5)
        <= 2 * math.sqrt(counts.total()) + 1
    )


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = number_rows(
        session.range(1000).repartition(5), [F.desc("id")], "place"
    )
    assert sorted(numbered_df.collect()) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 2 things"):
        collect_at_most(spark.range(3), 2, "things")
