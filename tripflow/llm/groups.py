"""Skew-tolerant joins for adding group aggregates and lookup columns to rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import columns_except
from tripflow.operators.lookups import Lookup

# Each salt takes one bit of a bigint bitmask.
SALTS = 64


def with_group_aggregates(
    df: DataFrame,
    group_key: str,
    *agg_exprs: Column,
    spread_by: Sequence[str] = ("doc_id",),
    then: Callable[[DataFrame], DataFrame] = lambda aggregates: aggregates,
) -> DataFrame:
    """Add aggregates per non-null ``group_key`` to each row, like a window aggregation.

    Unlike a window, this never shuffles a whole group into one partition. Rows are partially
    aggregated in each task, and the results are joined back on the key and a salt hashed from
    ``spread_by``. A group's aggregates are replicated only for the salts its rows use, so small
    groups add no overhead. ``then`` can filter the aggregated DataFrame, which drops the rows of
    the removed groups, or join more columns to it.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), F.lit(SALTS)))
    salt_bitmask = F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")
    aggregates = then(salted.groupBy(group_key).agg(salt_bitmask, *agg_exprs))
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda n: F.getbit("_salts", n) == 1
    )
    salted_aggregates = aggregates.withColumn("_salt", F.explode(salts)).drop("_salts")
    return salted.join(salted_aggregates, [group_key, "_salt"]).drop("_salt")


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` by matching ``join_key`` to its unique ``key`` column.

    Uses a broadcast join if the lookup table is small and a salted join otherwise. ``df`` may have
    any column names; those that collide with an added lookup column are replaced.
    """
    value_cols = lookup_df.drop("key").columns
    keyed_df = df.select(
        join_key.alias("key"), F.struct(*columns_except(df, value_cols)).alias("row")
    )
    return (
        Lookup(lookup_df, ["key"]).attach(keyed_df, "left").select("row.*", *value_cols)
    )
