"""Permutation feature importance: the increase in a model's error when features are permuted."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.metrics import root_mean_square
from tripflow.models.packages import Model
from tripflow.operators.lookups import create_local_df
from tripflow.schemas import TARGET

# Values are permuted within random blocks of about this many rows to avoid a single-task sort.
BLOCK_ROWS = 10_000


def with_permuted_columns(
    rows: DataFrame, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add ``donor``, a struct of ``columns`` permuted across rows by hashing the unique ``id``."""
    id_hash = F.xxhash64(F.lit(seed), F.lit("donor"), "id")
    num_blocks = max(math.ceil(rows.count() / BLOCK_ROWS), 1)
    w = Window.partitionBy(F.pmod(id_hash, F.lit(num_blocks))).orderBy(id_hash)
    values = F.struct(*columns)
    return rows.withColumn(
        "donor", F.coalesce(F.lead(values).over(w), F.first(values).over(w))
    )


def permutation_importance(
    model: Model, trips: DataFrame, groups: Mapping[str, Sequence[str]], seed: int
) -> DataFrame:
    """Return the RMSLE with each feature group permuted, and its increase over the baseline.

    Correlated features, such as two distance measures, should be placed in the same group.
    All groups are scored in a single pass over the trips. Empty input gives an empty result.
    """

    def build_inputs(permuted: Sequence[str]) -> Column:
        values = (
            (F.col("donor")[n] if n in permuted else F.col(n)).alias(n)
            for n in features
        )
        return F.struct(*values)

    features = model.features
    trials = F.posexplode(F.array(*map(build_inputs, [(), *groups.values()]))).alias(
        "trial", "inputs"
    )
    trials_df = with_permuted_columns(trips, features, seed).select(TARGET, trials)
    scored_df = model.predict(trials_df.select(TARGET, "trial", "inputs.*"))
    error = root_mean_square(F.col("predicted_log") - F.col(TARGET))
    errors = [
        rmsle for _, rmsle in sorted(scored_df.groupBy("trial").agg(error).collect())
    ]
    ranked = sorted(zip(groups, errors[1:]), key=lambda item: (-item[1], item[0]))
    return create_local_df(
        trips.sparkSession,
        (
            (name, rmsle, rmsle - errors[0], rank)
            for rank, (name, rmsle) in enumerate(ranked, 1)
        ),
        "shuffled string, rmsle double, rmsle_increase double, importance_rank int",
    )
