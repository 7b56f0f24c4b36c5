"""Unregularized gradient boosting with early stopping and per-iteration error reporting.

The first tree has full weight. The learning rate applies to every subsequent tree.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.config import BoostingSettings
from tripflow.functions.hashing import hash_to_uniform
from tripflow.models import growth
from tripflow.models.growth import Examples
from tripflow.models.penalized import (
    TREES_PER_CHECKPOINT,
    PenalizedModel,
    fit_boosted_trees,
    build_tree_plans,
)
from tripflow.models.training_set import LabelStats, TrainingSet
from tripflow.models.trees import Tree
from tripflow.schemas import TARGET
from tripflow.session import pickle_module_by_value
from tripflow.sources import storage

pickle_module_by_value(__name__)

# The label range is quantized into at most 2**LABEL_BITS steps; a leaf value holds 31 bits.
LABEL_BITS = 29
# Number of trees evaluated per pass over the holdout set. The error is computed after each tree.
TREES_PER_EVALUATION = 8


def _compute_label_scale(labels: LabelStats) -> float:
    return 2.0 ** (LABEL_BITS - math.ceil(math.log2(max(labels.high - labels.low, 1))))


def _compute_staged_rmse(
    bundles: RDD, trees: Sequence[Tree], scale: float
) -> list[float]:
    """Return the RMSE after each boosting iteration, or NaNs if there are no rows."""

    def sum_squared_errors(bundle: tuple) -> np.ndarray:
        codes, residual, _ = Examples.expand(bundle)
        totals = [len(residual)]
        squared_errors = np.empty_like(residual)
        for tree in trees:
            residual -= tree.predict(codes)
            np.divide(
                np.square(residual, out=squared_errors), scale, out=squared_errors
            )
            # Round to integers so the result does not depend on summation order.
            totals.append(np.rint(squared_errors, out=squared_errors).sum())
        return np.array(totals)

    num_rows, *staged_sse = bundles.map(sum_squared_errors).fold(
        np.zeros(len(trees) + 1), np.add
    )
    return [
        math.sqrt(sse / scale / num_rows) if num_rows else math.nan
        for sse in staged_sse
    ]


def _apply_early_stopping(
    tree_iter: Iterator[Tree], holdout_rdd: RDD, scale: float
) -> list[Tree]:
    """Keep the first tree, then keep adding trees until one fails to reduce the holdout error."""
    trees = []
    errors = []
    residuals = growth.Residuals(holdout_rdd)
    cached_rdds = []
    try:
        for tree_batch in batched(tree_iter, TREES_PER_EVALUATION):
            trees += tree_batch
            errors += _compute_staged_rmse(residuals.bundles, tree_batch, scale)
            if len(non_improving := np.flatnonzero(np.diff(errors) >= 0)):
                return trees[: non_improving[0] + 1]
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            should_checkpoint = len(trees) % TREES_PER_CHECKPOINT < len(tree_batch)
            residuals = residuals.minus(*tree_batch).settled(
                checkpoint=should_checkpoint
            )
            cached_rdds.append(residuals.bundles)
        return trees
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _split_holdout(
    training: TrainingSet, fraction: float
) -> tuple[TrainingSet, TrainingSet | None]:
    """Split into training and holdout sets. Skip the holdout if either set would be empty."""
    is_holdout = hash_to_uniform(training.key) <= fraction
    splits = training.rows.filter(~is_holdout), training.rows.filter(is_holdout)
    if not fraction or any(df.isEmpty() for df in splits):
        return training, None
    return training.with_rows(splits[0]), training.with_rows(splits[1])


@dataclass(frozen=True)
class BoostedModel(PenalizedModel):
    @classmethod
    def fit(cls, training: TrainingSet, settings: BoostingSettings) -> "BoostedModel":
        binning = training.binning(settings.max_bins)
        scale = _compute_label_scale(training.labels)
        plans = build_tree_plans(settings, binning.bins, training.seed, scale)
        plans[0] = replace(plans[0], rate=1.0)
        training, holdout = _split_holdout(training, settings.holdout_share)
        labels = training.labels
        with (
            growth.bundled(
                training, binning, scale, sampled=settings.row_share < 1
            ) as bundles,
            closing(
                fit_boosted_trees(bundles, labels.rows, plans, settings.cell_rows)
            ) as trees,
        ):
            if holdout is None:
                return cls(binning, labels.mean, list(trees), scale)
            centered = replace(
                holdout, labels=holdout.labels._replace(mean=labels.mean)
            )
            with growth.bundled(centered, binning, scale, sampled=False) as holdout_rdd:
                return cls(
                    binning,
                    labels.mean,
                    _apply_early_stopping(trees, holdout_rdd, scale),
                    scale,
                )

    def staged_errors(self, df: DataFrame) -> list[float]:
        """Compute the RMSLE after each boosting iteration in a single pass."""
        examples = self.binning.preparation.with_vector(df, "vector").select(
            F.lit(0).cast("bigint").alias("key"), "vector", F.col(TARGET).alias("label")
        )
        bundles = growth.build_bundles(examples, self.binning, self.mean, self.scale)
        return _compute_staged_rmse(bundles, self.trees, self.scale)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        super().save(spark, model_dir)
        storage.write_json(spark, f"{model_dir}/scale.json", self.scale)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BoostedModel":
        scale = storage.read_json(spark, f"{model_dir}/scale.json")
        return replace(super().load(spark, model_dir), scale=scale)
