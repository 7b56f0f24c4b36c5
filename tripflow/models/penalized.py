"""Gradient boosting with L1/L2 leaf regularization and per-tree feature sampling, which MLlib lacks.

Trees are trained sequentially, each on the residuals of all previous trees.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tripflow.config import BoostingSettings
from tripflow.models import growth
from tripflow.models.training_set import Binning, TrainingSet
from tripflow.models.trees import LABEL_SCALE, NODE, Tree, TreePlan
from tripflow.session import pickle_module_by_value
from tripflow.sources import storage

pickle_module_by_value(__name__)

# Fitted trees are serialized with each task until reapplying them costs more than caching updated
# residuals. Caching costs about MAX_REPEATED_STEPS tree traversal steps per row, and task startup
# overhead is equivalent to processing TASK_START_ROWS additional rows.
MAX_REPEATED_STEPS = 300
TASK_START_ROWS = 200_000
TREES_PER_CHECKPOINT = 32


def build_tree_plans(
    settings: BoostingSettings, bins: np.ndarray, seed: int, scale: float = LABEL_SCALE
) -> list[TreePlan]:
    rng = np.random.default_rng(seed)
    num_sampled = max(1, round(settings.feature_share * len(bins)))
    return [
        TreePlan(
            bins=np.where(rng.permutation(len(bins)) < num_sampled, bins, 0),
            draw_chances=np.array([1 - settings.row_share]),
            shuffler=rng.integers(2**64, dtype=np.uint64) | np.uint64(1),
            max_depth=settings.max_depth,
            min_leaf_rows=settings.min_leaf_rows,
            l1=settings.l1 * (scale / LABEL_SCALE),
            l2=settings.l2,
            rate=settings.learning_rate,
        )
        for _ in range(settings.trees)
    ]


def fit_boosted_trees(
    bundles: RDD, num_rows: int, plans: list[TreePlan], cell_rows: int
) -> Iterator[Tree]:
    """Fit one tree per plan. At most two residual RDDs are cached at a time."""
    rows_per_task = num_rows / bundles.getNumPartitions()
    residuals = growth.Residuals(bundles)
    cached_rdds = []
    try:
        for i, plan in enumerate(plans):
            num_pending, checkpoint_due = (
                len(residuals.finished),
                i % TREES_PER_CHECKPOINT == 0,
            )
            steps = math.comb(num_pending + 1, 2) * rows_per_task * plan.max_depth**2
            if num_pending and (
                checkpoint_due
                or steps > MAX_REPEATED_STEPS * (rows_per_task + TASK_START_ROWS)
            ):
                residuals = residuals.settled(checkpoint=checkpoint_due)
                cached_rdds.append(residuals.bundles)
            tree = growth.grow_tree(residuals, plan, cell_rows)
            residuals = residuals.minus(tree)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            yield tree
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


@dataclass(frozen=True)
class PenalizedModel:
    """Regularized boosting model that predicts the ``mean`` label plus the sum of its ``trees``.

    Tree count and depth bound the model size. Leaf values are integer multiples of ``1 / scale``.
    """

    binning: Binning
    mean: float
    trees: list[Tree]
    scale: float = LABEL_SCALE

    @property
    def features(self) -> list[str]:
        return self.binning.preparation.features

    @property
    def tree_count(self) -> int:
        return len(self.trees)

    @classmethod
    def fit(
        cls, training_set: TrainingSet, settings: BoostingSettings
    ) -> "PenalizedModel":
        binning = training_set.binning(settings.max_bins)
        plans = build_tree_plans(settings, binning.bins, training_set.seed)
        with growth.bundled(training_set, binning) as bundles:
            trees = list(
                fit_boosted_trees(
                    bundles, training_set.labels.rows, plans, settings.cell_rows
                )
            )
        return cls(binning, training_set.labels.mean, trees)

    def predict(self, df: DataFrame) -> DataFrame:
        scored_df = growth.with_ensemble_prediction(
            df, self.binning, self.trees, self.scale
        )
        return scored_df.withColumn(
            "predicted_log", scored_df["_sum"] + self.mean
        ).drop("_sum")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        buffer = io.BytesIO()
        nodes = [tree.nodes for tree in self.trees]
        all_nodes = np.concatenate([np.empty(0, NODE), *nodes])
        np.savez(
            buffer,
            mean=self.mean,
            nodes=all_nodes,
            bounds=np.cumsum([0, *map(len, nodes)]),
        )
        storage.write_bytes(spark, f"{model_dir}/trees.npz", buffer.getvalue())
        self.binning.save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PenalizedModel":
        archive = np.load(
            io.BytesIO(storage.read_bytes(spark, f"{model_dir}/trees.npz"))
        )
        trees = [
            Tree(nodes) for nodes in np.split(archive["nodes"], archive["bounds"])[1:-1]
        ]
        return cls(Binning.load(spark, model_dir), float(archive["mean"]), trees)
