"""Training data with the label statistics, preprocessing and binning shared across models."""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.config import Config, LinearSettings
from tripflow.models.preparation import Preparation
from tripflow.models.trees import MAX_BINS
from tripflow.schemas import TARGET, require_columns
from tripflow.session import run_concurrently
from tripflow.sources import storage

GRID_STEPS = 2**14


@dataclass(frozen=True)
class Binning:
    """Feature discretization for tree models: each unscaled input is binned at its ``edges``."""

    preparation: Preparation
    edges: list[list[float]]

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.preparation.save(spark, model_dir)
        storage.write_json(spark, f"{model_dir}/edges.json", self.edges)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Binning":
        edges = storage.read_json(spark, f"{model_dir}/edges.json")
        return cls(Preparation.load(spark, model_dir), edges)

    @property
    def bins(self) -> np.ndarray:
        return np.array([len(cuts) + 1 for cuts in self.edges])

    @property
    def cuts(self) -> list[np.ndarray]:
        return [np.array(cuts, float) for cuts in self.edges]


def _quantile_cuts(
    train: DataFrame, preparation: Preparation, num_rows: int
) -> dict[str, np.ndarray]:
    """Compute approximate equal-frequency bin edges for each non-constant numeric feature.

    All rows are counted on a fine grid over the feature's range. This histogram has a bounded size
    and, unlike a quantile sketch, does not depend on the order in which partitions are merged.
    """
    grids = [
        (name, scaling.low, (scaling.high - scaling.low) / GRID_STEPS)
        for name, scaling in preparation.numeric.items()
        if scaling.low != scaling.high
    ]
    cells = [
        F.floor((preparation.filled(name) - low) / step) for name, low, step in grids
    ]
    cum_count = F.sum("count").over(Window.partitionBy("feature_no").orderBy("cell"))
    bins_before, bins_after = (
        F.floor(n * MAX_BINS / num_rows)
        for n in (cum_count - F.col("count"), cum_count)
    )
    boundaries_df = (
        train.select(
            F.posexplode(F.array(*cells).cast("array<int>")).alias("feature_no", "cell")
        )
        .groupBy("feature_no", "cell")
        .count()
        .select("feature_no", "cell", (bins_after - bins_before).alias("bins"))
        .filter(F.col("bins") > 0)
    )
    cuts = defaultdict(list)
    for feature_idx, cell, num_bins in sorted(boundaries_df.collect()):
        name, low, step = grids[feature_idx]
        cuts[name] += [low + step * (cell + 1)] * num_bins
    return {name: np.array(upper_edges[:-1]) for name, upper_edges in cuts.items()}


class LabelStats(NamedTuple):
    rows: int
    mean: float
    low: float
    high: float


def _describe_labels(train: DataFrame) -> LabelStats:
    stats = LabelStats(
        *train.agg(
            *(agg_fn(TARGET) for agg_fn in (F.count, F.avg, F.min, F.max))
        ).first()
    )
    if stats.rows == 0:
        raise ValueError("There are no training rows")
    # Round to keep models deterministic: the mean's low-order bits depend on summation order.
    return stats._replace(mean=round(stats.mean, 10))


@dataclass(frozen=True)
class TrainingSet:
    """Training rows and their fitted preprocessing. Persist the rows, as they are read many times."""

    rows: DataFrame
    labels: LabelStats
    preparation: Preparation
    quantile_cuts: dict[str, np.ndarray]
    seed: int

    @classmethod
    def learn(cls, train: DataFrame, config: Config) -> "TrainingSet":
        require_columns(train, ("id", TARGET, *config.features), "training columns")
        features = config.numeric_features, config.categorical_features
        label_stats, preparation = run_concurrently(
            train.sparkSession,
            [
                partial(_describe_labels, train),
                partial(Preparation.learn, train, *features),
            ],
        )
        only_linear = all(
            isinstance(model, LinearSettings) for model in config.models.values()
        )
        cuts = (
            {} if only_linear else _quantile_cuts(train, preparation, label_stats.rows)
        )
        return cls(train, label_stats, preparation, cuts, config.seed)

    def with_rows(self, df: DataFrame) -> "TrainingSet":
        """Return a copy with different rows, such as a subset of folds, and the same preprocessing."""
        return replace(self, rows=df, labels=_describe_labels(df))

    def binning(self, max_bins: int) -> Binning:
        edges = []
        for name in self.preparation.numeric:
            cuts = self.quantile_cuts.get(name, np.empty(0))
            if len(np.unique(cuts)) >= max_bins:
                cuts = cuts[
                    [round(k * MAX_BINS / max_bins) - 1 for k in range(1, max_bins)]
                ]
            edges.append(np.unique(cuts).tolist())
        num_indicators = sum(
            levels.count for levels in self.preparation.categorical.values()
        )
        return Binning(self.preparation, edges + [[0.5]] * num_indicators)

    @property
    def key(self) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit("example"), "id")

    def examples(self) -> DataFrame:
        """Return each row's unscaled feature ``vector``, ``label`` and seeded sampling ``key``."""
        return self.preparation.with_vector(self.rows, "vector").select(
            self.key.alias("key"), "vector", F.col(TARGET).alias("label")
        )
