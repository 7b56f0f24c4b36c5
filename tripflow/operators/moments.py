"""Single-pass means and covariances, and least-squares regression based on them."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Singular values of a correlation matrix below this fraction of the largest are rounding noise.
RANK_TOLERANCE = 1e-11
# Maximum number of tasks that merge a group's partial aggregates.
MERGE_PARTITIONS = 16

_MOMENTS_SCHEMA = "group int, rows bigint, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class LeastSquaresFit:
    """A fitted linear model. ``weights`` has one entry per feature, zero for excluded features."""

    intercept: float
    weights: np.ndarray
    is_unique: bool


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least-squares regression. The last column is the target.

    ``scatter`` is the sum of products of deviations from the means.
    """

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Moments":
        """Compute moments, shifting by the first row so constant columns have exactly zero scatter."""
        shifted = vectors - vectors[0]
        deviations = shifted - shifted.mean(axis=0)
        return cls(
            len(vectors), vectors[0] + shifted.mean(axis=0), deviations.T @ deviations
        )

    def __add__(self, other: "Moments") -> "Moments":
        row_count = self.rows + other.rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.rows * other.rows / row_count)
        mean = self.mean + delta * (other.rows / row_count)
        return Moments(row_count, mean, self.scatter + other.scatter + between_scatter)

    def about_zero(self) -> "Moments":
        """Return uncentered moments, so that ``least_squares`` fits without an intercept."""
        scatter = self.scatter + self.rows * np.outer(self.mean, self.mean)
        return Moments(self.rows, np.zeros_like(self.mean), scatter)

    def correlation(self, a: int, b: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        denom_sq = self.scatter[a, a] * self.scatter[b, b]
        return (
            float(np.clip(self.scatter[a, b] / np.sqrt(denom_sq), -1, 1))
            if denom_sq > 0
            else None
        )

    def least_squares(
        self, feature_indices: Sequence[int] | None = None
    ) -> LeastSquaresFit:
        """Regress the target on the given features, taking the minimum-norm standardized solution."""
        weights = np.zeros(len(self.mean) - 1)
        indices = (
            np.arange(len(weights))
            if feature_indices is None
            else np.array(feature_indices)
        )
        scale = np.sqrt(np.maximum(self.scatter[indices, indices], 0))
        scale[scale == 0] = 1
        correlations = self.scatter[np.ix_(indices, indices)] / np.outer(scale, scale)
        scaled_weights, _, rank, _ = np.linalg.lstsq(
            correlations, self.scatter[indices, -1] / scale, rcond=RANK_TOLERANCE
        )
        weights[indices] = scaled_weights / scale
        intercept = float(self.mean[-1] - weights @ self.mean[:-1])
        return LeastSquaresFit(intercept, weights, rank == len(indices))

    def rms_error(self, fit: LeastSquaresFit) -> float:
        """Compute the RMSE of a fit from these moments, without rescanning the data."""
        residual_weights = np.append(fit.weights, -1.0)
        variance = max(
            residual_weights @ self.scatter @ residual_weights / self.rows, 0.0
        )
        return float(
            np.sqrt(variance + (fit.intercept + residual_weights @ self.mean) ** 2)
        )


def _serialize_moments(group: int, moments: Moments) -> pa.RecordBatch:
    columns = {
        "rows": [moments.rows],
        "mean": [moments.mean],
        "scatter": [moments.scatter.ravel()],
    }
    return pa.record_batch({"group": pa.array([group], pa.int32())} | columns)


def _deserialize_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        for group, row_count, mean, scatter in (
            row.values() for row in batch.to_pylist()
        ):
            yield group, Moments(
                row_count, np.array(mean), np.reshape(scatter, (len(mean), -1))
            )


def _merge_by_group(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
    merged = {}
    for group, moments in partials:
        merged[group] = merged[group] + moments if group in merged else moments
    return merged


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        groups = batch["group"].to_numpy()
        vectors = batch["vector"].flatten().to_numpy().reshape(len(groups), -1)
        for group in np.unique(groups).tolist():
            yield group, Moments.of(vectors[groups == group])


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _serialize_moments(*item)
        for item in _merge_by_group(_batch_moments(batches)).items()
    )


def _merge_moment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        _serialize_moments(*item)
        for item in _merge_by_group(_deserialize_moments(batches)).items()
    )


def group_moments(
    df: DataFrame, vector: Column, group: Column | None = None
) -> dict[int, Moments]:
    """Compute the ``Moments`` of a null-free array column per integer ``group`` (0 by default).

    Each task emits one row per group, so ``group`` should have low cardinality, such as a month.
    """
    vectors = df.select(
        (F.lit(0) if group is None else group).cast("int").alias("group"),
        vector.cast("array<double>").alias("vector"),
    )
    partition_moments = vectors.mapInArrow(_partition_moments, _MOMENTS_SCHEMA)
    grouped = partition_moments.groupBy(
        "group", F.pmod(F.xxhash64("mean"), F.lit(MERGE_PARTITIONS))
    )
    merged = grouped.applyInArrow(_merge_moment_batches, _MOMENTS_SCHEMA).toArrow()
    partials = sorted(
        _deserialize_moments(merged.to_batches()),
        key=lambda item: item[1].mean.tolist(),
    )
    return _merge_by_group(partials)
