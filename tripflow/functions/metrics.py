"""Regression metrics as aggregate expressions, for grouped or global ``agg`` calls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("rmsle", "rmse_sec", "mae_sec", "r2")


def mean_absolute(error: Column) -> Column:
    return F.avg(F.abs(error))


def root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def clipped_seconds(predicted_log: Column) -> Column:
    """Convert a log-scale prediction to seconds for evaluation, clipping negatives to zero."""
    return F.when(predicted_log < 0, 0.0).otherwise(F.expm1(predicted_log))


def duration_metrics(
    predicted_log: Column,
    actual_seconds: Column,
    predicted_seconds: Column | None = None,
) -> list[Column]:
    """Return the ``METRICS`` aggregates: RMSLE, plus RMSE, MAE and R-squared computed on seconds.

    ``r2`` is null when all actual durations are equal.
    """
    if predicted_seconds is None:
        predicted_seconds = clipped_seconds(predicted_log)
    error = predicted_seconds - actual_seconds
    unexplained_variance_ratio = F.try_divide(
        F.avg(error * error), F.var_pop(actual_seconds)
    )
    metric_exprs = (
        root_mean_square(predicted_log - F.log1p(actual_seconds)),
        root_mean_square(error),
        mean_absolute(error),
        F.when(
            F.min(actual_seconds) < F.max(actual_seconds),
            1 - unexplained_variance_ratio,
        ),
    )
    return [expr.alias(name) for name, expr in zip(METRICS, metric_exprs)]
