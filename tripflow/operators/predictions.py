"""Statistics of served ETAs that require no labels. Aggregations expect deduplicated input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import finite_or_null, in_range, is_finite
from tripflow.functions.temporal import week_start
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.sources.storage import materialize

STATISTICS = ("mean_eta", "median_eta", "std_eta", "min_eta", "max_eta", "p95_eta")
ETA_QUANTILES = {"median_eta": 0.5, "p95_eta": 0.95}
# A KLL sketch of this size uses about 20 KB and has a rank error of about 0.3%.
SKETCH_SIZE = 800


def deduplicate_predictions(
    predictions: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Deduplicate predictions for one model or all models. Redelivered rows are exact duplicates."""
    if model_name is None:
        return predictions.dropDuplicates(["ride_id", "model_name"])
    model_df = predictions.filter(F.col("model_name") == model_name).drop("model_name")
    return model_df.dropDuplicates(["ride_id"]).withColumn(
        "model_name", F.lit(model_name)
    )


def materialize_etas(
    predictions: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Materialize each prediction's model and ETA so multi-pass statistics deduplicate only once."""
    etas = deduplicate_predictions(predictions, model_name).select(
        "model_name", "eta_minutes"
    )
    return materialize(etas, "etas")


def range_counts(bounds: tuple[float, float]) -> list[Column]:
    """Return aggregates counting ETAs that are null, non-finite or outside the inclusive bounds."""
    invalid_count = F.count_if(~in_range(F.col("eta_minutes"), bounds))
    return [
        F.count("*").alias("prediction_count"),
        invalid_count.alias("invalid_count"),
        F.try_divide(invalid_count, F.count("*")).alias("invalid_rate"),
    ]


def check_eta_range(predictions: DataFrame, bounds: tuple[float, float]) -> DataFrame:
    """Count invalid ETAs per model. A model passes the quality check only if it has none."""
    check_cols = {
        "quality_passed": F.col("invalid_count") == 0,
        "minimum_allowed": F.lit(bounds[0]),
        "maximum_allowed": F.lit(bounds[1]),
    }
    return (
        predictions.groupBy("model_name")
        .agg(*range_counts(bounds))
        .withColumns(check_cols)
    )


def eta_statistics(
    predictions: DataFrame, keys: Sequence[str], *count_aggs: Column
) -> DataFrame:
    """Compute ``count_aggs`` per group, followed by the exact ``STATISTICS`` of the finite ETAs."""
    eta = finite_or_null(F.col("eta_minutes"))
    stats = aggregate_with_quantiles(
        predictions,
        keys,
        eta,
        ETA_QUANTILES,
        *count_aggs,
        F.avg(eta).alias("mean_eta"),
        F.stddev_pop(eta).alias("std_eta"),
        F.min(eta).alias("min_eta"),
        F.max(eta).alias("max_eta"),
    )
    return stats.select(
        *(name for name in stats.columns if name not in STATISTICS), *STATISTICS
    )


def summarize_predictions(predictions: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` per model, setting them to null if any of its ETAs is non-finite."""
    summary = eta_statistics(
        predictions,
        ["model_name"],
        F.count("*").alias("prediction_count"),
        F.count_if(~is_finite(F.col("eta_minutes"))).alias("non_finite_count"),
    )
    all_finite = F.col("non_finite_count") == 0
    return summary.withColumns(
        {name: F.when(all_finite, F.col(name)) for name in STATISTICS}
    )


def daily_sketches(predictions: DataFrame) -> DataFrame:
    """Build a KLL sketch of finite ETAs per model and day. Merging sketches preserves accuracy."""
    return (
        predictions.filter(is_finite(F.col("eta_minutes")))
        .groupBy("model_name", F.to_date("served_at").alias("served_date"))
        .agg(F.kll_sketch_agg_double("eta_minutes", SKETCH_SIZE).alias("sketch"))
    )


def quantiles_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall ``ETA_QUANTILES`` using only the daily sketches."""
    day = F.col("served_date")
    starts = {"day": day, "week": week_start(day), "all": F.lit(None).cast("date")}
    periods = (
        F.struct(F.lit(g).alias("grain"), s.alias("start")) for g, s in starts.items()
    )
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("model_name", "grain", "start")
        .agg(
            F.min(day).alias("first_day"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "model_name",
            "grain",
            F.coalesce("start", "first_day").alias("period_start"),
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            *(
                F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(
                    name
                )
                for name, probability in ETA_QUANTILES.items()
            ),
        )
    )
