"""ETA calibration and prediction interval coverage metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import finite_or_null
from tripflow.functions.temporal import week_start
from tripflow.operators.lookups import Lookup
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.sources.storage import materialize

# Lower bound of each ETA band, in minutes.
ETA_BANDS = (0, 5, 10, 15, 20, 30, 45, 60)
# Quantiles for a 90% prediction interval.
RANGE_QUANTILES = {"low_factor": 0.05, "high_factor": 0.95}


def calibration(pairs_df: DataFrame) -> DataFrame:
    """Compute mean predicted and actual minutes and the late-trip rate per model and ETA band.

    Negative ETAs are assigned to the first band.
    """
    eta = F.col("eta_minutes")
    actual = F.col("trip_duration") / 60
    band = F.greatest(F.lit(0), *(F.when(eta >= start, start) for start in ETA_BANDS))
    return pairs_df.groupBy("model_name", band.alias("from_minutes")).agg(
        F.count("*").alias("pair_count"),
        F.avg(eta).alias("mean_eta"),
        F.avg(actual).alias("mean_actual"),
        F.avg((actual > eta).cast("int")).alias("late_share"),
    )


def range_coverage(pairs_df: DataFrame) -> DataFrame:
    """Compute a multiplicative ETA prediction interval and its coverage per model and week.

    The bounds are quantiles of the previous week's actual-to-predicted duration ratio, using only
    labels reported by the end of that week. Non-positive ETAs are excluded throughout.
    """
    keys = ["model_name", "week_start"]
    ratio = F.col("ratio")
    ratios_df = pairs_df.filter(F.col("eta_minutes") > 0).select(
        "model_name",
        week_start(F.col("served_at")).alias("week_start"),
        F.to_date("reported_at").alias("reported_date"),
        (F.col("trip_duration") / 60 / F.col("eta_minutes")).alias("ratio"),
    )
    ratios_df = materialize(ratios_df, "ratios")
    prior_week_df = ratios_df.withColumn("week_start", F.date_add("week_start", 7))
    intervals_df = aggregate_with_quantiles(
        prior_week_df.filter(F.col("reported_date") < F.col("week_start")),
        keys,
        finite_or_null(ratio),
        RANGE_QUANTILES,
        F.count("*").alias("basis_pairs"),
    )
    is_covered = ratio.between(F.col("low_factor"), F.col("high_factor"))
    return (
        Lookup(intervals_df, keys)
        .attach(ratios_df)
        .groupBy(*intervals_df.columns)
        .agg(
            F.count("*").alias("pair_count"),
            F.avg(is_covered.cast("int")).alias("held_share"),
        )
    )
