"""Evaluation of served predictions against actual durations, which arrive late and get corrected.

A ride's label is its latest positive reported duration. A pair is a finite-ETA prediction joined
to its ride's label. Both sides are deduplicated to one row per ride (and model) before the join,
so no single ride can cause skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.metrics import duration_metrics, mean_absolute, root_mean_square
from tripflow.functions.numeric import finite_or_null, is_finite
from tripflow.functions.temporal import is_rush_hour, seconds_between, week_start
from tripflow.operators.lookups import Lookup
from tripflow.operators.ordering import trailing_sums
from tripflow.operators.predictions import deduplicate_predictions
from tripflow.operators.quantiles import aggregate_with_quantiles
from tripflow.sources.storage import materialize

# Minimum trip distance in miles for each band.
DISTANCE_BANDS = {"long": 10, "medium": 2, "short": 0}
# The z-score for a 95% confidence interval, and the minimum sample size for it to be reliable.
INTERVAL_WIDTH, MIN_COMPARED_RIDES = 1.96, 30


def is_valid_report() -> Column:
    return F.isnotnull("trip_duration") & (F.col("trip_duration") > 0)


def latest_report() -> Column:
    """Aggregate valid reports to the latest one, breaking ties by longest duration."""
    return F.max(F.struct("reported_at", "trip_duration"))


def labels(outcomes: DataFrame) -> DataFrame:
    valid = outcomes.filter(is_valid_report())
    return (
        valid.groupBy("ride_id")
        .agg(latest_report().alias("last"))
        .select("ride_id", "last.*")
    )


def _is_labeled_prediction() -> Column:
    return is_finite(F.col("eta_minutes")) & F.isnotnull("trip_duration")


def pairs(
    predictions: DataFrame, outcomes: DataFrame, model_name: str | None = None
) -> DataFrame:
    finite_predictions = predictions.filter(is_finite(F.col("eta_minutes")))
    return deduplicate_predictions(finite_predictions, model_name).join(
        labels(outcomes), "ride_id"
    )


def error_minutes() -> Column:
    """Return the signed prediction error in minutes, positive for an overestimate."""
    return F.col("eta_minutes") - F.col("trip_duration") / 60


def error_seconds() -> Column:
    return F.col("eta_minutes") * 60 - F.col("trip_duration")


def _error_metrics(error: Column) -> list[Column]:
    metrics = {"mae_minutes": mean_absolute, "rmse_minutes": root_mean_square}
    return [metric(error).alias(name) for name, metric in metrics.items()]


def join_outcomes(
    predictions: DataFrame, outcomes: DataFrame, model_name: str
) -> DataFrame:
    """Full outer join a model's predictions with the labels, returning one row per ride."""
    status = (
        F.when(F.isnull("served_at"), "no_prediction")
        .when(F.isnull("trip_duration"), "no_outcome")
        .otherwise("matched")
    )
    return (
        deduplicate_predictions(predictions, model_name)
        .join(labels(outcomes), "ride_id", "full")
        .select(
            "ride_id",
            status.alias("match_status"),
            "served_at",
            "eta_minutes",
            "reported_at",
            (F.col("trip_duration") / 60).alias("actual_minutes"),
            seconds_between(F.col("served_at"), F.col("reported_at")).alias(
                "label_delay_seconds"
            ),
        )
    )


def label_delays(
    predictions: DataFrame, outcomes: DataFrame, model_name: str
) -> DataFrame:
    """Compute a model's label coverage and label delay quantiles per serving date."""
    rides = join_outcomes(predictions, outcomes, model_name).filter(
        F.isnotnull("served_at")
    )
    delays = rides.select(
        F.to_date("served_at").alias("served_date"), "label_delay_seconds"
    )
    delay_hours = F.col("label_delay_seconds") / 3600
    return aggregate_with_quantiles(
        materialize(delays, "label-delays"),
        ["served_date"],
        delay_hours,
        {"median_delay_hours": 0.5, "p95_delay_hours": 0.95},
        F.count("*").alias("prediction_count"),
        (F.count(delay_hours) / F.count("*")).alias("labelled_share"),
    )


def model_errors(
    predictions: DataFrame, outcomes: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Count each model's predictions by status and compute its pairs' MAE and RMSE in minutes."""
    has_label = F.isnotnull("trip_duration")
    return (
        deduplicate_predictions(predictions, model_name)
        .join(labels(outcomes), "ride_id", "left")
        .groupBy("model_name")
        .agg(
            F.count("*").alias("prediction_count"),
            F.count_if(~has_label).alias("unlabelled_count"),
            F.count_if(has_label & ~_is_labeled_prediction()).alias("unusable_count"),
            F.count_if(_is_labeled_prediction()).alias("pair_count"),
            *_error_metrics(F.when(_is_labeled_prediction(), error_minutes())),
        )
    )


def weekly_leaderboard(pairs_df: DataFrame) -> DataFrame:
    """Rank models by RMSE within each week, reporting the same metrics as training."""
    eta_seconds = F.greatest(F.col("eta_minutes") * 60, F.lit(0.0))
    rank_window = Window.partitionBy("week_start").orderBy("rmse_sec", "model_name")
    return (
        pairs_df.groupBy(
            week_start(F.col("served_at")).alias("week_start"), "model_name"
        )
        .agg(
            F.count("*").alias("pair_count"),
            *duration_metrics(
                F.log1p(eta_seconds), F.col("trip_duration"), eta_seconds
            ),
        )
        .withColumn("model_rank", F.row_number().over(rank_window))
    )


def evaluate_challengers(
    predictions: DataFrame, outcomes: DataFrame, champion: str
) -> DataFrame:
    """Compare challengers with the champion on shared rides and flag at most one for promotion."""
    champion_errors = pairs(predictions, outcomes, champion).select(
        "ride_id", "trip_duration", error_seconds().alias("to_beat")
    )
    rmse_ratio = F.try_divide("candidate_rmse_sec", "champion_rmse_sec")
    candidates = (
        deduplicate_predictions(predictions.filter(F.col("model_name") != champion))
        .join(champion_errors, "ride_id", "left")
        .groupBy("model_name")
        .agg(
            F.count_if(_is_labeled_prediction()).alias("shared_rides"),
            root_mean_square(F.when(_is_labeled_prediction(), error_seconds())).alias(
                "candidate_rmse_sec"
            ),
            root_mean_square(F.when(_is_labeled_prediction(), F.col("to_beat"))).alias(
                "champion_rmse_sec"
            ),
        )
        .withColumns(
            {
                "rmse_ratio": rmse_ratio,
                "passed": F.coalesce(rmse_ratio < 1, F.lit(False)),
            }
        )
    )
    results = Lookup(candidates, ["model_name"]).figures
    best = results.filter("passed").orderBy("rmse_ratio", "model_name").first()
    return results.withColumn(
        "promote", F.col("model_name").eqNullSafe(best and best.model_name)
    )


def gains_over_champion(
    predictions: DataFrame, outcomes: DataFrame, champion: str
) -> DataFrame:
    """Compute the MAE reduction in seconds for each model that shares rides with the champion.

    Gains are paired differences per ride, which controls for ride difficulty. The ``verdict`` is
    ``better`` or ``worse`` only if the 95% confidence interval excludes 0. With fewer than
    ``MIN_COMPARED_RIDES`` shared rides, the interval is null and the verdict is ``undecided``.
    """
    abs_error = F.abs(error_seconds())
    champion_errors = pairs(predictions, outcomes, champion).withColumn(
        "to_beat", abs_error
    )
    challengers = predictions.filter(
        (F.col("model_name") != champion) & is_finite(F.col("eta_minutes"))
    )
    gain = F.col("to_beat") - abs_error
    n_rides = F.count("*")
    margin = F.when(
        n_rides >= MIN_COMPARED_RIDES, INTERVAL_WIDTH * F.stddev(gain) / F.sqrt(n_rides)
    )
    verdict = F.when(F.col("low_sec") > 0, "better").when(
        F.col("high_sec") < 0, "worse"
    )
    return (
        deduplicate_predictions(challengers)
        .join(champion_errors.select("ride_id", "trip_duration", "to_beat"), "ride_id")
        .groupBy("model_name")
        .agg(
            n_rides.alias("shared_rides"),
            F.avg((gain > 0).cast("int")).alias("closer_share"),
            F.avg(gain).alias("gain_sec"),
            finite_or_null(F.avg(gain) - margin).alias("low_sec"),
            finite_or_null(F.avg(gain) + margin).alias("high_sec"),
        )
        .withColumn("verdict", verdict.otherwise("undecided"))
    )


def rolling_errors(pairs_df: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily and pooled trailing-window error metrics per model and calendar day."""
    error = error_minutes()
    daily = pairs_df.groupBy(
        "model_name", F.to_date("served_at").alias("served_date")
    ).agg(
        F.count("*").alias("pairs"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
    )
    return trailing_sums(daily, "model_name", "served_date", days).select(
        "model_name",
        "served_date",
        F.col("pairs").alias("day_pairs"),
        F.sqrt(F.try_divide("squared", "pairs")).alias("day_rmse"),
        "window_pairs",
        F.try_divide("window_absolute", "window_pairs").alias("window_mae"),
        F.sqrt(F.try_divide("window_squared", "window_pairs")).alias("window_rmse"),
    )


def segment_errors(pairs_df: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute error metrics by vendor, time of day and distance band, including all subtotals."""
    rides = traffic.select("ride_id", "vendor_id", "trip_distance").dropDuplicates(
        ["ride_id"]
    )
    miles = F.col("trip_distance")
    error = error_minutes()
    bands = (
        F.when(finite_or_null(miles) >= low, band)
        for band, low in DISTANCE_BANDS.items()
    )
    segments = {
        "vendor": F.coalesce(F.col("vendor_id").cast("string"), F.lit("unknown")),
        "period": F.when(is_rush_hour(F.col("served_at")), "rush").otherwise(
            "off_peak"
        ),
        "distance_band": F.coalesce(*bands, F.lit("unknown")),
    }
    sums = {
        "pairs": F.lit(1),
        "signed": error,
        "absolute": F.abs(error),
        "squared": error * error,
    }
    # The cube expands each input row eightfold, so pre-aggregate to the finest grain first.
    segment_totals = (
        pairs_df.join(rides, "ride_id", "left")
        .groupBy(*(segment.alias(name) for name, segment in segments.items()))
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    )
    pair_count = F.sum("pairs")
    return (
        segment_totals.cube(*segments)
        .agg(
            pair_count.alias("pair_count"),
            (F.sum("signed") / pair_count).alias("bias_minutes"),
            (F.sum("absolute") / pair_count).alias("mae_minutes"),
            F.sqrt(F.sum("squared") / pair_count).alias("rmse_minutes"),
        )
        .fillna("all", list(segments))
    )


def largest_errors(pairs_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest absolute errors per model and day. Only each task's top N are shuffled."""
    rank_window = Window.partitionBy("model_name", "served_date").orderBy(
        F.desc("miss_seconds"), "ride_id"
    )
    errors = pairs_df.withColumns(
        {
            "served_date": F.to_date("served_at"),
            "miss_seconds": F.round(F.abs(error_seconds()), 3),
        }
    )
    return errors.select(
        "model_name",
        "served_date",
        F.row_number().over(rank_window).alias("miss_rank"),
        "ride_id",
        "eta_minutes",
        F.col("trip_duration").alias("actual_seconds"),
        "miss_seconds",
    ).filter(F.col("miss_rank") <= top_n)
