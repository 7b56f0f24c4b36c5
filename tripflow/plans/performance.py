"""Evaluate deployed models against actual trip durations."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.config import DEFAULT_CONFIG
from tripflow.operators import calibration, outcomes
from tripflow.plans.inputs import read_served_and_outcomes
from tripflow.sources.tables import read_table

CHAMPION = DEFAULT_CONFIG.monitoring.champion


def align_predictions_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join champion predictions to actual durations, keeping unmatched rows from both sides."""
    return outcomes.join_outcomes(*read_served_and_outcomes(spark, data_dir), CHAMPION)


def label_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily label coverage and delay, which indicate how reliable the error metrics are."""
    return outcomes.label_delays(*read_served_and_outcomes(spark, data_dir), CHAMPION)


def production_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAE and RMSE in minutes."""
    return outcomes.model_errors(*read_served_and_outcomes(spark, data_dir))


def production_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models per week, reporting the same four metrics as training."""
    return outcomes.weekly_leaderboard(
        outcomes.pairs(*read_served_and_outcomes(spark, data_dir))
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare shadow models with the champion on shared rides and flag which, if any, to promote."""
    return outcomes.evaluate_challengers(
        *read_served_and_outcomes(spark, data_dir), CHAMPION
    )


def challenger_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each shadow model's error differs significantly from the champion's."""
    return outcomes.gains_over_champion(
        *read_served_and_outcomes(spark, data_dir), CHAMPION
    )


def rolling_production_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily and rolling 7-day error to detect degradation."""
    return outcomes.rolling_errors(
        outcomes.pairs(*read_served_and_outcomes(spark, data_dir))
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the champion's error by vendor, rush hour and trip distance, with all subtotals."""
    labeled_predictions = outcomes.pairs(
        *read_served_and_outcomes(spark, data_dir), CHAMPION
    )
    return outcomes.segment_errors(
        labeled_predictions, read_table(spark, data_dir, "live_traffic")
    )


def eta_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and actual durations per model and ETA bucket."""
    return calibration.calibration(
        outcomes.pairs(*read_served_and_outcomes(spark, data_dir))
    )


def eta_range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coverage of each model's 90% prediction interval, fitted on the previous week."""
    return calibration.range_coverage(
        outcomes.pairs(*read_served_and_outcomes(spark, data_dir))
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error per model and day."""
    return outcomes.largest_errors(
        outcomes.pairs(*read_served_and_outcomes(spark, data_dir))
    )
