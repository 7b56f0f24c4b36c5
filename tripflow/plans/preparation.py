"""Split trips into train and validation sets, and report preprocessing parameters and output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.numeric import TOLERANCE, is_finite, balanced_sum
from tripflow.models.preparation import Preparation, learn_scalings, level_report
from tripflow.operators.lookups import create_local_df
from tripflow.operators.sampling import stable_split
from tripflow.plans.inputs import (
    history_features,
    filter_split,
    split_history,
    read_traffic_windows,
)
from tripflow.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean trips to a deterministic 80/20 train/validation split with exact sizes."""
    return split_history(spark, data_dir, "id")


def approx_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips approximately 80/20, keeping assignments stable as the dataset grows."""
    return stable_split(history_features(spark, data_dir).select("id"))


def numeric_prep_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each numeric feature's imputation value, center and scale on the training rows only."""
    train = filter_split(
        split_history(spark, data_dir, "id", *NUMERIC_FEATURES), "train"
    )
    rows = (
        (name, feature_no, scaling.fill_value, scaling.center, scaling.spread)
        for feature_no, (name, scaling) in enumerate(
            learn_scalings(train, NUMERIC_FEATURES).items(), 1
        )
    )
    schema = "feature string, feature_no int, fill_value double, center double, spread double"
    return create_local_df(spark, rows, schema).withColumns(
        {
            name: F.when(F.abs(name) <= TOLERANCE, 0.0).otherwise(F.col(name))
            for name in ("fill_value", "center")
        }
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category levels with one-hot index and imputation flag, plus those unseen in training."""
    trips = split_history(spark, data_dir, "id", *CATEGORICAL_FEATURES)
    return level_report(trips, CATEGORICAL_FEATURES)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's imputed, standardized and one-hot encoded feature vector and its label."""
    trips = split_history(spark, data_dir)
    preprocessor = Preparation.learn(
        filter_split(trips, "train"), NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
    matrix = preprocessor.with_vector(trips, "features", standardized=True)
    return matrix.select("id", "split", "features", F.col(TARGET).alias("label"))


def impute_live_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing on the reference window and apply it to the current rides."""
    reference, current = read_traffic_windows(spark, data_dir)
    z_score_cols = {"trip_distance": "distance_z", "passenger_count": "passenger_z"}
    one_hot_cols = {"vendor_id": "vendor_slots", "store_and_fwd_flag": "flag_slots"}
    preprocessor = Preparation.learn(reference, list(z_score_cols), list(one_hot_cols))
    missing_flags = [~is_finite(F.col(name)) for name in z_score_cols] + [
        F.isnull(name) for name in one_hot_cols
    ]
    rides = current.select("ride_id", *z_score_cols, *one_hot_cols).distinct()
    for name, alias in one_hot_cols.items():
        rides = preprocessor.categorical[name].with_indicators(rides, name, alias)
    return rides.select(
        "ride_id",
        *(
            preprocessor.standardized(name).alias(alias)
            for name, alias in z_score_cols.items()
        ),
        *one_hot_cols.values(),
        balanced_sum([flag.cast("int") for flag in missing_flags]).alias(
            "filled_cells"
        ),
    )
