"""Profile clean trips by time and location, and compute feature correlations and quantiles."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_cell, speed_mph, trip_endpoint
from tripflow.operators.features import AIRPORTS
from tripflow.operators.landmarks import with_nearest_landmarks
from tripflow.operators.lookups import Lookup, create_local_df
from tripflow.operators.moments import group_moments
from tripflow.operators.quantiles import approx_quantiles
from tripflow.operators.reshape import feature_name, unpivot_numeric
from tripflow.plans.inputs import history_features
from tripflow.schemas import COORDINATES, NUMERIC_FEATURES, TARGET
from tripflow.sources.tables import read_table

AIRPORT_RADIUS_MILES = 1.0
PROFILED_COLUMNS = (*NUMERIC_FEATURES, TARGET)


def _duration_quantiles() -> list[Column]:
    """Return aggregate expressions for the exact median and 95th percentile of trip duration.

    Safe for groups of any size: clean durations have at most 7,190 distinct values, and Spark
    stores only one counter per value.
    """
    quantiles = F.percentile("trip_duration", [0.5, 0.95])
    return [quantiles[0].alias("median_duration"), quantiles[1].alias("p95_duration")]


def hourly_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count, duration, distance and speed by day of week and hour."""
    median, _ = _duration_quantiles()
    return (
        history_features(spark, data_dir)
        .groupBy("pickup_dayofweek", "pickup_hour")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("trip_duration").alias("mean_duration"),
            median,
            F.avg("haversine_dist").alias("mean_distance"),
            F.avg(speed_mph(F.col("haversine_dist"), F.col("trip_duration"))).alias(
                "mean_speed"
            ),
        )
    )


def airport_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips by airport, direction and rush hour, including median and p95 duration."""
    legs = (
        F.struct(
            F.lit(airport).alias("airport"),
            F.lit(direction).alias("direction"),
            F.col(f"{airport}_{endpoint}_dist").alias("miles_away"),
        )
        for airport in AIRPORTS
        for direction, endpoint in (("from", "pickup"), ("to", "dropoff"))
    )
    return (
        history_features(spark, data_dir)
        .select("*", F.inline(F.array(*legs)))
        .filter(F.col("miles_away") <= AIRPORT_RADIUS_MILES)
        .groupBy("airport", "direction", "is_rush_hour")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg("haversine_dist").alias("mean_distance"),
            *_duration_quantiles(),
        )
    )


def pickup_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip share, distinct dropoff cells and duration quantiles per pickup grid cell."""
    cells = (
        history_features(spark, data_dir)
        .groupBy(*grid_cell(trip_endpoint("pickup")))
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct(*grid_cell(trip_endpoint("dropoff"))).alias(
                "dropoff_cells"
            ),
            *_duration_quantiles(),
        )
    )
    cells = Lookup(cells, ["cell_lat", "cell_lon"]).figures
    share = F.col("trip_count") / cells.agg(F.sum("trip_count")).scalar()
    return cells.select(
        *cells.columns[:3], share.alias("trip_share"), *cells.columns[3:]
    )


def nearest_landmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest landmark and its distance for each clean trip's pickup and dropoff."""
    trips = history_features(spark, data_dir).select("id", *COORDINATES)
    landmarks = read_table(spark, data_dir, "landmarks")
    return with_nearest_landmarks(trips, landmarks).drop(*COORDINATES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric features and target in a single pass."""
    names = sorted(PROFILED_COLUMNS)
    moments = group_moments(history_features(spark, data_dir), F.array(*names)).get(0)
    pairs = (
        (
            names[a],
            names[b],
            *((moments.correlation(a, b), moments.rows) if moments else (None, 0)),
        )
        for a, b in combinations(range(len(names)), 2)
    )
    schema = "column_a string, column_b string, correlation double, row_count bigint"
    return create_local_df(spark, pairs, schema)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles of the numeric features and target, with exact min and max."""
    deciles = approx_quantiles(F.col("value"), 10)
    return (
        unpivot_numeric(history_features(spark, data_dir), PROFILED_COLUMNS)
        .groupBy("feature_no")
        .agg(F.count("*").alias("value_count"), deciles.alias("deciles"))
        .select("*", F.posexplode("deciles").alias("decile", "estimate"))
        .select(feature_name(PROFILED_COLUMNS), "decile", "value_count", "estimate")
    )
