"""Intermediate tables used as inputs by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.csv_records import parse_trips, record_lines
from tripflow.operators.features import add_all_features, add_features
from tripflow.operators.requests import check_requests
from tripflow.operators.sampling import exact_split
from tripflow.operators.validation import filter_valid_trips
from tripflow.sources.storage import materialize
from tripflow.sources.tables import read_table


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid historical trips with their features. Unused columns are not computed."""
    return add_features(filter_valid_trips(read_table(spark, data_dir, "raw_trips")))


def split_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize valid trips with features (all, or only ``columns``) for reuse and add ``split``."""
    trips = filter_valid_trips(read_table(spark, data_dir, "raw_trips"))
    features_df = (
        add_features(trips).select(*columns) if columns else add_all_features(trips)
    )
    return exact_split(materialize(features_df, "features"))


def filter_split(trips: DataFrame, name: str) -> DataFrame:
    """Return the rows in the named split, ``train`` or ``validation``."""
    return trips.filter(F.col("split") == name)


def read_delivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV lines into raw trips, each with its source ``file_name``."""
    return parse_trips(record_lines(read_table(spark, data_dir, "trip_csv_lines")))


def read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate the logged requests. Redeliveries are exact duplicates."""
    return check_requests(read_table(spark, data_dir, "eta_requests").distinct())


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_traffic_windows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the reference and current traffic windows for drift monitoring."""
    return read_tables(spark, data_dir, "baseline_traffic", "live_traffic")


def read_served_and_outcomes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "served_etas", "trip_outcomes")
