"""Validate, featurize and deduplicate trips as they arrive.

Streams cannot retract emitted rows, so unlike in batch, validation does not reject duplicate IDs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators import csv_records, validation
from tripflow.operators.features import add_features
from tripflow.schemas import CLEAN_TRIP_TYPES, DATASET_TYPES, TRIP_TYPES, as_ddl
from tripflow.sources import storage
from tripflow.sources.deliveries import stream_delivery_records
from tripflow.sources.tables import stream_table
from tripflow.streaming import runtime


def _validate_trips(raw: DataFrame) -> DataFrame:
    return validation.coerce_trips(raw).withColumn("verdict", validation.row_verdict())


def start_validation(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Route each raw trip, with its ``verdict``, to ``valid_trips`` or ``rejected_trips``."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == "valid"
        with storage.cached(batch_df):
            storage.write_batch(
                batch_df.filter(is_valid), f"{output}/valid_trips", batch_id
            )
            storage.write_batch(
                batch_df.filter(~is_valid), f"{output}/rejected_trips", batch_id
            )

    return runtime.start_foreach_batch_query(
        _validate_trips(raw), route_batch, output, "valid_trips", every
    )


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    schema = as_ddl(TRIP_TYPES | {"verdict": "string"})
    valid_trips = storage.read_batches(spark, f"{output}/valid_trips", schema)
    return valid_trips.union(
        storage.read_batches(spark, f"{output}/rejected_trips", schema)
    )


def start_csv_features(
    spark: SparkSession, raw_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each new CSV file in ``raw_dir`` once and append its valid trips to ``features``.

    Invalid records are written to ``malformed_lines`` or ``rejected_deliveries``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("verdict") == "valid"
        is_malformed = F.isnotnull("malformed_line")
        trips = batch_df.filter(~is_malformed).drop("malformed_line")
        valid_trips = (
            trips.filter(is_valid)
            .drop("verdict")
            .withColumns(validation.parsed_times())
        )
        malformed_lines = batch_df.filter(is_malformed).select(
            "file_name", "malformed_line"
        )
        with storage.cached(batch_df):
            storage.write_batch(
                add_features(valid_trips), f"{output}/features", batch_id
            )
            storage.write_batch(
                trips.filter(~is_valid), f"{output}/rejected_deliveries", batch_id
            )
            storage.write_batch(malformed_lines, f"{output}/malformed_lines", batch_id)

    validated_records = _validate_trips(
        csv_records.parse_lines(stream_delivery_records(spark, raw_dir))
    )
    return runtime.start_foreach_batch_query(
        validated_records, process_batch, output, "features", every
    )


def read_features(spark: SparkSession, output: str) -> DataFrame:
    schema = as_ddl({"file_name": "string"} | DATASET_TYPES)
    return storage.read_batches(spark, f"{output}/features", schema)


def start_deduplication(
    raw: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append the first row with parseable timestamps for each trip ID to ``unique_trips``."""
    unique_trips = runtime.deduplicate_stream(validation.identified_trips(raw), ["id"])
    return runtime.start_append_query(unique_trips, output, "unique_trips", every)


def read_unique_trips(spark: SparkSession, output: str) -> DataFrame:
    return storage.read_batches(
        spark, f"{output}/unique_trips", as_ddl(CLEAN_TRIP_TYPES)
    )


def stream_validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation stream and return every raw trip with its ``verdict``."""
    output = storage.new_scratch_path(spark, "trip-validation")
    runtime.await_queries(
        start_validation(stream_table(spark, data_dir, "raw_trips"), output)
    )
    return read_verdicts(spark, output)


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deduplication stream and return the first row received for each trip ID."""
    output = storage.new_scratch_path(spark, "trip-deduplication")
    runtime.await_queries(
        start_deduplication(stream_table(spark, data_dir, "raw_trips"), output)
    )
    return read_unique_trips(spark, output)
