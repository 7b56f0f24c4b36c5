"""Ingest trip deliveries and profile the raw data before validation."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.hashing import row_hash
from tripflow.functions.numeric import is_finite
from tripflow.functions.temporal import month_label, parse_meter_time
from tripflow.operators import csv_records
from tripflow.operators.quality import comparable_cells
from tripflow.operators.sampling import exact_sample
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources import deliveries, storage
from tripflow.sources.tables import read_table

log = logging.getLogger(__name__)

SAMPLE_ROWS = 1_000
# A HyperLogLog sketch with 2**14 registers has a standard error below 1%.
DISTINCT_SKETCH_BITS = 14


def write_parsed_lines(
    parsed_df: DataFrame, output: str
) -> tuple[DataFrame, dict[str, int]]:
    """Partition parsed lines into ``lines/status=loaded`` and ``lines/status=malformed`` (quarantine).

    Returns the loaded rows and the counts observed during the write.
    """
    observation = Observation()
    is_loaded = F.isnull("malformed_line")
    metrics = F.count_if(is_loaded).alias("rows"), F.count_if(~is_loaded).alias(
        "malformed_lines"
    )
    lines = parsed_df.withColumn(
        "status", F.when(is_loaded, "loaded").otherwise("malformed")
    )
    written_df = storage.write_table(
        lines.observe(observation, *metrics), f"{output}/lines", "status"
    )
    return written_df.filter(F.col("status") == "loaded"), observation.get | {
        "columns": len(TRIP_COLUMNS)
    }


def ingestion_job(spark: SparkSession, raw_dir: str, output: str) -> DataFrame:
    """Load a directory of trip CSV files and return the loaded rows, each with its ``file_name``.

    Columns are read by position in schema order. A single pass writes ``lines`` under ``output``
    and counts them for ``load_report.json``. The report also counts files with a mismatched header
    and files skipped for having a non-CSV name. Skipped files are listed in ``passed_over``.
    """
    files = deliveries.list_delivery_files(spark, raw_dir)
    is_csv = deliveries.is_csv_file(F.col("file_name"))
    file_stats = files.agg(
        F.count_if(is_csv).alias("files"),
        F.sum(F.when(is_csv, F.col("bytes"))).alias("bytes"),
        F.count_if(~is_csv).alias("passed_over_files"),
    ).first()
    if not file_stats.files:
        raise FileNotFoundError(f"No trip CSV file found in {raw_dir}")
    if file_stats.passed_over_files:
        storage.write_table(files.filter(~is_csv), f"{output}/passed_over")

    header_observation = Observation()
    header_mismatches = F.count_if(
        F.col("is_header") & (F.col("line_text") != csv_records.HEADER)
    )
    records = (
        deliveries.read_all_lines(spark, raw_dir)
        .observe(header_observation, header_mismatches.alias("files_with_other_header"))
        .filter(deliveries.is_record())
    )
    loaded_df, counts = write_parsed_lines(csv_records.parse_lines(records), output)
    report = file_stats.asDict() | header_observation.get | counts
    storage.write_json(spark, f"{output}/load_report.json", report)
    log.info("Loaded %s: %s", raw_dir, report)
    return loaded_df.select("file_name", *TRIP_COLUMNS)


def sample_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of exactly 1,000 raw trips for quick development runs."""
    return exact_sample(read_table(spark, data_dir, "raw_trips"), SAMPLE_ROWS)


def delivery_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's size, header check, and counts of skipped, malformed and loaded lines."""
    return csv_records.file_profile(read_table(spark, data_dir, "trip_csv_lines"))


def csv_coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CSV field that fails its numeric cast, with its location so the sender can fix it."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return csv_records.coercion_failures(csv_records.record_lines(lines))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids, rows and pickup points per month to detect replays and stuck meters.

    The ``all`` row is computed by merging the monthly sketches.
    """
    trips = read_table(spark, data_dir, "raw_trips")
    longitude = F.col("pickup_longitude")
    latitude = F.col("pickup_latitude")
    has_coordinates = is_finite(longitude) & is_finite(latitude)
    sketch_keys = {
        "distinct_ids": F.when(F.isnotnull("id"), F.xxhash64("id")),
        "distinct_rows": row_hash(comparable_cells(trips)),
        "distinct_pickup_points": F.when(
            has_coordinates, F.xxhash64(longitude, latitude)
        ),
    }
    month = F.coalesce(
        month_label(parse_meter_time(F.col("pickup_datetime"))), F.lit("invalid")
    )
    monthly_sketches = trips.groupBy(month.alias("slice")).agg(
        F.count("*").alias("row_count"),
        *(
            F.hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    metrics = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_keys
        ),
    ]
    overall = monthly_sketches.agg(F.lit("all").alias("slice"), *metrics)
    return monthly_sketches.groupBy("slice").agg(*metrics).union(overall)
