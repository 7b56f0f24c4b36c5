"""Ingest plain or zipped CSV deliveries with columns in any order."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import csv_records
from tripflow.operators.lookups import Lookup
from tripflow.plans.ingestion import write_parsed_lines
from tripflow.schemas import TRIP_COLUMNS
from tripflow.sources import archives, deliveries, storage

log = logging.getLogger(__name__)

# File ingestion statuses. The load report includes a file count for each.
STATUSES = ("loaded", "lacks_columns", "superseded", "passed_over")
_VISIBLE_CSV_PATTERN = r"(?is)\A[^._].*\.csv\z"


def _classify_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List all files and archive members in ``raw_dir`` and assign a ``status`` by file name."""
    file_name = F.col("file_name")
    listing = deliveries.list_delivery_files(spark, raw_dir)
    members = archives.list_members(
        listing.filter(archives.is_archive(file_name)), raw_dir
    )
    files = storage.materialize(
        listing.filter(~archives.is_archive(file_name))
        .unionByName(members, allowMissingColumns=True)
        .withColumn("archive_depth", F.zeroifnull(F.array_size("route")))
        .withColumn("own_name", F.substring_index(file_name, "/", -1)),
        "listing",
    )
    sort_key = F.struct("archive_depth", "file_name", "route")
    name_stats = files.groupBy("own_name").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    files_with_stats = Lookup(name_stats, ["own_name"], "copies").attach(files)
    is_plain = F.col("archive_depth") == 0
    status = (
        F.when(is_plain & deliveries.is_csv_file(file_name), "loaded")
        .when(is_plain | ~F.col("own_name").rlike(_VISIBLE_CSV_PATTERN), "passed_over")
        .when(sort_key == F.col("first"), "loaded")
        .otherwise("superseded")
    )
    return files_with_stats.withColumn("status", status).drop("first", "copies")


def _with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join header metadata to the selected files and flag those with missing columns."""
    is_selected = F.col("status") == "loaded"
    headers = csv_records.read_headers(lines.filter("is_header"))
    missing = F.coalesce("missing_columns", F.lit(list(TRIP_COLUMNS)))
    status = F.when(F.size(missing) > 0, "lacks_columns").otherwise("loaded")
    selected = files.filter(is_selected).join(headers, "file_name", "left")
    selected = selected.withColumns({"status": status, "missing_columns": missing})
    return selected.unionByName(files.filter(~is_selected), allowMissingColumns=True)


def mixed_ingestion_job(spark: SparkSession, raw_dir: str, output: str) -> DataFrame:
    """Load CSV files from a directory and its ZIP archives, mapping columns by header.

    Files are deduplicated by base name: a plain file takes precedence, then the least nested
    archived copy. Columns outside the schema are dropped, and files missing a required column
    are skipped. Under ``output``, ``files`` records each file's status and missing columns;
    ``lines`` and ``load_report.json`` are the same as for ``ingestion_job``.

    Returns the loaded rows with ``file_name`` (the source file's base name), ``archive_depth``
    and ``header_differs`` (whether the file's header differs from the expected one).
    """
    files = _classify_files(spark, raw_dir)
    is_loaded = F.col("status") == "loaded"
    archive_lines = archives.read_member_lines(
        files.filter(is_loaded & F.isnotnull("route")), raw_dir
    )
    lines = deliveries.read_all_lines(spark, raw_dir).union(archive_lines)
    lines = storage.write_table(
        lines, storage.new_scratch_path(spark, "lines"), "is_header"
    )

    files = storage.write_table(_with_headers(files, lines), f"{output}/files")
    file_stats = files.agg(
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_files")
            for status in STATUSES
        ),
        F.count_if("header_differs").alias("files_with_other_header"),
        F.sum(F.when(is_loaded, F.col("bytes"))).alias("bytes"),
    ).first()
    if not file_stats.loaded_files:
        raise FileNotFoundError(
            f"No trip CSV file found in {raw_dir}; see {output}/files"
        )

    metadata_cols = ["own_name", "archive_depth", "header_differs"]
    layouts = files.filter(is_loaded).select(
        "file_name", *metadata_cols, "width", "places"
    )
    records = Lookup(layouts, ["file_name"]).attach(
        lines.filter(deliveries.is_record())
    )
    loaded, counts = write_parsed_lines(
        csv_records.parse_by_header(records, metadata_cols), output
    )
    report = file_stats.asDict() | counts
    storage.write_json(spark, f"{output}/load_report.json", report)
    log.info("Loaded %s: %s", raw_dir, report)
    return loaded.select(
        F.col("own_name").alias("file_name"), *metadata_cols[1:], *TRIP_COLUMNS
    )
