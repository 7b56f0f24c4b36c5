"""Batch and streaming readers for a folder of delivered trip CSV files.

Files are read as text with LF or CRLF line endings. Spark's CSV source would also split on a bare
CR, drop tab-only lines, and treat the first non-blank line as the header.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import pickle_module_by_value
from tripflow.sources import storage
from tripflow.sources.tables import BYTES_PER_BATCH

pickle_module_by_value(__name__)

_FILE_READ_OPTIONS = {
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz,.bz2}",
    "recursiveFileLookup": True,
}


def is_csv_file(file_name: Column) -> Column:
    return file_name.rlike(r"\.(?i:csv)(?:\.gz|\.bz2)?\z")


def _mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flag the first line of each file's first split as its header. Relies on tasks reading in order."""
    prev_name = pa.nulls(1, pa.string())
    for batch in batches:
        file_names = pa.concat_arrays(
            [prev_name, batch["opened_file"].cast(pa.string())]
        )
        is_same_file = np.array(
            pc.equal(file_names[1:], file_names[:-1]).fill_null(False)
        )
        is_header = np.array(file_names[1:].is_valid()) & ~is_same_file
        prev_name = file_names[-1:]
        yield batch.drop_columns("opened_file").append_column(
            "is_header", pa.array(is_header)
        )


def _read_lines(spark: SparkSession, reader, raw_dir: str) -> DataFrame:
    """Read CSV lines. ``file_name`` is a relative path, to avoid name collisions across subfolders."""
    file_name = storage.relative_file_path(spark, raw_dir)
    lines_df = (
        reader.options(**_FILE_READ_OPTIONS, lineSep="\n")
        .text(raw_dir)
        .select(
            file_name.alias("file_name"),
            F.expr(
                r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
            ),
            F.when(F.col("_metadata.file_block_start") == 0, file_name).alias(
                "opened_file"
            ),
        )
    )
    return lines_df.mapInArrow(
        _mark_headers, "file_name string, line_text string, is_header boolean"
    )


def is_record() -> Column:
    """Return a predicate that excludes headers and lines that are empty or contain only spaces."""
    return ~F.col("is_header") & (F.trim("line_text") != "")


def list_delivery_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List the ``file_name`` and ``bytes`` of every non-empty, non-hidden file in ``raw_dir``."""
    if not storage.exists(spark, raw_dir):
        raise FileNotFoundError(f"No trip CSV file found in {raw_dir}")
    files_df = spark.read.load(raw_dir, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(storage.relative_file_path(spark, raw_dir), "length").toDF(
        "file_name", "bytes"
    )


def read_all_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ``file_name``, ``line_text`` and ``is_header`` for every CSV line in ``raw_dir``."""
    return _read_lines(spark, spark.read, raw_dir)


def read_delivery_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every record line in ``raw_dir``."""
    return read_all_lines(spark, raw_dir).filter(is_record()).drop("is_header")


def stream_delivery_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream record lines from ``raw_dir``, processing each file once as it arrives."""
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return _read_lines(spark, reader, raw_dir).filter(is_record()).drop("is_header")
