"""Batch and streaming readers for the standard tables in a data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripflow.schemas import TABLE_SCHEMAS, require_columns
from tripflow.sources import storage

BYTES_PER_BATCH = 256 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema.

    The files are checked for the declared columns first, since Spark would silently fill a missing
    column with nulls.
    """
    path = table_path(data_dir, name)
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    require_columns(spark.read.parquet(path), schema.names, f"columns of {name}")
    return spark.read.schema(schema).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream a Parquet directory or file, processing any backlog in size-limited micro-batches."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"Nothing to stream at {path}")
    # The file source rejects a path to a single file, but accepts a glob pattern matching it.
    parent_dir, sep, name = re.sub(
        r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/")
    ).rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{parent_dir}{sep}{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
