"""Utilities for small files and temporary tables on the cluster's shared file system.

All access goes through the Hadoop FileSystem API, so any path that Spark can read is supported.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so all jobs resolve it identically."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def relative_file_path(spark: SparkSession, root: str) -> Column:
    """Return a column with each row's source file path, relative to the input directory ``root``."""
    depth = sum(1 for part in qualify_path(spark, root).split("/") if part)
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_text(spark, path, json.dumps(content, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a new JSON file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} has already been written by another job")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, ready for checkpoints.

    Only a local session, whose executors share one disk, may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tripflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/tripflow/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write the rows to a new Parquet table and read it back. Fails if ``path`` exists."""
    rows.write.parquet(path, partitionBy=list(partition_cols) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table, such as an interrupted run's partial output, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def batch_path(table_path: str, batch_id: int) -> str:
    return f"{table_path}/batch={batch_id}"


def write_batch(rows: DataFrame, table_path: str, batch_id: int) -> None:
    """Write a batch to a Parquet table idempotently: a replay overwrites only its own partition."""
    rows.write.mode("overwrite").parquet(batch_path(table_path, batch_id))


def read_batches(
    spark: SparkSession,
    table_path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the ``schema`` columns of a batch-partitioned table. A missing table reads as empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .format(file_format)
        .load(table_path)
        .select(*schema.names)
    )


def overwrite_partitions(
    rows: DataFrame, table_path: str, *partition_cols: str
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(table_path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame for reuse as a scratch table that survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, prefix))


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across multiple writes, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
