"""Shared helpers for starting streaming queries and deduplicating redelivered rows.

No job sets a watermark, because late data must never be dropped. State that grows with the number
of keys is therefore stored on disk in RocksDB and holds only keys and small aggregates.
"""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.operators.lookups import SALTS, create_local_df
from tripflow.sources import storage

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
POLL_SECONDS = 5

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()

BatchWriter = Callable[[DataFrame, int], None]


def _start_query(
    stream: DataFrame, writer: DataStreamWriter, checkpoint_path: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or an available-now trigger if it is not set.

    A query copies the session config when it starts, so the state store defaults are applied only
    during startup, and only for keys the user has not set.
    """
    trigger = {"processingTime": every} if every else AVAILABLE_NOW_TRIGGER
    conf = stream.sparkSession.conf
    with _query_start_lock:
        unset_keys = [
            key for key in ROCKSDB_STATE_CONFIG if conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                conf.set(key, ROCKSDB_STATE_CONFIG[key])
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                conf.unset(key)


def start_append_query(
    stream: DataFrame, output: str, table_name: str, every: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table ``table_name`` under ``output``."""
    writer = stream.writeStream.format("parquet").option(
        "path", f"{output}/{table_name}"
    )
    return _start_query(stream, writer, f"{output}/checkpoints/{table_name}", every)


def start_foreach_batch_query(
    stream: DataFrame,
    batch_writer: BatchWriter,
    output: str,
    table_name: str,
    every: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``batch_writer``, which must be idempotent.

    In ``complete`` mode it receives the full aggregation result instead.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(batch_writer)
    return _start_query(stream, writer, f"{output}/checkpoints/{table_name}", every)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If any query fails, stop the others."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, dropping duplicates regardless of how late they arrive.

    Spark's streaming deduplication sends all rows for a key to one task. To avoid skew, a first pass
    salts the key by input partition, so at most ``SALTS`` rows per key reach the final pass.
    """
    salted = stream.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(SALTS)))
    return (
        salted.dropDuplicates([*key_cols, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_cols))
    )


def append_and_read_affected_days(
    spark: SparkSession,
    batch_df: DataFrame,
    date_col: str,
    table_path: str,
    batch_id: int,
    margin_days: int = 0,
) -> DataFrame:
    """Append a batch to a table and return all stored rows within ``margin_days`` of its dates.

    The result includes each row's ``batch`` ID. The table is partitioned by day and batch, so late
    data triggers a read of only the affected days, and a replayed batch overwrites only its own
    partitions. One value per distinct date in the batch is collected to the driver.

    Pass the job's own session: a stateful micro-batch's session disables adaptive query execution.
    """
    partition_exprs = {
        "day_number": F.unix_date(date_col),
        "batch": F.lit(batch_id).cast("bigint"),
    }
    output_df = batch_df.withColumns(partition_exprs)
    with storage.cached(output_df):
        storage.overwrite_partitions(output_df, table_path, "day_number", "batch")
        affected_days = [
            day for (day,) in output_df.select("day_number").distinct().collect()
        ]
    day_offsets = range(-margin_days, margin_days + 1)
    partition_names = {
        f"day_number={day + offset}" for day in affected_days for offset in day_offsets
    }
    partition_paths = [
        f"{table_path}/{name}"
        for name in storage.list_names(spark, table_path)
        if name in partition_names
    ]
    schema = output_df.schema.toNullable().toDDL()
    reader = spark.read.schema(schema).option("basePath", table_path)
    stored_df = (
        reader.parquet(*partition_paths)
        if partition_paths
        else create_local_df(spark, [], schema)
    )
    return stored_df.drop("day_number")
