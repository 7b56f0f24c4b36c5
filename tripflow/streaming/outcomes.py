"""Ingest actual trip durations as they are reported and join them to predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.numeric import is_finite
from tripflow.operators import outcomes
from tripflow.schemas import as_ddl
from tripflow.sources import storage
from tripflow.sources.live_tables import LiveTable
from tripflow.sources.tables import stream_table
from tripflow.streaming import runtime

_PAIR_TYPES = {
    "ride_id": "bigint",
    "model_name": "string",
    "served_at": "timestamp_ntz",
    "eta_minutes": "double",
    "reported_at": "timestamp_ntz",
    "trip_duration": "bigint",
    "error_seconds": "double",
}
_LABEL_TYPES = {
    "ride_id": "bigint",
    "reported_at": "timestamp_ntz",
    "trip_duration": "bigint",
    "first_reported_at": "timestamp_ntz",
    "report_count": "bigint",
}


def _join_predictions_to_reports(
    left_events: DataFrame, right_events: DataFrame
) -> DataFrame:
    """Join the predictions in ``left_events`` to the outcome reports in ``right_events``."""
    predictions = left_events.filter(F.isnotnull("model_name")).selectExpr(
        "ride_id", "model_name", "time AS served_at", "eta_minutes"
    )
    reports = right_events.filter(F.isnull("model_name")).selectExpr(
        "ride_id", "time AS reported_at", "trip_duration"
    )
    return (
        predictions.join(reports, "ride_id")
        .filter("reported_at BETWEEN served_at AND served_at + INTERVAL 24 HOURS")
        .withColumn("error_seconds", outcomes.error_seconds())
    )


def start_matching(
    predictions: DataFrame, reports: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Join each finite prediction to its ride's reports in the next 24 hours; append to ``pairs``.

    Either side may arrive first, with any delay. A stream-stream join would keep every row in state
    indefinitely and send all rows for a ride to one task. Instead, new rows are appended to the
    ``arrivals`` table and joined with the same and adjacent days, so Spark can split skewed keys.
    """
    finite_predictions = predictions.filter(
        is_finite(F.col("eta_minutes"))
    ).withColumnRenamed("served_at", "time")
    valid_reports = reports.filter(outcomes.is_valid_report()).withColumnRenamed(
        "reported_at", "time"
    )
    events = finite_predictions.unionByName(valid_reports, allowMissingColumns=True)
    unique_events = runtime.deduplicate_stream(
        events, ["ride_id", "model_name", "time", "trip_duration"]
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_events = batch_df.withColumn("day", F.to_date("time"))
        arrivals_path = f"{output}/arrivals"
        candidates = runtime.append_and_read_affected_days(
            predictions.sparkSession,
            dated_events,
            "day",
            arrivals_path,
            batch_id,
            margin_days=1,
        )
        new_events = candidates.filter(F.col("batch") == batch_id)
        prior_events = candidates.filter(F.col("batch") < batch_id)
        pairs = _join_predictions_to_reports(new_events, candidates).union(
            _join_predictions_to_reports(prior_events, new_events)
        )
        storage.write_batch(pairs, f"{output}/pairs", batch_id)

    return runtime.start_foreach_batch_query(
        unique_events, match_batch, output, "pairs", every
    )


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    return storage.read_batches(spark, f"{output}/pairs", as_ddl(_PAIR_TYPES))


def _labels_table(spark: SparkSession, output: str) -> LiveTable:
    return LiveTable(spark, f"{output}/labels", as_ddl(_LABEL_TYPES), ["ride_id"])


def start_labelling(
    reports: DataFrame, output: str, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Upsert ride durations into ``labels``; quarantine invalid reports in ``unusable_reports``."""
    labels = (
        runtime.deduplicate_stream(
            reports.filter(outcomes.is_valid_report()), reports.columns
        )
        .groupBy("ride_id")
        .agg(
            outcomes.latest_report().alias("latest"),
            F.min("reported_at").alias("first_reported_at"),
            F.count("*").alias("report_count"),
        )
        .select("ride_id", "latest.*", "first_reported_at", "report_count")
    )

    def upsert_labels(batch_df: DataFrame, batch_id: int) -> None:
        _labels_table(reports.sparkSession, output).upsert(batch_df)

    invalid_reports = reports.filter(~outcomes.is_valid_report())
    return (
        runtime.start_foreach_batch_query(
            labels, upsert_labels, output, "labels", every
        ),
        runtime.start_append_query(invalid_reports, output, "unusable_reports", every),
    )


def read_labels(spark: SparkSession, output: str) -> DataFrame:
    return _labels_table(spark, output).read()


def stream_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction's error against every report for its ride in the next 24 hours."""
    output = storage.new_scratch_path(spark, "matching")
    streams = (
        stream_table(spark, data_dir, name) for name in ("served_etas", "trip_outcomes")
    )
    runtime.await_queries(start_matching(*streams, output))
    return read_pairs(spark, output)


def stream_upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual ride durations after processing all late, duplicate and corrected reports."""
    output = storage.new_scratch_path(spark, "labelling")
    runtime.await_queries(
        *start_labelling(stream_table(spark, data_dir, "trip_outcomes"), output)
    )
    return read_labels(spark, output)
