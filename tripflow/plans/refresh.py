"""Incrementally merge new deliveries into a stored dataset, matching the result of a full rebuild.

An id is valid only if it is unique, so a delivered duplicate can invalidate a stored trip. Each load
therefore writes a change set: the trips it ``added``, the new ids it ``rejected``, and the existing
ids it ``withdrew``. Storage is append-only. A load and its list of processed files are committed
when its version record is published, so retrying an interrupted load is idempotent.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.temporal import month_start
from tripflow.operators.csv_records import parse_trips, record_lines
from tripflow.operators.features import add_features
from tripflow.operators.lookups import create_local_df
from tripflow.operators.validation import filter_valid_trips, identified_trips
from tripflow.schemas import DATASET_TYPES, TRIP_COLUMNS, as_ddl
from tripflow.sources import datasets
from tripflow.sources.storage import list_names, materialize, new_scratch_path
from tripflow.sources.tables import read_table
from tripflow.sources.versions import VersionStore

BACKLOG_LOADS = 2
MAX_FILES_PER_LOAD = 50_000

_FILES_SCHEMA = "file_name string"
_TRIPS_SCHEMA = as_ddl(DATASET_TYPES | {"origin": "string"})


class GrowingDataset:
    """A versioned dataset stored at ``root``. Version n is its state after the first n loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionStore(spark, root)

    def _read(self, version: int, schema: str, *parts: str) -> DataFrame:
        """Read the given parts of the dataset from all loads up to and including ``version``."""
        manifest = self.versions.record(version) if version else {}
        paths = [path for part in parts for path in manifest.get(part, ())]
        if not paths:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest(self) -> int:
        version = self.versions.latest()
        if not version:
            raise FileNotFoundError(f"No dataset to refresh at {self.versions.root}")
        return version

    def _store_changes(
        self, raw_df: DataFrame, origin: str, version: int
    ) -> dict[str, str]:
        """Write the change set relative to ``version`` and return each change type's partition path."""
        existing_ids = self._read(version, "id string", "added", "rejected")
        valid_df = filter_valid_trips(raw_df.select(*TRIP_COLUMNS))
        change_type = F.when(F.col("known"), "withdrew").when(
            F.isnull("is_clean"), "rejected"
        )
        invalid_ids = (
            identified_trips(raw_df)
            .select("id")
            .distinct()
            .join(existing_ids.withColumn("known", F.lit(True)), "id", "left")
            .join(valid_df.select("id", F.lit(True).alias("is_clean")), "id", "left")
            .select("id", change_type.alias("change"))
            .dropna()
        )
        added_df = add_features(
            valid_df.join(existing_ids, "id", "left_anti")
        ).withColumns({"origin": F.lit(origin), "change": F.lit("added")})
        changes_df = added_df.unionByName(invalid_ids, allowMissingColumns=True)
        folder = self.versions.new_folder()
        changes_df.write.partitionBy("change").parquet(folder)
        change_types = (
            name.partition("change=")[2] for name in list_names(self.spark, folder)
        )
        return {kind: f"{folder}/change={kind}" for kind in change_types if kind}

    def _publish(self, folders: dict[str, str], version: int) -> None:
        """Commit the next version with a self-contained manifest of every load's folders so far."""
        manifest = self.versions.record(version) if version else {}
        manifest |= {
            part: [*manifest.get(part, ()), folder] for part, folder in folders.items()
        }
        self.versions.publish(manifest, after=version)

    def start(self, history_df: DataFrame) -> None:
        """Run the initial load from the raw historical trips, unless a version already exists."""
        if not self.versions.latest():
            self._publish(self._store_changes(history_df, "history", 0), 0)

    def merge(
        self, lines_df: DataFrame, max_files: int = MAX_FILES_PER_LOAD
    ) -> list[str]:
        """Merge the record lines of the next unprocessed files, in name order, as a single load.

        Returns the merged file names, or an empty list if all files have already been processed.
        """
        version = self._latest()
        processed_df = self._read(version, _FILES_SCHEMA, "files")
        pending_df = (
            lines_df.select("file_name")
            .distinct()
            .join(processed_df, "file_name", "left_anti")
        )
        files = pending_df.orderBy("file_name").take(min(max_files, MAX_FILES_PER_LOAD))
        if files:
            files_df = create_local_df(self.spark, files, _FILES_SCHEMA)
            log_path = self.versions.new_folder()
            files_df.coalesce(1).write.parquet(log_path)
            trips_df = parse_trips(lines_df.join(F.broadcast(files_df), "file_name"))
            change_paths = self._store_changes(
                materialize(trips_df, "load"), "delivery", version
            )
            self._publish(change_paths | {"files": log_path}, version)
        return [file.file_name for file in files]

    def catch_up(self, lines_df: DataFrame, num_loads: int = 1) -> None:
        """Merge the whole backlog, optionally in several loads so that a failure loses only one."""
        remaining_files = lines_df.select("file_name").distinct().count()
        files_per_load = math.ceil(remaining_files / num_loads)
        while remaining_files and (
            merged_files := self.merge(lines_df, files_per_load)
        ):
            remaining_files -= len(merged_files)

    def trips(self, version: int | None = None) -> DataFrame:
        """Return valid trips with their features and ``origin`` as of ``version`` (default: latest)."""
        version = version or self._latest()
        withdrawn_ids = self._read(version, "id string", "withdrew")
        return self._read(version, _TRIPS_SCHEMA, "added").join(
            withdrawn_ids, "id", "left_anti"
        )


def version_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions by pickup month: total, added and withdrawn rows, and mean duration."""
    before_df, after_df = (
        df.select(
            "id",
            month_start(F.col("pickup_datetime")).alias("month_start"),
            F.col("trip_duration").alias(name),
        )
        for df, name in ((old, "old"), (new, "new"))
    )
    return (
        before_df.join(after_df, ["id", "month_start"], "full")
        .groupBy("month_start")
        .agg(
            F.count("old").alias("old_rows"),
            F.count("new").alias("new_rows"),
            F.count_if(F.isnull("old")).alias("added_rows"),
            F.count_if(F.isnull("new")).alias("withdrawn_rows"),
            F.avg("old").alias("old_mean_duration"),
            F.avg("new").alias("new_mean_duration"),
        )
    )


def _build_refreshed_dataset(spark: SparkSession, data_dir: str) -> GrowingDataset:
    dataset = GrowingDataset(spark, new_scratch_path(spark, "refresh"))
    dataset.start(read_table(spark, data_dir, "raw_trips"))
    dataset.catch_up(
        record_lines(read_table(spark, data_dir, "trip_csv_lines")), BACKLOG_LOADS
    )
    return dataset


def refresh_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature dataset after incrementally merging all deliveries into the history."""
    return _build_refreshed_dataset(spark, data_dir).trips()


def restore_dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the dataset before (v1) and after (v2) merging deliveries, then restore both by tag."""
    folder = new_scratch_path(spark, "tagged")
    dataset = GrowingDataset(spark, f"{folder}/working")
    store = f"{folder}/store"
    dataset.start(read_table(spark, data_dir, "raw_trips"))
    datasets.tag_dataset(dataset.trips().drop("origin"), store, "v1")
    dataset.catch_up(record_lines(read_table(spark, data_dir, "trip_csv_lines")))
    datasets.tag_dataset(dataset.trips().drop("origin"), store, "v2")

    def restore_version(tag: str) -> DataFrame:
        datasets.restore_dataset(spark, store, tag, f"{folder}/{tag}")
        trips_df = datasets.read_dataset(spark, f"{folder}/{tag}")
        return trips_df.select(F.lit(tag).alias("version_tag"), "*")

    return restore_version("v1").union(restore_version("v2"))


def dataset_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the monthly changes from merging deliveries, for review before retraining."""
    dataset = _build_refreshed_dataset(spark, data_dir)
    return version_diff(dataset.trips(version=1), dataset.trips())
