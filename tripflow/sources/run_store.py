"""Read and write the experiment tracking store, which uses the MLflow file store layout.

``EXPERIMENT/RUN`` holds ``meta.yaml``, one file per key under ``params``, ``tags`` and ``metrics``,
and the fitted model under ``artifacts``.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.lookups import create_local_df
from tripflow.schemas import TABLE_SCHEMAS
from tripflow.session import target_parallelism, pickle_module_by_value
from tripflow.sources import storage
from tripflow.sources.task_files import open_folder

pickle_module_by_value(__name__)

# MLflow's status codes and its tag keys for the run name and source commit.
STATUS_LABELS = {
    "1": "RUNNING",
    "2": "SCHEDULED",
    "3": "FINISHED",
    "4": "FAILED",
    "5": "KILLED",
}
NAME_TAG = "mlflow.runName"
COMMIT_TAG = "mlflow.source.git.commit"
META_FILE = "meta.yaml"
FILES_PER_BATCH = 1_000
# An experiment's runs are stored close together on disk, so read them in chunks for locality.
RUNS_PER_CHUNK = 64


def _iter_first_column(batches: Iterator[pa.RecordBatch]) -> Iterator:
    return (value for batch in batches for value in batch[0].to_pylist())


def _list_paths(
    store_fs: fs.FileSystem, folder: str, file_type: fs.FileType
) -> list[str]:
    entries = store_fs.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        f"{folder}/{entry.base_name}" for entry in entries if entry.type == file_type
    ]


def _read_requested_files(
    store_fs: fs.FileSystem, run_dir: str, paths: Sequence[str]
) -> Iterator[dict]:
    """Read a run's files. Check that a file exists only after a read fails, to save a request."""
    for name in paths:
        entry = f"{run_dir}/{name.rstrip('/')}"
        is_dir = (
            name.endswith("/")
            and store_fs.get_file_info(entry).type == fs.FileType.Directory
        )
        for path in (
            _list_paths(store_fs, entry, fs.FileType.File) if is_dir else [entry]
        ):
            try:
                with store_fs.open_input_file(path) as stream:
                    yield {
                        "file_path": path,
                        "file_text": stream.read().decode(errors="replace"),
                    }
            except OSError:
                if store_fs.get_file_info(path).is_file:
                    raise


def read_run_files(spark: SparkSession, store: str, paths: Sequence[str]) -> DataFrame:
    """Return the relative ``file_path`` and the ``file_text`` of the requested files for every run.

    ``paths`` are relative to the run folder; a trailing slash selects all files in that subfolder.
    Tasks list the runs and open only these files, so artifacts are never listed or read.
    """
    if not storage.exists(spark, store):
        raise FileNotFoundError(f"Run store not found: {store}")
    location = storage.qualify_path(spark, store)

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_fs = open_folder(location)
        for entry in store_fs.get_file_info(list(_iter_first_column(batches))):
            if entry.type == fs.FileType.Directory:
                run_dirs = sorted(
                    _list_paths(store_fs, entry.path, fs.FileType.Directory)
                )
                chunks = list(batched(run_dirs, RUNS_PER_CHUNK))
                yield pa.record_batch({"runs": pa.array(chunks, pa.list_(pa.string()))})

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_fs = open_folder(location)
        run_dirs = chain.from_iterable(_iter_first_column(batches))
        rows = (
            row
            for run_dir in run_dirs
            for row in _read_requested_files(store_fs, run_dir, paths)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(rows, FILES_PER_BATCH)
        )

    experiment_rows = (
        [name] for name in storage.list_names(spark, store) if not name.startswith(".")
    )
    return (
        create_local_df(spark, experiment_rows, "experiment string")
        .mapInArrow(list_runs, "runs array<string>")
        .repartition(target_parallelism(spark), "runs")
        .mapInArrow(read_runs, TABLE_SCHEMAS["run_files"])
    )


def _now_millis() -> int:
    return time.time_ns() // 1_000_000


class TrackedRun:
    """Context manager that tracks a run and marks it as failed if the block raises."""

    def __init__(
        self, spark: SparkSession, store: str, experiment: str, name: str, commit: str
    ):
        self.spark, run_id = spark, uuid.uuid4().hex
        self.folder = storage.qualify_path(spark, f"{store}/{experiment}/{run_id}")
        self.model_folder = f"{self.folder}/artifacts/model"
        self.tags = {NAME_TAG: name} | ({COMMIT_TAG: commit} if commit else {})
        self.meta = {"experiment_id": experiment, "run_id": run_id, "run_name": name}

    def __enter__(self) -> "TrackedRun":
        self._set_status("RUNNING", start_time=_now_millis())
        self._write("tags", self.tags)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._set_status("FAILED" if exc_type else "FINISHED", end_time=_now_millis())

    def log_params(self, params: dict) -> None:
        self._write("params", params)

    def log_metrics(self, metrics: dict[str, float | None]) -> None:
        non_null = {name: value for name, value in metrics.items() if value is not None}
        self._write(
            "metrics",
            {
                name: f"{_now_millis()} {value!r} 0\n"
                for name, value in non_null.items()
            },
        )

    def _write(self, kind: str, entries: dict) -> None:
        for key, value in entries.items():
            storage.write_text(self.spark, f"{self.folder}/{kind}/{key}", str(value))

    def _set_status(self, status: str, **timestamps: int) -> None:
        code = next(code for code, label in STATUS_LABELS.items() if label == status)
        self.meta |= timestamps | {"status": int(code)}
        text = "".join(
            f"{key}: {value!r}\n" for key, value in sorted(self.meta.items())
        )
        storage.write_text(self.spark, f"{self.folder}/{META_FILE}", text)
