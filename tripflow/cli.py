"""Command-line interface for the jobs. Tables are Parquet; paths can be any URI Spark supports."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripflow.config import DEFAULT_CONFIG, Config
from tripflow.models.packages import ModelPackage, Registry
from tripflow.operators.csv_records import parse_trips
from tripflow.operators.runs import SUMMARY_FILES
from tripflow.operators.sampling import exact_sample
from tripflow.plans import (
    dataset,
    drift,
    experiments,
    ingestion,
    lifecycle,
    mixed_ingestion,
    monitoring,
    performance,
    preparation,
    profiles,
    refresh,
    reruns,
    runs,
    serving,
    training,
    validation,
)
from tripflow.schemas import TABLE_SCHEMAS
from tripflow.session import build_session
from tripflow.sources import datasets
from tripflow.sources.deliveries import read_delivery_records
from tripflow.sources.run_store import read_run_files
from tripflow.sources.storage import materialize
from tripflow.sources.tables import stream_parquet
from tripflow.streaming import monitoring as live_monitoring
from tripflow.streaming import outcomes as live_outcomes
from tripflow.streaming import serving as live_serving
from tripflow.streaming import trips as live_trips
from tripflow.streaming.runtime import await_queries

MAX_DISPLAY_ROWS = 50

_REPORT_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
_REPORT_MODULES = (
    *(
        ingestion,
        validation,
        dataset,
        refresh,
        profiles,
        preparation,
        training,
        experiments,
    ),
    *(serving, monitoring, drift, performance, runs, reruns, lifecycle),
)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the batch reports that run on a directory of the standard tables, keyed by name."""
    return {
        name: function
        for module in _REPORT_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__ == _REPORT_SIGNATURE
    }


@dataclass
class Commands:
    """Each public method is a subcommand; its parameters define the CLI arguments and options."""

    spark: SparkSession
    config: Config

    def _table(self, path: str | None) -> DataFrame | None:
        return self.spark.read.parquet(path) if path else None

    def _stream(self, path: str, table_name: str) -> DataFrame:
        return stream_parquet(self.spark, path, TABLE_SCHEMAS[table_name])

    def _fresh_trips(self, raw_dir: str) -> DataFrame:
        return parse_trips(read_delivery_records(self.spark, raw_dir))

    def ingest(self, raw_dir: str, output: str, mixed: bool = False):
        """Ingest a directory of trip CSVs; --mixed also reads archives and maps columns by header."""
        job = mixed_ingestion.mixed_ingestion_job if mixed else ingestion.ingestion_job
        job(self.spark, raw_dir, output)

    def sample(self, table: str, size: int, output: str):
        """Write a seeded sample of exactly the given size to a new table."""
        exact_sample(self._table(table), size, self.config.seed).write.parquet(output)

    def validate(self, raw_trips: str, output: str):
        """Split raw trips into clean and quarantined records."""
        validation.cleaning_job(self._table(raw_trips), output)
        validation.quarantine_job(self._table(raw_trips), output)

    def build_dataset(
        self,
        source: str,
        output: str,
        csv: bool = False,
        mixed: bool = False,
        sample_size: int = 0,
    ):
        """Build a dataset version from a raw trips table, or from files with --csv or --mixed."""
        seed = self.config.seed
        if csv or mixed:
            return dataset.csv_dataset_job(
                self.spark, source, output, sample_size, seed, mixed
            )
        raw_df = self._table(source)
        trips_df = exact_sample(raw_df, sample_size, seed) if sample_size else raw_df
        return dataset.dataset_job(trips_df, output)

    def tag_dataset(self, root: str, store: str, tag: str):
        """Save the current dataset to a version store under a tag."""
        return datasets.tag_dataset(datasets.read_dataset(self.spark, root), store, tag)

    def restore_dataset(self, store: str, tag: str, root: str):
        """Restore a tagged dataset version to the given path and verify it."""
        return datasets.restore_dataset(self.spark, store, tag, root)

    def verify_dataset(self, root: str):
        """Check the stored dataset against its manifest."""
        return datasets.verify_dataset(self.spark, root)

    def refresh_dataset(
        self, raw_trips: str, raw_dir: str, root: str, publish_to: str = ""
    ):
        """Merge new CSV files into an incremental dataset and optionally publish it for training."""
        incremental = refresh.GrowingDataset(self.spark, root)
        incremental.start(self._table(raw_trips))
        incremental.catch_up(read_delivery_records(self.spark, raw_dir))
        return (
            datasets.publish_dataset(incremental.trips(), publish_to)
            if publish_to
            else None
        )

    def train(self, dataset_root: str, output: str):
        """Train, track and rank the configured models, and deploy the best one."""
        return training.training_job(self.spark, dataset_root, output, self.config)

    def rerun(self, store: str, dataset_root: str, output: str):
        """Refit each model with the parameters of its best tracked run."""
        files_df = read_run_files(self.spark, store, (*SUMMARY_FILES, "params/"))
        return reruns.rerun_job(
            materialize(files_df, "run-files"), dataset_root, output, self.config
        )

    def adopt_model(self, terms: str, model_name: str, registry: str):
        """Initialize a registry with a linear model loaded from a table of model terms."""
        package = ModelPackage.from_terms(self._table(terms), model_name)
        package.require_servable()
        Registry(self.spark, registry).start_with(package)

    def model_info(self, registry: str):
        """Show the name, metrics, features and target of the deployed model."""
        return Registry(self.spark, registry).describe()

    def score(self, requests: str, registry: str, output: str):
        """Score a request log with the deployed model."""
        serving.scoring_job(
            self._table(requests), Registry(self.spark, registry).load(), output
        )

    def backfill(
        self, dataset_root: str, terms: str, output: str, model_name: str = ""
    ):
        """Score the dataset with all servable models in a terms table, or rescore it with one."""
        trips_df = datasets.read_dataset(self.spark, dataset_root)
        model_names = [model_name] if model_name else None
        serving.backfill_job(trips_df, self._table(terms), output, model_names)

    def monitor(
        self,
        reference: str,
        current: str,
        output: str,
        etas: str = "",
        outcomes: str = "",
    ):
        """Write the monitoring report on data quality, predictions, drift and errors."""
        tables = map(self._table, (reference, current, etas, outcomes))
        return monitoring.monitoring_job(*tables, output, self.config.monitoring)

    def retrain(self, data_dir: str, raw_dir: str, registry: str, output: str):
        """Retrain on new CSV files if monitoring triggers it, and promote the model if better."""
        triggered = lifecycle.fires_now(self.spark, data_dir, self.config)
        new_trips_df = self._fresh_trips(raw_dir)
        model_registry = Registry(self.spark, registry)
        return lifecycle.retraining_job(
            triggered, new_trips_df, model_registry, output, self.config
        )

    def export_runs(self, store: str, output: str, finished_first: bool = False):
        """Export the tracked runs as CSV and as a ranked Markdown table."""
        runs.ranking_job(
            runs.export_job(self.spark, store, output), output, finished_first
        )

    def run_lifecycle(self, raw_trips: str, requests: str, output: str):
        """Build, train, serve and monitor; an interrupted run resumes at the incomplete stage."""
        tables = map(self._table, (raw_trips, requests))
        return lifecycle.lifecycle_job(*tables, output, self.config)

    def report(self, name: str, data_dir: str, output: str = ""):
        """Run a named report on a directory of standard tables; show it or write a new table."""
        if name not in discover_reports():
            raise SystemExit(
                f"Unknown report. Choose one of: {', '.join(sorted(discover_reports()))}"
            )
        report_df = discover_reports()[name](self.spark, data_dir)
        return report_df.write.parquet(output) if output else report_df

    def stream_trips(self, raw_trips: str, output: str, every: str = ""):
        """Validate and deduplicate a stream of raw trips."""
        raw_stream = self._stream(raw_trips, "raw_trips")
        start_fns = live_trips.start_validation, live_trips.start_deduplication
        await_queries(*(start_fn(raw_stream, output, every) for start_fn in start_fns))

    def stream_deliveries(self, raw_dir: str, output: str, every: str = ""):
        """Compute features from incoming CSV files."""
        await_queries(live_trips.start_csv_features(self.spark, raw_dir, output, every))

    def stream_requests(
        self, requests: str, registry: str, output: str, every: str = ""
    ):
        """Score a stream of requests with the currently deployed model."""
        stream = self._stream(requests, "eta_requests")
        model_registry = Registry(self.spark, registry)
        await_queries(live_serving.start_serving(stream, model_registry, output, every))

    def stream_traffic(self, reference: str, rides: str, output: str, every: str = ""):
        """Update daily data quality metrics, daily drift metrics and drift alerts from a stream."""
        ride_stream = self._stream(rides, "live_traffic")
        settings = self.config.monitoring
        await_queries(
            live_monitoring.start_alerts(
                self._table(reference), ride_stream, output, every, settings
            ),
            live_monitoring.start_quality(ride_stream, output, every),
        )

    def stream_outcomes(self, etas: str, outcomes: str, output: str, every: str = ""):
        """Update daily ETA statistics, actual durations and prediction errors from streams."""
        eta_stream = self._stream(etas, "served_etas")
        outcome_stream = self._stream(outcomes, "trip_outcomes")
        await_queries(
            live_monitoring.start_prediction_windows(
                eta_stream, output, every, self.config.monitoring
            ),
            live_outcomes.start_matching(eta_stream, outcome_stream, output, every),
            *live_outcomes.start_labelling(outcome_stream, output, every),
        )

    def stream_retraining(
        self,
        reference: str,
        rides: str,
        raw_dir: str,
        registry: str,
        output: str,
        every: str = "",
    ):
        """Retrain on the CSV files at the onset of drift, and promote the model if better."""
        inputs = self._table(reference), self._stream(rides, "live_traffic")
        load_trips = lambda: self._fresh_trips(raw_dir)
        model_registry = Registry(self.spark, registry)
        await_queries(
            live_serving.start_retraining(
                *inputs, load_trips, model_registry, output, every, self.config
            )
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__)
    parser.add_argument(
        "--config", type=Path, help="a TOML file that overrides the defaults"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if name.startswith("_"):
            continue
        help_text = method.__doc__
        command = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=help_text
        )
        command.set_defaults(method=method)
        for parameter in list(inspect.signature(method).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                command.add_argument(parameter.name, type=parameter.annotation)
            elif parameter.annotation is bool:
                command.add_argument(option, action="store_true")
            else:
                command.add_argument(
                    option, type=parameter.annotation, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    method, config_file, master = (
        arguments.pop(name) for name in ("method", "config", "master")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    config = (
        Config.from_toml(config_file.read_text()) if config_file else DEFAULT_CONFIG
    )
    result = method(Commands(spark or build_session(master), config), **arguments)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2))
