"""Export and analyze runs from the experiment tracker."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import runs
from tripflow.sources import reports, storage
from tripflow.sources.run_store import read_run_files
from tripflow.sources.tables import read_table


def export_job(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Summarize every run in the tracking store and write ``runs.csv`` under ``output``."""
    files_df = read_run_files(spark, store, runs.SUMMARY_FILES)
    summaries_df = storage.materialize(runs.run_summaries(files_df), "runs")
    if summaries_df.isEmpty():
        raise FileNotFoundError(f"No runs found in {store}")
    reports.write_run_table(summaries_df, output)
    return summaries_df


def ranking_job(
    summaries_df: DataFrame, output: str, finished_first: bool = False
) -> DataFrame:
    """Rank run summaries by RMSE and write ``runs.md`` under ``output``."""
    ranked_df = runs.rank_runs(summaries_df, finished_first)
    reports.write_run_ranking(ranked_df, output)
    return ranked_df


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_files")


def ranked_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tracked runs by RMSE, regardless of status, and format them for display."""
    summaries_df = runs.run_summaries(_files(spark, data_dir))
    return ranking_job(summaries_df, storage.new_scratch_path(spark, "run-report"))


def run_last_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last logged value of each metric for each run."""
    return runs.last_metrics(_files(spark, data_dir))


def run_params_and_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters and tags of all runs as one key-value table."""
    return runs.params_and_tags(_files(spark, data_dir))


def run_metric_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each metric curve: its minimum, its final value and whether the run was resumed."""
    return runs.metric_curves(_files(spark, data_dir))


def best_runs_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three finished runs per experiment as candidates for promotion."""
    return runs.best_runs(runs.run_summaries(_files(spark, data_dir)))


def run_reproducibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether repeated runs with the same commit and parameters produced the same RMSE."""
    return runs.reproducibility(_files(spark, data_dir))


def hyperparameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate RMSE by hyperparameter value to guide further tuning."""
    return runs.parameter_effects(_files(spark, data_dir))
