import csv
from unittest.mock import Mock

import pytest
from pyarrow import fs

from tests.support import assert_matches_sql, collect_by_key, table, write_tables
from tripflow.plans import runs, runs_sql
from tripflow.sources.run_store import TrackedRun, _read_requested_files, read_run_files


def make_run_files(
    path: str, rmse: str | None, status: int = 3, **params: str
) -> dict[str, str]:
    files = {
        "meta.yaml": f"run_id: {path.split('/')[1]}\nstatus: {status}\n",
        "tags/mlflow.source.git.commit": "0123456789abcdef\n",
        **{f"params/{key}": value for key, value in params.items()},
    }
    if rmse is not None:
        files["metrics/rmse_sec"] = f"1 999 5\n2 {rmse} 0\n \n"
    return {f"{path}/{name}": text for name, text in files.items()}


# Synthetic run store with several deliberately malformed files.
RUN_STORE_FILES = {
    **make_run_files("1/best", "-1.5e1", status=4),
    **make_run_files("1/a", "2", model_type="tree", depth="3"),
    **make_run_files("1/b", "2.0", model_type="tree", depth=" 3\n"),
    **make_run_files("1-copy/a", "2", model_type="tree", depth="3"),
    **make_run_files("1/c", "7.00006", model_type="tree", depth="03"),
    **make_run_files("1/empty", None),
    **make_run_files("1/endless", "+Infinity"),
    **make_run_files("1/nan", "nan"),
    **make_run_files(".trash/gone", "0"),
    "1/meta.yaml": "run_id: an experiment\n",
    "1/no id/meta.yaml": "run_id: ''\n  run_id: indented\nrun_id:tight\n",
    "1/no id/params/depth": "1",
    "1/a/artifacts/model/meta.yaml": "run_id: inner\n",
    "1/a/metrics/fold/rmse_sec": "1 0 0\n",
    "1/a/metrics/loss": "1 3 0\r\n2  1\t1\r\n3 nan 2\n4 1 1\n5 2 x\n6",
    "2/o d+d/meta.yaml": "run_id: x\r\n\trun_id : 'odd'\r\nstatus: 9\r\nexperiment_id: \r\n",
    "2/o d+d/tags/mlflow.runName": '\u00a0a|b, "c"\nd\n',
    "2/o d+d/tags/note": "",
    "2/o d+d/metrics/rmse_sec": "1 n/a 0\n",
    "2/o d+d/metrics/r2": "1 0.5 0\n2",
}


def test_artifacts_are_never_listed(spark, tmp_path):
    for name, text in make_run_files("1/a", "2", depth="3").items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    # Create a symlink cycle so that listing the artifacts directory would recurse endlessly.
    (tmp_path / "1/a/artifacts").symlink_to(tmp_path)
    files_df = read_run_files(
        spark, str(tmp_path), ["meta.yaml", "metrics/r2", "params/"]
    )
    assert sorted(collect_by_key(files_df, "file_path")) == [
        "1/a/meta.yaml",
        "1/a/params/depth",
    ]
    assert files_df.inputFiles() == []


def test_file_info_is_fetched_only_when_open_fails(tmp_path):
    (tmp_path / "a/metrics/r2").mkdir(parents=True)
    for name in ("meta.yaml", "tags"):
        (tmp_path / "a" / name).write_text("text")
    filesystem = Mock(wraps=fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()))
    actual = _read_requested_files(
        filesystem, "a", ["meta.yaml", "metrics/r2", "metrics/rmsle", "tags/name"]
    )
    assert list(actual) == [{"file_path": "a/meta.yaml", "file_text": "text"}]
    assert "meta.yaml" not in str(filesystem.get_file_info.call_args_list)
    filesystem.open_input_file.side_effect = PermissionError
    with pytest.raises(PermissionError):
        list(_read_requested_files(filesystem, "a", ["meta.yaml"]))


def test_large_experiment_is_partitioned_in_batches_of_adjacent_runs(spark, tmp_path):
    for run_index in range(320):
        (tmp_path / f"1/{run_index:03}").mkdir(parents=True)
        (tmp_path / f"1/{run_index:03}/meta.yaml").write_text(str(run_index // 64))
    files_df = read_run_files(spark, str(tmp_path), ["meta.yaml"])
    rows = files_df.selectExpr("file_text", "spark_partition_id()").collect()
    assert (len(rows), len(set(rows))) == (320, 5) and len(
        {partition_id for _, partition_id in rows}
    ) > 1


def test_export_fails_without_runs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not found"):
        runs.export_job(spark, str(tmp_path / "absent"), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No runs"):
        runs.export_job(spark, str(tmp_path), str(tmp_path))


@pytest.mark.parametrize(
    "report, sql",
    [
        (runs.run_last_metrics, runs_sql.RUN_LAST_METRICS),
        (runs.run_params_and_tags, runs_sql.RUN_PARAMS_AND_TAGS),
        (runs.run_metric_curves, runs_sql.RUN_METRIC_CURVES),
        (runs.best_runs_per_experiment, runs_sql.BEST_RUNS_PER_EXPERIMENT),
        (runs.run_reproducibility, runs_sql.RUN_REPRODUCIBILITY),
        (runs.hyperparameter_effects, runs_sql.HYPERPARAMETER_EFFECTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_match_sql_on_malformed_run_files(spark, tmp_path, report, sql):
    data_dir = write_tables(tmp_path, run_files=RUN_STORE_FILES.items())
    assert_matches_sql(report(spark, data_dir), data_dir, sql)


def test_tracked_runs_can_be_exported(spark, tmp_path):
    store_path = str(tmp_path / "store")
    with TrackedRun(spark, store_path, "trial", "good", "abc") as run:
        run.log_metrics({"rmse_sec": 0.1 + 0.2, "r2": None})
    with pytest.raises(ZeroDivisionError), TrackedRun(
        spark, store_path, "trial", "bad", ""
    ):
        raise ZeroDivisionError
    actual = collect_by_key(
        runs.export_job(spark, store_path, str(tmp_path)), "run_name"
    )
    assert (actual["good"]["status"], actual["bad"]["status"]) == ("FINISHED", "FAILED")
    assert (float(actual["good"]["rmse_sec"]), actual["good"]["git_commit"]) == (
        0.1 + 0.2,
        "abc",
    )
