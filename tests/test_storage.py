from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from tripflow.sources import storage
from tripflow.sources.tables import stream_table
from tripflow.sources.versions import VersionStore


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3), "numbers")
    checkpoint_dir = storage.qualify_path(spark, storage.ensure_checkpoint_dir(spark))
    assert all(
        storage.qualify_path(spark, file).startswith(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        storage.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_publish_increments_latest_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    assert [store.publish({})["version"] for _ in range(18)] == list(range(1, 19))


def test_stream_table_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing to stream"):
        stream_table(spark, str(tmp_path), "raw_trips")
