import pytest

from tests.support import (
    assert_matches_sql,
    make_csv_line,
    collect_by_key,
    stop,
    table,
    make_trip,
)
from tripflow.operators.lookups import create_local_df
from tripflow.plans.refresh import GrowingDataset, restore_dataset_version
from tripflow.plans.refresh_sql import TAGGED_VERSIONS
from tripflow.sources.versions import VersionStore

MARCH_TRIPS = [make_trip("a"), make_trip("b", passenger_count=2)]
APRIL_PICKUP = {"pickup_datetime": "2024-04-01 00:00:00"}


def get_fingerprints(manifest: dict) -> dict[str, str]:
    return {row["slice"]: row["fingerprint"] for row in manifest["slices"]}


def test_restored_tags_match_published_data(spark, small_dir):
    assert_matches_sql(
        restore_dataset_version(spark, small_dir), small_dir, TAGGED_VERSIONS
    )


def test_version_cannot_be_published_twice(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    store.publish({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        store.publish({"by": "second"}, after=0)
    assert store.record(store.latest())["by"] == "first"


def test_merge_retracts_duplicate_ids_and_is_idempotent(spark, tmp_path, monkeypatch):
    history = [
        *MARCH_TRIPS,
        make_trip("rejected", vendor_id=9),
        make_trip("timeless", pickup_datetime=""),
    ]
    files = {
        "1.csv": [
            make_csv_line("a", vendor_id=9),
            make_csv_line("new"),
            make_csv_line("rejected"),
        ],
        "2.csv": [
            make_csv_line("timeless"),
            make_csv_line("b", dropoff_datetime="x"),
            make_csv_line("brief"),
        ],
        "3.csv": [make_csv_line("a"), make_csv_line("brief")],
    }
    rows = [(name, line) for name, lines in files.items() for line in lines]
    lines = create_local_df(spark, rows, "file_name string, line_text string")
    dataset = GrowingDataset(spark, str(tmp_path))
    dataset.start(table(spark, "raw_trips", history))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionStore, "publish", stop)
        dataset.merge(lines)
    assert dataset.merge(lines, max_files=2) == ["1.csv", "2.csv"]
    assert "brief" in collect_by_key(dataset.trips(), "id")
    assert dataset.merge(lines) == ["3.csv"]
    assert dataset.merge(lines) == []
    origins = {
        trip_id: row["origin"]
        for trip_id, row in collect_by_key(dataset.trips(), "id").items()
    }
    assert origins == {"b": "history", "new": "delivery", "timeless": "delivery"}
