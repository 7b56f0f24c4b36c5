"""Test data builders and comparison helpers with floating-point tolerance."""

import json
import math
import random
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.config import BoostingSettings, Config, LinearSettings
from tripflow.operators.lookups import create_local_df
from tripflow.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf

# Two small models for tests that check job integration rather than accuracy.
FAST_CONFIG = Config(
    models={
        "line": LinearSettings(),
        "trees": BoostingSettings(trees=24, max_depth=3, learning_rate=0.2),
    }
)

# This trip, this request and all rows derived from them are synthetic test data.
VALID_TRIP = {
    "id": "trip",
    "vendor_id": 1,
    "pickup_datetime": "2024-03-06 08:30:00",
    "dropoff_datetime": "2024-03-06 08:40:00",
    "passenger_count": 1,
    "pickup_longitude": -73.98,
    "pickup_latitude": 40.75,
    "dropoff_longitude": -73.96,
    "dropoff_latitude": 40.77,
    "store_and_fwd_flag": "N",
    "trip_duration": 600,
}
VALID_REQUEST = {
    "pickup_datetime": "2024-07-03T08:30:00",
    "pickup_longitude": -73.98,
    "pickup_latitude": 40.75,
    "dropoff_longitude": -73.96,
    "dropoff_latitude": 40.77,
}


def make_trip(trip_id: str | None, **overrides) -> tuple:
    return tuple((VALID_TRIP | {"id": trip_id} | overrides).values())


def make_csv_line(trip_id: str, **overrides) -> str:
    return ",".join(map(str, make_trip(trip_id, **overrides)))


def make_payload(**overrides) -> str:
    return json.dumps(VALID_REQUEST | overrides)


def make_corrupted_copies(text: str, fragments: list[str], count: int) -> list[str]:
    """Return copies of a test string with fragments inserted or characters deleted at up to two positions."""
    rng, copies = random.Random(1), []
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(corrupted))
            fragment = rng.choice(["", *fragments])
            corrupted = (
                corrupted[:position]
                + fragment
                + corrupted[position + rng.randint(0, 1) :]
            )
        copies.append(corrupted)
    return copies


def july(
    day: int, hour: int = 12, minute: int = 0, second: int = 0, micro: int = 0
) -> datetime:
    return datetime(2024, 7, day, hour, minute, second, micro)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def write_rows(path: Path, name: str, rows) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all standard tables to `folder` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def stop(*arguments, **options):
    """Simulate a job interruption when patched in for one of its steps."""
    raise InterruptedError("stopped for the test")


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    records = collect_records(df)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records), f"{key} repeats"
    return records_by_key


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def is_close(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(ours, dict) and isinstance(theirs, dict):
        return list(ours) == list(theirs) and is_close(
            list(ours.values()), list(theirs.values())
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(is_close, ours, theirs))
    return type(ours) is type(theirs) and ours == theirs


def _row_sort_key(row: dict) -> tuple:
    non_float_values = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_float_values), [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]


def assert_same_rows(ours: list[dict], theirs: list[dict]) -> None:
    assert len(ours) == len(theirs), f"{len(ours)} rows instead of {len(theirs)}"
    for actual, expected in zip(
        sorted(ours, key=_row_sort_key), sorted(theirs, key=_row_sort_key)
    ):
        assert is_close(actual, expected), f"{actual} instead of {expected}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_same_rows(collect_records(df), expected.to_pylist())
