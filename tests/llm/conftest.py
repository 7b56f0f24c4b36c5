import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_records


@pytest.fixture
def corpus_dir(tmp_path):
    """Return a function that writes texts, benchmark items and ``(doc_id, toxic)`` labels."""

    def write_corpus(texts, items=(), labels=()) -> str:
        tables = {
            "documents": (
                [
                    (doc_id, text, "xx", len(text or ""))
                    for doc_id, text in enumerate(texts)
                ],
                {
                    "doc_id": "int64",
                    "text": "string",
                    "lang": "string",
                    "n_chars": "int64",
                },
            ),
            "benchmark": (
                list(enumerate(items)),
                {"item_id": "int64", "text": "string"},
            ),
            "labels": (labels, {"doc_id": "int64", "toxic": "int32"}),
        }
        for name, (rows, schema) in tables.items():
            table = pa.Table.from_pylist(
                [dict(zip(schema, row)) for row in rows], pa.schema(schema)
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_corpus


@pytest.fixture
def assert_matches_sql():
    def compare(df, data_dir: str, sql: str) -> None:
        with duckdb.connect() as connection:
            for name in ("documents", "benchmark"):
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
            expected = pa.table(connection.sql(sql))
        assert df.columns[: expected.num_columns] == expected.column_names
        assert_same_rows(
            collect_records(df.select(expected.column_names)), expected.to_pylist()
        )

    return compare


@pytest.fixture(scope="session")
def sample_texts(small_dir) -> list[str]:
    return (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
