"""Skew-tolerant lookup joins and helpers for small, driver-side datasets.

Sizes are checked before data is broadcast or collected in full.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.sources.storage import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_ROW_BYTES = 1024
SALTS = 64
HOT_KEYS = 10_000


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect model parameters or report metrics, raising instead of truncating above ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class Lookup:
    """A lookup table, computed once, for joining onto data with potentially skewed keys.

    Small tables are broadcast. Larger ones are materialized and use a salted join with ``SALTS``
    buckets per key. The salt is derived from the input partition ID, so even duplicate rows are
    distributed and task retries are deterministic. If ``frequency_col`` names a column with each
    key's row count, only the ``HOT_KEYS`` most frequent keys are salted.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], frequency_col: str | None = None
    ):
        self.keys = list(keys)
        self.is_spread = F.lit(True)
        # Replace oversized rows with null to bound the bytes collected to the driver.
        row = F.struct("*").cast(df.schema.toNullable())
        row_or_null = F.when(
            F.octet_length(row.cast("string")) <= MAX_BROADCAST_ROW_BYTES, row
        )
        head = (
            df.limit(MAX_BROADCAST_ROWS + 1)
            .select(row_or_null.alias("row"))
            .toArrow()["row"]
        )
        self.is_small = len(head) <= MAX_BROADCAST_ROWS and not head.null_count
        if self.is_small:
            arrow_table = pa.table(head.flatten(), df.columns)
            self.figures = df.sparkSession.createDataFrame(arrow_table, df.schema)
            return
        self.figures = materialize(df, "lookup")
        if frequency_col:
            key_hash = f"xxhash64({', '.join(keys)})"
            hot_hashes = (
                self.figures.orderBy(F.desc(frequency_col))
                .selectExpr(key_hash)
                .take(HOT_KEYS)
            )
            self.is_spread = F.expr(
                f"{key_hash} IN ({', '.join(f'{n}L' for (n,) in hot_hashes)})"
            )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return rows.join(F.broadcast(self.figures), self.keys, how)
        num_salts = F.when(self.is_spread | F.isnull(self.keys[0]), SALTS).otherwise(1)
        salted = rows.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
        replicated = self.figures.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.keys, "_salt"], how).drop("_salt")
