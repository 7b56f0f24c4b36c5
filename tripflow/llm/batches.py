"""Running vectorised Python over a column, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 6 * 2**20


def whole_text(column: str = "text") -> Column:
    """A text as tasks get it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(column).cast("string"), F.lit("")))


def named(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[Column]:
    left_out = {name.lower() for name in names}
    return [named(name) for name in rows.columns if name.lower() not in left_out]


def slices[T: (pa.Array, pa.RecordBatch)](batches: Iterable[T]) -> Iterator[T]:
    """The same rows in non-empty slices of at most ``SLICE_BYTES``, or of one larger row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            half = len(batch) // 2
            yield from slices([batch[:half], batch[half:]])
        elif len(batch):
            yield batch
            # Arrow would otherwise hold on to what the slice needed, outside Spark's accounting.
            pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
        for values, kind in zip(columns, schema.types, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def add_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from each slice of ``source``.

    Only ``source`` leaves the JVM. Every task works on its own copy of ``compute``.
    """
    added = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added)

    def derive(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in slices(batches):
            yield _to_record_batch(compute(values), arrow_schema).to_struct_array()

    # Behind a generator, a later filter on an added column cannot make Spark compute it twice.
    derived = F.inline(F.array(F.arrow_udf(derive, added)(source)))
    return rows.select(*columns_except(rows, added.names), derived)


def map_slices(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Turn the slices of each partition into any number of rows, yielded as lists of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(slices(batches)):
            yield _to_record_batch(columns, arrow_schema)

    convert.__name__ = compute.__name__
    return rows.mapInArrow(convert, schema)
