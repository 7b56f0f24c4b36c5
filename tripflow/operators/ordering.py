"""Global row numbering and rolling sums over calendar days."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.lookups import create_local_df
from tripflow.sources.storage import materialize

# monotonically_increasing_id stores the row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add 1-based row numbers without a global window. ``order_by`` must have no ties.

    Rows are sorted into range partitions and materialized with their position in the partition.
    Converting that to a global row number requires only one row count per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id()),
        "ordered",
    ).withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    sizes = sorted(sorted_df.groupBy("_range").count().collect())
    offsets = zip(
        (pid for pid, _ in sizes), accumulate((size for _, size in sizes), initial=1)
    )
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_range bigint, _first bigint"
    )
    position = F.col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, (F.col("_first") + position).alias(output_col)
    )


def trailing_sums(daily: DataFrame, key: str, date_col: str, days: int) -> DataFrame:
    """Add ``window_<column>``, the sum over the trailing ``days``, for each daily metric column.

    Missing dates between a key's first and last date are zero-filled. Each window partition holds
    one row per calendar day, regardless of the number of underlying records.
    """
    metrics = [name for name in daily.columns if name not in (key, date_col)]
    window = Window.partitionBy(key).orderBy(date_col)
    date_range = F.sequence(
        date_col, F.coalesce(F.date_sub(F.lead(date_col).over(window), 1), date_col)
    )
    filled = (
        daily.withColumn("_days", date_range)
        .withColumn("_day", F.explode("_days"))
        .select(
            key,
            F.col("_day").alias(date_col),
            *(
                F.when(F.col("_day") == F.col(date_col), F.col(c)).otherwise(0).alias(c)
                for c in metrics
            ),
        )
    )
    trailing = window.rowsBetween(1 - days, 0)
    return filled.withColumns(
        {f"window_{name}": F.sum(name).over(trailing) for name in metrics}
    )
