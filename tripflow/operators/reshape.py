"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.numeric import finite_or_null


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _unpivot(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    dtype: str,
    name: str,
) -> DataFrame:
    casts = ", ".join(f"CAST({quoted(feature)} AS {dtype})" for feature in features)
    explode_expr = (
        f"posexplode(CAST(array({casts}) AS ARRAY<{dtype}>)) AS (feature_no, {name})"
    )
    return df.selectExpr(*id_cols, explode_expr)


def feature_name(features: Sequence[str]) -> Column:
    """Map the ``feature_no`` index to its ``feature`` name."""
    return F.get(F.lit(list(features)).cast("array<string>"), "feature_no").alias(
        "feature"
    )


def unpivot_numeric(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``feature_no, value`` rows so that one job can process any number of columns.

    Values are cast to double, and non-finite values become null. Features are identified by index,
    on which Spark joins and groups about three times as fast as on a name.
    """
    unpivoted = _unpivot(df, features, id_cols, "DOUBLE", "value")
    return unpivoted.withColumn("value", finite_or_null(F.col("value")))


def unpivot_categorical(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``feature, category`` rows, casting each category to string."""
    unpivoted = _unpivot(df, features, id_cols, "STRING", "category")
    return unpivoted.select(*id_cols, feature_name(features), "category")


def with_columns_no_pushdown(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns and block predicate pushdown for later filters on them.

    Spark pushes a filter below a projection by inlining the expression for every column it
    references, which can parse a row dozens of times. It cannot push one below a generator.
    """
    passthrough_cols = (quoted(name) for name in df.columns if name not in columns)
    return df.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(F.struct(*columns)))
    )
