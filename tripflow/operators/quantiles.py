"""Exact and approximate quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task, so it is used only for
groups that a count has shown to be small. Larger groups use an iterative histogram search: each
pass splits the search range into ``SLICES`` buckets and keeps the one containing the target value.
Values are counted within each task and never shuffled; a trillion take three or four passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.lookups import Lookup

MAX_SMALL_GROUP = 250_000
SLICES = 4_096
SKETCH_ACCURACY = 10_000

_RANGE_COLUMNS = ("_size", "_low", "_high")


def approx_quantiles(value: Column, num_bins: int) -> Column:
    """Aggregate to the exact minimum, approximate equal-frequency bin edges, and exact maximum.

    Each approximate edge has a relative rank error of at most 1 / ``SKETCH_ACCURACY``.
    """
    inner_edges = F.percentile_approx(
        value, [k / num_bins for k in range(1, num_bins)], SKETCH_ACCURACY
    )
    return F.concat(F.array(F.min(value)), inner_edges, F.array(F.max(value)))


def aggregate_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: dict[str, float],
    *aggregates: Column,
) -> DataFrame:
    """Group by ``keys``, which must not be null, and compute ``aggregates`` and named quantiles.

    ``value`` must be finite or null. Quantile q of n values is linearly interpolated at sorted
    position q * (n - 1). Group sizes are counted eagerly, and ``rows`` is scanned more than once.
    """
    rows = rows.withColumn("_value", value.cast("double"))
    probabilities = list(quantiles.values())
    range_aggs = F.count("_value"), F.min("_value"), F.max("_value")
    groups = rows.groupBy(*keys).agg(
        *aggregates, *(e.alias(n) for e, n in zip(range_aggs, _RANGE_COLUMNS))
    )
    groups = Lookup(groups, keys).figures
    is_large = F.col("_size") > MAX_SMALL_GROUP
    values = rows.select(*keys, "_value")
    large_groups = groups.filter(is_large).select(*keys, *_RANGE_COLUMNS)
    percentile_agg = F.percentile("_value", probabilities).alias("_all")
    if large_groups.isEmpty():
        quantiles_df = values.groupBy(*keys).agg(percentile_agg)
    else:
        quantiles_df = _quantiles_by_counting(values, large_groups, keys, probabilities)
        if not groups.filter(~is_large).isEmpty():
            small_group_values = Lookup(large_groups, keys).attach(values, "left_anti")
            quantiles_df = quantiles_df.union(
                small_group_values.groupBy(*keys).agg(percentile_agg)
            )
    quantile_cols = {name: F.get("_all", index) for index, name in enumerate(quantiles)}
    return (
        groups.join(quantiles_df, list(keys))
        .withColumns(quantile_cols)
        .drop("_all", *_RANGE_COLUMNS)
    )


def _quantile_positions(groups: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the one or two sorted positions and interpolation weights for each quantile.

    The arithmetic matches Spark's ``percentile``, so both code paths give bit-identical results.
    """
    stack_rows = []
    for index, probability in enumerate(probabilities):
        position = f"(_size - 1) * {float(probability)!r}D"
        lower = f"floor({position})"
        stack_rows.append(f"{index}, {lower}, {lower} + 1 - {position}")
        stack_rows.append(f"{index}, {lower} + 1, {position} - {lower}")
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (_index, _position, _weight)"
    return groups.selectExpr("*", stack_expr).filter(F.col("_weight") > 0)


def _narrow_search_ranges(
    values: DataFrame, searches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Narrow each ``_low.._high`` range of ``_size`` values to the bucket containing its target."""
    distinct_ranges = searches.select(*keys, *_RANGE_COLUMNS).distinct()
    ranges = Lookup(
        distinct_ranges.withColumn("_range", F.monotonically_increasing_id()), keys
    )
    # Halve before subtracting to avoid overflow. Small ranges use one bucket per distinct value.
    bucket_index = (
        f"floor(try_divide(_value / 2 - _low / 2, _high / 2 - _low / 2) * {SLICES})"
    )
    bucket_key = F.expr(
        f"coalesce(if(_size > {MAX_SMALL_GROUP}, {bucket_index}, NULL), _value)"
    )
    buckets = (
        ranges.attach(values)
        .filter("_value >= _low AND _value <= _high")
        .groupBy("_range", bucket_key)
        .agg(
            F.count("*").alias("_n"),
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
        )
        .withColumn(
            "_end", F.sum("_n").over(Window.partitionBy("_range").orderBy("_min"))
        )
    )
    updates = {
        "_position": "_position - (_end - _n)",
        "_size": "_n",
        "_low": "_min",
        "_high": "_max",
    }
    return (
        searches.join(ranges.figures, [*keys, *_RANGE_COLUMNS])
        .join(buckets, "_range")
        .filter("_position >= _end - _n AND _position < _end")
        .withColumns({name: F.expr(expr) for name, expr in updates.items()})
        .select(*searches.columns)
    )


def _quantiles_by_counting(
    values: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute exact quantiles for large groups by narrowing each search range to a single value."""
    searches = _quantile_positions(groups, probabilities)
    is_active = F.col("_low") < F.col("_high")
    while not searches.filter(is_active).isEmpty():
        narrowed = _narrow_search_ranges(values, searches.filter(is_active), keys)
        searches = Lookup(searches.filter(~is_active).union(narrowed), keys).figures

    def interpolate(index: int) -> Column:
        value = F.when(F.col("_index") == index, F.col("_low"))
        weighted_sum = F.sum(value * F.col("_weight"))
        return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(
            weighted_sum
        )

    quantile_array = F.array(*map(interpolate, range(len(probabilities))))
    return searches.groupBy(*keys).agg(quantile_array.alias("_all"))
