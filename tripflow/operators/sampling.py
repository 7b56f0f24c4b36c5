"""Seeded samples and splits that do not depend on row order or file layout."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tripflow.config import SEED, VALIDATION_FRACTION
from tripflow.functions.hashing import row_hash, seeded_digest, hash_to_uniform
from tripflow.operators.ordering import number_rows

PREFIX_DIGITS = 3
MAX_SORTED_ROWS = 100_000


def _take_earliest(rows: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``_time``. Only small results go to a single task."""
    if size <= MAX_SORTED_ROWS:
        return rows.orderBy("_time").limit(size)
    return (
        number_rows(rows, [F.col("_time")], "_rank")
        .filter(F.col("_rank") <= size)
        .drop("_rank")
    )


def exact_sample(rows: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all rows if there are fewer.

    Each row gets an exponential arrival time, and the earliest are selected. Duplicate rows are
    indistinguishable, so their times are drawn in ascending order: the gap to the next of ``n``
    remaining copies is exponential with rate ``n``. A row with a billion copies thus needs at most
    ``size`` draws, and only if its first copy is among the earliest.
    """
    columns = rows.columns
    content_hash = row_hash(F.col(name) for name in columns)

    def draw_interval(copy_no: Column) -> Column:
        return -F.log(hash_to_uniform(F.lit(seed), content_hash, copy_no)) / (
            F.col("_copies") - copy_no
        )

    first_copy = F.lit(0).cast("bigint")
    distinct_rows = rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
    candidates = _take_earliest(
        distinct_rows.withColumn("_time", draw_interval(first_copy)), size
    )
    copy_numbers = F.sequence(first_copy, F.least("_copies", F.lit(size)) - 1)
    copy_window = Window.partitionBy(*columns).orderBy("_copy_no")
    copies = candidates.withColumn("_copy_no", F.explode(copy_numbers))
    arrivals = copies.withColumn(
        "_time", F.sum(draw_interval(F.col("_copy_no"))).over(copy_window)
    )
    return _take_earliest(arrivals, size).select(*columns)


def _find_validation_cutoff(digests: DataFrame, fraction: Fraction) -> Row | None:
    """Find the trip at position ceil(fraction * n) in digest order, without a global sort.

    Digests are uniformly distributed, so counting them by prefix narrows the search 4096-fold per
    pass over the id column. Two passes are enough for a trillion trips.
    """
    prefix, position = "", None
    while True:
        prefix_col = F.substring("digest", 1, len(prefix) + PREFIX_DIGITS)
        buckets = sorted(digests.groupBy(prefix_col).count().collect())
        if position is None:
            position = math.ceil(fraction * sum(row_count for _, row_count in buckets))
            if position == 0:
                return None
        for prefix, row_count in buckets:
            if position <= row_count:
                break
            position -= row_count
        digests = digests.filter(F.col("digest").startswith(prefix))
        if row_count <= MAX_SORTED_ROWS:
            return digests.orderBy("digest", "id").offset(position - 1).first()
        if len(prefix) == 32:
            raise ValueError("An exact split needs unique ids")


def _with_split(trips: DataFrame, is_validation: Column) -> DataFrame:
    return trips.withColumn(
        "split", F.when(is_validation, "validation").otherwise("train")
    )


def exact_split(
    trips: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: the first ceil(fraction * n) ids in seeded digest order are ``validation``.

    The cutoff is computed eagerly in a few passes over ``trips``, which should be materialized.
    The returned DataFrame only compares each row with that cutoff and needs no shuffle.
    """
    sort_keys = [seeded_digest(F.col("id"), seed).alias("digest"), F.col("id")]
    cutoff = _find_validation_cutoff(trips.select(*sort_keys), Fraction(str(fraction)))
    if cutoff is None:
        return _with_split(trips, F.lit(False))
    cutoff_key = F.struct(
        F.lit(cutoff.digest).alias("digest"), F.lit(cutoff.id).alias("id")
    )
    return _with_split(trips, F.struct(*sort_keys) <= cutoff_key)


def stable_split(
    trips: DataFrame, fraction: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` by hashing each id. Sizes are approximate, but a trip's split never changes."""
    return _with_split(trips, hash_to_uniform(F.lit(seed), F.col("id")) <= fraction)
