"""Deterministic content hashes, independent of row order and partitioning."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Iterable[Column]) -> Column:
    """Return a 64-bit hash that is sensitive to null positions; plain ``xxhash64`` skips nulls."""
    return F.xxhash64(
        *(part for column in columns for part in (F.isnull(column), column))
    )


def hash_to_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a deterministic value uniformly distributed over (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / float(2**53)


def seeded_digest(key: Column, seed: int) -> Column:
    """Return the hex MD5 of ``seed|key``, a pseudorandom sort key that other tools can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}|"), key))


def row_hash_128(columns: Iterable[Column]) -> list[Column]:
    """Return a 128-bit row hash as two independent 64-bit columns."""
    columns = list(columns)
    return [row_hash([F.lit(salt), *columns]) for salt in (0, 1)]


def set_fingerprint(hash_columns: Iterable[Column]) -> Column:
    """Aggregate the ``row_hash_128`` of distinct rows into an order-independent hex fingerprint."""
    xor_aggs = (F.coalesce(F.bit_xor(column), F.lit(0)) for column in hash_columns)
    return F.format_string("%016x%016x", *xor_aggs)
