"""Numeric helpers for parsing strings and handling null or non-finite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9

_DECIMAL = r"\A[+-]?(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\z"
_INTEGER = r"\A[+-]?\d++\z"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(value.cast("double")) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite doubles with null."""
    return F.when(F.abs(value) < math.inf, value)


def in_range(value: Column, bounds: tuple[float, float]) -> Column:
    """Check whether the value is within the inclusive bounds. Null and NaN return false."""
    return F.coalesce(value.between(*bounds), F.lit(False))


def balanced_sum(values: list[Column]) -> Column:
    """Sum columns as a balanced tree; a long chain would nest too deeply for Spark's analyzer."""
    middle = len(values) // 2
    return (
        balanced_sum(values[:middle]) + balanced_sum(values[middle:])
        if middle
        else values[0]
    )


def round_fast(column_name: str, decimals: int) -> Column:
    """Round a column using double arithmetic, much faster than Spark's decimal-based ``round``."""
    scaled = f"{column_name} * 1e{decimals}"
    return F.expr(
        f"if(abs({scaled}) < {2**52}, rint({scaled}) / 1e{decimals}, {column_name})"
    )


def is_decimal_text(text: Column) -> Column:
    """Check whether the whole string is an ASCII decimal (optional sign, fraction and exponent)."""
    return text.rlike(_DECIMAL)


def is_integral_text(text: Column) -> Column:
    """Check whether a decimal string is a whole number, inspecting its digits to avoid rounding."""
    int_part, frac_part, exponent = (
        F.regexp_extract(text, _DECIMAL, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    decimal_point_pos = F.length(int_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    return (last_nonzero_pos == 0) | (last_nonzero_pos <= decimal_point_pos)


def parse_double(text: Column, grammar: str = _DECIMAL) -> Column:
    """Parse a decimal string to a finite double, or null. ``grammar`` can be a stricter regex."""
    number = text.try_cast("double")
    return F.when(text.rlike(grammar) & (F.abs(number) < math.inf), number)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string to a bigint, or null if invalid."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _parse_integral_decimal(text: Column) -> Column:
    magnitude = F.abs(text.try_cast("double"))
    as_decimal = text.try_cast("decimal(38,0)")
    as_bigint = F.when(magnitude == 0, 0).when(
        magnitude < 1e19, as_decimal.try_cast("bigint")
    )
    return F.when(is_decimal_text(text) & is_integral_text(text), as_bigint)


def parse_whole(text: Column) -> Column:
    """Parse a whole number such as ``2.0`` or ``1.2e3`` to a bigint; null if invalid or too large.

    These rare formats are parsed in a higher-order function, which Spark interprets. With codegen
    they would make the per-row method too large for the JVM to compile.
    """
    fallback = F.get(F.transform(F.array(text), _parse_integral_decimal), 0)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint")).otherwise(fallback)
