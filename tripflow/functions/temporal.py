"""Helpers for wall-clock (``timestamp_ntz``) values, independent of the session time zone."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Morning and evening peak hours, and the weekday indices of Saturday and Sunday (Monday = 0).
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)
WEEKEND_DAYS = (5, 6)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_METER_TIME = rf"\A{_DATE} {_HOUR_MINUTE}:[0-5]\d\z"
_ISO_TIME = (
    rf"\A({_DATE}[T ]{_HOUR_MINUTE}:[0-5]\d)(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})?\z"
)


def parse_meter_time(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD HH:MM:SS`` timestamp, or return null if invalid."""
    return F.when(text.rlike(_METER_TIME), text.try_cast("timestamp_ntz"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp to second precision, or return null if invalid.

    Fractional seconds and zone offsets are dropped, without time zone conversion.
    """
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def format_iso_time(time: Column) -> Column:
    return F.translate(time.cast("string"), " ", "T")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in seconds, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def week_start(time: Column) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(time.cast("date"), "week")


def month_start(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def month_label(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring(time.cast("date").cast("string"), 1, 7)


def is_rush_hour(time: Column) -> Column:
    return F.hour(time).isin(*RUSH_HOURS)


def is_weekend(time: Column) -> Column:
    return F.weekday(time).isin(*WEEKEND_DAYS)


def encode_cyclical_hour(time: Column, trig_fn: Callable[[float], float]) -> Column:
    """Encode the hour with ``math.sin`` or ``math.cos``, so that 23:00 is adjacent to 00:00.

    Uses a 24-entry lookup table, which is cheaper than computing the value per row and keeps zeros
    exact.
    """
    values = (trig_fn(2 * math.pi * hour / 24) for hour in range(24))
    literals = ", ".join(
        f"{value if abs(value) > 1e-9 else 0.0!r}D" for value in values
    )
    return F.get(F.expr(f"array({literals})"), F.hour(time))
