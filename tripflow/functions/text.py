"""String helpers that handle all Unicode whitespace; Spark's ``trim`` only removes spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including newlines and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def tokens(text: Column) -> Column:
    """Split text into whitespace-delimited tokens."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S++"), 0)


def non_blank_lines(text: Column) -> Column:
    """Return the non-blank lines with leading whitespace removed."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S[^\n]*+"), 0)
