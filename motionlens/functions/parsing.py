"""Typing of text and non-finite values with built-in expressions (no Python in the plan)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent-form decimal number, after trimming spaces. Spark's own cast would also
# accept forms such as "1d" or "0x1p3", which are not decimal text.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def finite(col: Column) -> Column:
    """The value when it is a finite double, else null (NaN and +/-infinity become null).

    NaN compares above every value in Spark, so one comparison covers NaN and both infinities.
    """
    return F.when(F.abs(col) < F.lit(_INF), col)


def parsed_decimal(col: Column) -> Column:
    """Trimmed decimal text to the nearest double, or null when it is not decimal text.

    Non-finite results (such as 1e999) still need `finite`; keep the two in separate projections so
    the pattern is matched once per value.
    """
    text = F.trim(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def decimal_text(col: Column) -> Column:
    """Trimmed decimal text to the nearest double; empty, unparsable or non-finite gives null."""
    return finite(parsed_decimal(col))


def whole_value(value: Column) -> Column:
    """A finite double kept as an integer only when it is whole (3.0 is 3, 2.5 is null)."""
    return F.when(value == F.floor(value), value.try_cast("int"))


def whole_number(col: Column) -> Column:
    """Numeric text kept as an integer only when it is a whole number ("3.0" is 3, "2.5" is null)."""
    return whole_value(decimal_text(col.cast("string")))


def blank_to_null(col: Column) -> Column:
    """Empty text becomes null; anything else is kept exactly as given."""
    return F.when(col != F.lit(""), col)
