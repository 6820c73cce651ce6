"""Numeric helpers for percentages and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide

from paycanon.functions.text import as_column


def zero_if_null(value: Column | str) -> Column:
    """Return the value, or 0 if it is null."""
    return coalesce(value, lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` as an unrounded double, or 0 when ``total`` is 0."""
    return zero_if_null(try_divide(as_column(part) * 100.0, total))


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Compute a percentage from two counts, rounded half up to two decimals using integer arithmetic."""
    part, total = as_column(part), as_column(total)
    return integer_divide(part * 20_000 + total, total * 2) / 100


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, which unlike ``/`` does not cast to double."""
    return call_function("div", dividend, divisor)
