"""Money arithmetic. Amounts stay decimals or integers until a single final division for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    format_string,
    length,
    regexp_extract,
    regexp_replace,
    when,
)

from paycanon.functions.text import SPACE, as_column

_PLAIN_DECIMAL = rf"\A{SPACE}*+([+-]?(?:\d++(?:\.\d*+)?|\.\d++)){SPACE}*+\z"

# Rounding to cents depends only on the first three decimal places and whether any later digit is non-zero.
_ROUNDING_DIGITS_PATTERN = r"(\.\d{3})0*+([1-9]?)\d*+"

# Any decimal with up to 15 significant digits round-trips through a double.
_SAFE_DOUBLE_DIGITS = 15


def minor_units(text: Column) -> Column:
    """Parse a decimal string of any precision into minor units (hundredths), rounding half-even.

    Return null unless the trimmed string is a plain decimal and the result fits in a bigint.
    """
    number = regexp_extract(text, _PLAIN_DECIMAL, 1)
    return _round_to_minor_units(
        regexp_replace(number, _ROUNDING_DIGITS_PATTERN, "$1$2").try_cast(
            "decimal(22,4)"
        )
    )


def float_minor_units(amount: Column) -> Column:
    """Convert a double to minor units, rounding its decimal form half-even: 2.675 gives 268, not 267."""
    return _round_to_minor_units(shortest_decimal(amount))


def _round_to_minor_units(amount: Column) -> Column:
    return (bround(amount, 2) * 100).try_cast("bigint")


def shortest_decimal(amount: Column) -> Column:
    """Return the shortest decimal that round-trips to the double; null if non-finite or at least 10^17.

    Java before version 19 sometimes prints extra digits, so long strings are retried at lower precision.
    """
    amount_str = amount.cast("string")
    shortest = when(length(amount_str) <= _SAFE_DOUBLE_DIGITS, amount_str)
    for precision in (_SAFE_DOUBLE_DIGITS, _SAFE_DOUBLE_DIGITS + 1):
        candidate = format_string(f"%.{precision - 1}e", amount)
        shortest = shortest.when(candidate.try_cast("double") == amount, candidate)
    return shortest.otherwise(amount_str).try_cast("decimal(38,21)")


def convert_currency(amount_minor: Column | str, rate: Column | str) -> Column:
    """Multiply minor units by a decimal rate exactly, then truncate toward zero; null on bigint overflow."""
    return (as_column(amount_minor) * as_column(rate)).try_cast("bigint")


def widen_for_sum(amount_minor: Column | str) -> Column:
    """Cast minor units to a decimal type whose sum has 38 digits of precision."""
    return as_column(amount_minor).cast("decimal(28,0)")


def exact_sum(amount_minor: Column | str) -> Column:
    """Sum minor units as decimals, so the result neither overflows nor depends on row order."""
    return F.sum(widen_for_sum(amount_minor))


def to_major_units(amount_minor: Column | str) -> Column:
    """Convert minor units to major units as a double, for display."""
    return as_column(amount_minor).cast("double") / 100
