"""Validators that confirm a proposed piece of personal data, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    substr,
    transform,
    when,
)

from paycanon.llm.columns import total

Validator = Callable[[Column], Column]

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def digit_count_validator(
    min_digits: int, max_digits: int, check: Validator | None = None
) -> Validator:
    """Build a digit count validator. ``check`` is evaluated only for values whose count is in range."""

    def validate(value: Column) -> Column:
        in_range = regexp_count(value, lit("[0-9]")).between(min_digits, max_digits)
        return (
            in_range if check is None else when(in_range, check(value)).otherwise(False)
        )

    return validate


def luhn(value: Column) -> Column:
    """Validate a payment card number with the Luhn (mod 10) checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return total(transform(reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def mod_97(value: Column) -> Column:
    """Validate an IBAN: move the first four characters to the end, map A-Z to 10-35 and check for 1 mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Za-z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def routing_checksum(value: Column) -> Column:
    """Validate a US ABA routing number: the digit sum with repeating weights 3, 7, 1 must be divisible by 10."""
    weights = lit([3, 7, 1])
    return (
        total(
            transform(
                _extract_digits(value), lambda digit, index: digit * weights[index % 3]
            )
        )
        % 10
        == 0
    )


def octets_in_range(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")
