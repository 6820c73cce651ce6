"""String column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
)

# Java regex for Unicode whitespace. Unlike ``\s`` it matches the no-break space.
SPACE = r"\p{IsWhite_Space}"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes spaces."""
    return regexp_replace(text, rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z", "")


def lower(text: Column) -> Column:
    """Lowercase using locale-independent Unicode rules. Spark's plain ``lower`` uses the system locale."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def upper(text: Column) -> Column:
    """Uppercase using locale-independent Unicode rules."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )
