"""Serialization and strict parsing of JSON string columns.

Spark's JSON functions stop after the first value, so they accept trailing garbage. To detect it, the
input is wrapped in an array with an end marker, and is valid only if the marker parses as the second
element. The marker is a hash of the input, so the input cannot spoof it.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

EMPTY_OBJECT = "{}"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_object(struct_col: Column) -> Column:
    """Serialize a struct to a JSON string, including null fields."""
    return to_json(struct_col, {"ignoreNullFields": "false"})


@cache
def decode_object(column: str) -> Column:
    """Parse top-level keys and values into a string map; null unless the input is exactly one JSON object."""
    wrapped, marker = _with_end_marker(column)
    parsed = from_json(wrapped, "array<map<string,string>>", _STRICT)

    def get_first_if_complete(values: Column) -> Column:
        return when(get(values, 1)["end"] == marker, get(values, 0))

    # ``transform`` lets both references share a single parse, even inside filters.
    return get(transform(array(parsed), get_first_if_complete), 0)


def decode_array(text: Column, element: StructType) -> Column:
    """Parse exactly one JSON array of objects, or return null. The first field of ``element`` must be a string."""
    marker = xxhash64(text).cast("string")
    marker_field = element.names[0]
    wrapped = concat(
        lit("["), text, lit(f',[{{"{marker_field}":"'), marker, lit('"}]]')
    )

    def get_first_if_complete(arrays: Column) -> Column:
        return when(get(get(arrays, 1), 0)[marker_field] == marker, get(arrays, 0))

    parsed = from_json(wrapped, ArrayType(ArrayType(element)), _STRICT)
    return get(transform(array(parsed), get_first_if_complete), 0)


@cache
def is_object(column: str) -> Column:
    """Check whether a column's value is exactly one JSON object."""
    wrapped, marker = _with_end_marker(column)
    has_end_marker = (
        try_variant_get(try_parse_json(wrapped), "$[1].end", "string") == marker
    )
    # The variant parser is faster, but needs a fallback as it rejects duplicate keys and very large objects.
    return when(col(column).startswith("{") & has_end_marker, True).otherwise(
        decode_object(column).isNotNull()
    )


def _with_end_marker(column: str) -> tuple[Column, Column]:
    marker = xxhash64(column).cast("string")
    return concat(lit("["), column, lit(',{"end":"'), marker, lit('"}]')), marker
