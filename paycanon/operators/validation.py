"""Validation rules for canonical events, shared by ingest, migration and store checks.

Each violation has an error code: ``missing`` (null), ``literal_error`` (not an allowed value),
``greater_than_equal`` (negative amount), ``string_too_short`` or ``string_too_long`` (currency),
and ``dict_type`` (a JSON column that is not a single JSON object).
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    isnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    size,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from paycanon.adapters import SQUADS, Registry
from paycanon.functions.json_text import is_object
from paycanon.schema import EVENT, JSON_COLUMNS, REQUIRED_FIELDS, STORED_EVENT

CURRENCY_LENGTH = 3


@cache
def broken_rule(field: str, registry: Registry = SQUADS) -> Column:
    """Return the error code of the rule a required field violates, or null if the value is valid."""
    value = col(field)
    error_code = when(value.isNull(), "missing")
    if field in registry.vocabulary:
        return error_code.when(
            ~value.isin(*registry.vocabulary[field]), "literal_error"
        )
    if field in JSON_COLUMNS:
        return error_code.when(~is_object(field), "dict_type")
    if field == "amount_minor":
        return error_code.when(value < 0, "greater_than_equal")
    if field == "currency":
        error_code = error_code.when(
            length(value) < CURRENCY_LENGTH, "string_too_short"
        )
        return error_code.when(length(value) > CURRENCY_LENGTH, "string_too_long")
    return error_code


def is_valid(registry: Registry = SQUADS) -> Column:
    """Return whether an event passes all validation rules."""
    return coalesce(
        *(broken_rule(field, registry) for field in REQUIRED_FIELDS)
    ).isNull()


def count_validity(events: DataFrame, registry: Registry = SQUADS) -> DataFrame:
    """Return a single row with ``valid_rows`` and ``invalid_rows`` counts.

    All rows are invalid if a required column is missing or an unknown column is present. A value
    with a mismatched type passes only if it can be cast losslessly to the expected type.
    """
    validity_flags = _flag_valid_rows(events, registry)
    return validity_flags.selectExpr(
        "count_if(valid) AS valid_rows", "count_if(NOT valid) AS invalid_rows"
    )


def _flag_valid_rows(events: DataFrame, registry: Registry) -> DataFrame:
    if not set(REQUIRED_FIELDS) <= set(events.columns) <= set(STORED_EVENT.names):
        return events.selectExpr("false AS valid")
    cast_columns, is_lossless = {}, lit(True)
    for field in events.schema:
        if field.name in EVENT.names and field.dataType != (
            target_type := EVENT[field.name].dataType
        ):
            cast_columns[field.name] = _safe_cast(
                col(field.name), field.dataType, target_type
            )
            is_lossless &= isnull(field.name) | cast_columns[field.name].isNotNull()
    typed_events = events.withColumns(cast_columns | {"lossless": is_lossless})
    return typed_events.select((col("lossless") & is_valid(registry)).alias("valid"))


def _safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return when(value.try_cast(target_type) == value, value.try_cast(target_type))
    is_temporal_cast = (
        isinstance(source_type, TimestampNTZType | DateType)
        and target_type == TimestampType()
    )
    return (
        value if is_temporal_cast or source_type == StringType() else lit(None)
    ).try_cast(target_type)


def find_rule_violations(events: DataFrame, registry: Registry = SQUADS) -> DataFrame:
    """Return one row per event and invalid field, with the error code and the event's violation count."""
    violations = events.select(
        "event_id", "source_squad", _violations_by_field(registry).alias("faults")
    )
    # Use explode_outer so Spark does not infer a filter that would parse the JSON columns again.
    return violations.select(
        "event_id",
        "source_squad",
        explode_outer("faults").alias("field", "rule"),
        size("faults").alias("row_violations"),
    ).filter("field IS NOT NULL")


@cache
def _violations_by_field(registry: Registry) -> Column:
    error_codes = array(*(broken_rule(field, registry) for field in REQUIRED_FIELDS))
    codes_by_field = map_from_arrays(lit(list(REQUIRED_FIELDS)), error_codes)
    return map_filter(codes_by_field, lambda _, error_code: error_code.isNotNull())
