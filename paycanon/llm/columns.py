"""Column expressions for text, and helpers that add result columns to documents without name collisions."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def document_key(*extra_columns: Column) -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` columns, a join key that works even for null or duplicate ids."""
    return {
        "doc_id": col("doc_id"),
        "text_hash": xxhash64(text_or_empty(), *extra_columns),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent there and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element in higher-order functions."""
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return let(numbers, scan)


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns. The struct is evaluated once per row, regardless of downstream filters."""
    temp_names = temp_column_names(docs.select(struct_col).schema[0].dataType.names)
    return restore_column_names(
        docs.select("*", inline(array(struct_col)).alias(*temp_names.values())),
        temp_names,
    )


def join_results(
    docs: DataFrame, results: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of ``results``, which must be unique on ``keys``, with a null-safe left join.

    Results are never broadcast: they grow with the corpus and compress so well that their size on
    disk is a poor estimate of their size in memory.
    """
    left_names = temp_column_names(keys)
    right_names = temp_column_names(results.columns)
    keyed = docs.withColumns({left_names[name]: key for name, key in keys.items()})
    join_conditions = [
        col(left_names[name]).eqNullSafe(col(right_names[name])) for name in keys
    ]
    joined = keyed.join(
        results.toDF(*right_names.values()).hint("merge"), join_conditions, "left"
    )
    result_names = {
        name: temp_name for name, temp_name in right_names.items() if name not in keys
    }
    return restore_column_names(joined, result_names).drop(
        *left_names.values(), *right_names.values()
    )


def temp_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map each name to a temporary name that will not collide with input columns."""
    suffix = uuid.uuid4().hex[:12]
    return {name: f"{name}_{suffix}" for name in names}


def restore_column_names(df: DataFrame, temp_names: Mapping[str, str]) -> DataFrame:
    """Rename temporary columns to their original names, overwriting any input columns with those names."""
    return df.withColumns(
        {name: col(temp_name) for name, temp_name in temp_names.items()}
    ).drop(*temp_names.values())
