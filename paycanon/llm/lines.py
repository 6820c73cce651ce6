"""Shared helpers for the line-frequency operators: line hashing, document counts and line removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    lit,
    md5,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from paycanon.llm.columns import DOCUMENT_KEY, let, split_lines, text_or_empty


def line_hash(normalized_line: Column) -> Column:
    """Return a 128-bit hash of the line. A 64-bit hash would have collisions on a very large corpus."""
    return unhex(md5(normalized_line))


def count_documents(
    lines: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count distinct documents per key. The first shuffle includes the document key to reduce hot-key skew."""
    return (
        lines.select(*keys, *DOCUMENT_KEY)
        .distinct()
        .groupBy(*keys)
        .agg(count("*").alias(output_col))
    )


def positions_or_empty(positions: Column) -> Column:
    return coalesce(positions, array().cast("array<int>"))


def remove_lines(positions: Column) -> Column:
    """Remove the lines at ``positions``, preserving order. With none to remove, ``text`` is unchanged, even if null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return when(
        size(positions) > 0, let(split_lines(text_or_empty()), join_remaining_lines)
    ).otherwise(col("text"))
