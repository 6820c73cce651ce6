"""Relational operators that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import TimestampType

_PARTS = 4096
_SIEVE_WORDS = 2**18


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    *,
    greatest: Sequence[str] = (),
    least: Sequence[str] = (),
) -> DataFrame:
    """Keep the first row per key, ordered by ``greatest`` descending, then ``least`` ascending, nulls last.

    ``greatest`` accepts timestamp and integer columns. The remaining columns break ties, so task
    retries are deterministic. Uses an aggregation instead of a window, so each task shuffles only
    one candidate per key regardless of the number of duplicates.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    sort_exprs = []
    for name in greatest:
        numeric_expr = (
            f"unix_micros({name})"
            if rows.schema[name].dataType == TimestampType()
            else name
        )
        sort_exprs += [f"{name} IS NULL", f"~{numeric_expr}"]
    for name in least:
        sort_exprs += [f"{name} IS NULL", name]
    sort_fields = [
        f"{expr} AS _order_{position}" for position, expr in enumerate(sort_exprs)
    ]
    deduplicated = rows.groupBy(*keys).agg(
        F.expr(f"min(struct({', '.join(sort_fields + value_columns)})) AS best")
    )
    return deduplicated.selectExpr(
        *(name if name in keys else f"best.{name}" for name in rows.columns)
    )


def skew_aware_join(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, allowing Spark to split a hot key across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but
    an aggregate on the same keys would reuse its partitioning. Adding a hash to the join keys forces
    a new shuffle on that side, and lets the sort compare a number before any strings.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_key_hash", key_hash).join(
        aggregated.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def split_by_candidate_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into definite non-matches and possible matches in ``lookup``, without shuffling them.

    Key types must match in both DataFrames. Rows with equal keys, including nulls, go to the same output. Only a
    Bloom filter of bounded size is broadcast: it saturates at a few million keys, raising the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({key_hash}, {_SIEVE_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in (40, 48, 56)
        )
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(~may_match).drop(*bloom_filter.columns), joined.filter(
        may_match
    ).drop(*bloom_filter.columns)


def prefiltered_anti_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an exact anti join, shuffling only the possible matches from :func:`split_by_candidate_keys`."""
    unmatched, candidates = split_by_candidate_keys(rows, lookup, keys)
    return unmatched.unionByName(
        skew_aware_join(candidates, lookup.select(*keys), keys, "left_anti")
    )


def top_rows(rows: DataFrame, first: Column, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``first``, breaking ties by all columns in order, ascending, nulls last."""
    return rows.orderBy(first, *(asc_nulls_last(name) for name in rows.columns)).limit(
        limit
    )


def top_rows_with_total(
    row_counts: DataFrame, first: Column, limit: int, total_column: str
) -> DataFrame:
    """Apply :func:`top_rows` to rows that each represent ``count`` duplicates, adding the total as ``total_column``.

    The input is evaluated once: it is hashed into buckets, and each bucket emits its top rows and its subtotal.
    """
    columns = row_counts.drop("count").columns
    window = Window.partitionBy(pmod(xxhash64(*columns), lit(_PARTS)))
    rank = row_number().over(window.orderBy(first, *map(asc_nulls_last, columns)))
    top = row_counts.withColumns(
        {"_place": rank, "_sum": F.sum("count").over(window)}
    ).filter(col("_place") <= limit)
    with_total = top.withColumn(
        total_column, F.expr("sum(if(_place = 1, _sum, 0)) OVER ()")
    )
    exploded = with_total.withColumn(
        "_copy", explode(sequence(lit(1), F.least("count", lit(limit))))
    )
    return top_rows(exploded.select(*columns, total_column), first, limit)


def row_count(rows: DataFrame) -> Column:
    """Return a DataFrame's row count as a scalar subquery."""
    return rows.selectExpr("count(*)").scalar()


def grand_total(groups: DataFrame, column: str) -> Column:
    """Return the sum of a column over the whole DataFrame as a scalar subquery."""
    return groups.select(F.sum(column)).scalar()
