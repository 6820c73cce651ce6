"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. This module
first builds a histogram to find the few buckets that contain the target ranks, then ranks values
only within those buckets. Bucket width grows with the square root of the value, so for values up
to V no task sorts more than about 2 * sqrt(V) counts per group, regardless of the row count. That
is roughly 600,000 for durations of up to a day in microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from paycanon.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    count_above: int = 0,
) -> DataFrame:
    """Compute the count ``n``, ``lowest``, ``highest`` and exact percentiles (``p50``, etc.) per group.

    ``group_keys`` must be non-null. ``value_col`` is an integer column whose nulls are ignored.
    Each percentile is the exact decimal at zero-based position ``percentile / 100 * (n - 1)`` of
    the sorted values, with linear interpolation. ``above`` counts the values greater than
    ``count_above``. Without grouping keys, the result always has exactly one row.
    """
    values_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *group_keys,
        f"{value_col} AS value",
        f"CAST(sign({value_col}) * sqrt(abs(double({value_col}))) AS BIGINT) AS band",
    )
    buckets_df = _find_percentile_buckets(
        values_df, group_keys, percentiles, count_above
    )
    # A single group needs at most two buckets per percentile, so broadcast them. With multiple
    # groups, materialize the buckets so that Spark picks the join strategy from their written size.
    buckets_df = materialize(buckets_df) if group_keys else broadcast(buckets_df)

    value_counts_df = (
        values_df.join(buckets_df, [*group_keys, "band"])
        .groupBy(*buckets_df.columns, "value")
        .count()
    )
    bucket_window = Window.partitionBy(*group_keys, "band").orderBy("value")
    ranked_df = value_counts_df.withColumn(
        "rows_through", col("rows_before") + F.sum("count").over(bucket_window)
    )
    return ranked_df.groupBy(*group_keys).agg(
        expr("coalesce(max(n), 0) AS n"),
        expr("coalesce(max(above), 0) AS above"),
        expr("min(lowest) AS lowest"),
        expr("max(highest) AS highest"),
        *(
            expr(f"{_interpolation_sql(percentile)} AS p{percentile}")
            for percentile in percentiles
        ),
    )


def _find_percentile_buckets(
    values_df: DataFrame,
    group_keys: Sequence[str],
    percentiles: Sequence[int],
    threshold: int,
) -> DataFrame:
    """Return the buckets that contain a target rank, each with its preceding row count and group totals."""
    buckets_df = values_df.groupBy(*group_keys, "band").agg(
        expr("count(*) AS band_rows"),
        expr(f"count_if(value > {threshold}) AS above"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
    )
    cumulative_window = Window.partitionBy(*group_keys).orderBy("band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_stats_df = buckets_df.withColumns(
        {
            "rows_before": F.sum("band_rows").over(cumulative_window)
            - col("band_rows"),
            "n": F.sum("band_rows").over(group_window),
            "above": F.sum("above").over(group_window),
            "lowest": F.min("lowest").over(group_window),
            "highest": F.max("highest").over(group_window),
        }
    )
    target_ranks = [
        rank for percentile in percentiles for rank in _neighbouring_ranks(percentile)
    ]
    contains_rank = " OR ".join(
        f"{rank} - rows_before BETWEEN 0 AND band_rows - 1" for rank in target_ranks
    )
    return bucket_stats_df.filter(contains_rank).drop("band_rows")


def _neighbouring_ranks(percentile: int) -> tuple[str, str]:
    """Return SQL expressions for the floor and ceiling of a percentile's zero-based position."""
    return f"({percentile} * (n - 1)) DIV 100", f"({percentile} * (n - 1) + 99) DIV 100"


def _interpolation_sql(percentile: int) -> str:
    lower, upper = (
        f"CAST(min(value) FILTER (WHERE rows_through > {rank}) AS DECIMAL(20, 0))"
        for rank in _neighbouring_ranks(percentile)
    )
    weight = f"CAST({percentile} * (max(n) - 1) % 100 AS DECIMAL(2, 0)) * 0.01"
    return f"{lower} + ({upper} - {lower}) * {weight}"
