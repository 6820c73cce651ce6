"""Distributed difference-cover (DC3) suffix sorting with Spark sorts and joins, for text too large for one task.

Follows the same steps as ``suffix_array``, parallelised as in Kulla and Sanders (Parallel Computing 2007).
Each symbol is a row, so the text need not fit in memory until the recursion has reduced it enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    length,
    lit,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
)

from paycanon.llm.suffix_array import suffix_array
from paycanon.llm.workspace import Workspace
from paycanon.operators.relational import skew_aware_join

_TRIPLE_COLUMNS = ("symbol0", "symbol1", "symbol2")


def rank_suffixes(text: DataFrame, task_symbols: int, work: Workspace) -> DataFrame:
    """Return the 1-based ``rank`` of the suffix at each ``position`` of a text.

    ``text`` must have a positive ``symbol`` at each 0-based ``position``. A text of at most
    ``task_symbols`` symbols is sorted in a single task.
    """
    text = work.step(text.selectExpr("bigint(position)", "bigint(symbol)"))
    if (size := text.count()) <= task_symbols:
        return text.groupBy().applyInArrow(
            _rank_in_task, "position bigint, rank bigint"
        )

    sentinel = text.sparkSession.range(size, size + 1).select("id", lit(0))
    triples = work.step(_with_lead_values(text.union(sentinel), "symbol"))
    ranks = _with_lead_values(_rank_sample(triples, size, task_symbols, work), "rank")
    suffixes = work.step(
        triples.filter(col("position") < size).join(ranks, "position", "left").fillna(0)
    )

    # Non-sample suffixes need a different sort key against each half of the sample, so merge with each separately.
    is_non_sample = col("position") % 3 == 0
    indicators = {
        "others": is_non_sample.cast("int"),
        "sampled": (~is_non_sample).cast("int"),
    }
    merged_mod1 = add_running_totals(
        suffixes.filter("position % 3 <> 2"), ["symbol0", "rank1"], indicators, work
    )
    merged_mod2 = add_running_totals(
        suffixes.filter("position % 3 <> 1"),
        ["symbol0", "symbol1", "rank2"],
        indicators,
        work,
    )
    sample_count = F.sum(when(is_non_sample, col("sampled")).otherwise(col("rank0")))
    return (
        merged_mod1.union(merged_mod2)
        .groupBy("position")
        .agg((F.max("others") + sample_count).alias("rank"))
    )


def repeated_windows(
    excerpts: DataFrame, width: int, task_symbols: int, work: Workspace
) -> DataFrame:
    """Return, per ``excerpt_id``, the ``offsets`` of windows also found in an excerpt with a lower ``document``."""
    # End each excerpt with a separator so that matches cannot cross excerpt boundaries.
    symbol_expr = (
        "coalesce(bigint(conv(hex(substring(excerpt, offset + 1, 1)), 16, 10)) + 2, 1)"
    )
    suffixes = (
        add_running_totals(
            excerpts, ["excerpt_id"], {"until": length("excerpt") + 1}, work
        )
        .withColumn("offset", explode(sequence(lit(0), length("excerpt"))))
        .selectExpr(
            "*",
            "until - length(excerpt) - 1 + offset AS position",
            f"{symbol_expr} AS symbol",
        )
    )
    ranks = rank_suffixes(suffixes, task_symbols, work)
    prefix = substring("excerpt", col("offset") + 1, width).alias("prefix")
    ranked = work.step(
        suffixes.select("position", "excerpt_id", "offset", "document", prefix).join(
            ranks, "position"
        )
    )

    full_windows = ranked.filter(length("prefix") == width)
    adjacent = full_windows.join(
        full_windows.selectExpr("rank + 1 AS rank", "prefix AS previous"),
        "rank",
        "left",
    )
    run_flags = adjacent.withColumn("run", expr("int(NOT prefix <=> previous)")).drop(
        "prefix", "previous"
    )
    runs = work.step(add_running_totals(run_flags, ["rank"], {"run": col("run")}, work))
    earliest_docs = runs.groupBy("run").agg(F.min("document").alias("earliest"))
    duplicates = skew_aware_join(runs, earliest_docs, ["run"]).filter(
        "document > earliest"
    )
    return duplicates.groupBy("excerpt_id").agg(collect_list("offset").alias("offsets"))


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Mapping[str, Column],
    work: Workspace,
) -> DataFrame:
    """Add an inclusive running total of each weight. The ``order_by`` columns must uniquely identify a row.

    Each range partition is summed in its own task. Only the totals, one row per partition, go through a global window.
    """
    partitioned = work.step(
        df.withColumns(weights)
        .repartitionByRange(*order_by)
        .withColumn("part", spark_partition_id())
    )
    totals = partitioned.groupBy("part").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    offsets = struct(
        *(
            (F.sum(name).over(Window.orderBy("part")) - col(name)).alias(name)
            for name in weights
        )
    )
    window_spec = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(
            broadcast(totals.select("part", offsets.alias("before"))), "part"
        )
        .withColumns(
            {
                name: col("before")[name] + F.sum(name).over(window_spec)
                for name in weights
            }
        )
        .drop("part", "before")
    )


def _rank_sample(
    triples: DataFrame, size: int, task_symbols: int, work: Workspace
) -> DataFrame:
    """Rank the sample suffixes (positions not divisible by 3) relative to each other."""
    # The first half of the sample ends with a zero-padded triple, which separates the two halves.
    sample = triples.filter(
        f"position % 3 = 1 OR (position % 3 = 2 AND position < {size})"
    )
    mod1_count = (size + 2) // 3
    triple_ranks = work.step(
        add_running_totals(
            sample.select(*_TRIPLE_COLUMNS).distinct(),
            _TRIPLE_COLUMNS,
            {"symbol": lit(1)},
            work,
        )
    )
    index_expr = f"position div 3 + (position % 3 - 1) * {mod1_count}"
    ranks = skew_aware_join(sample, triple_ranks, _TRIPLE_COLUMNS).selectExpr(
        f"{index_expr} AS position", "symbol"
    )
    if triple_ranks.count() < mod1_count + size // 3:
        ranks = rank_suffixes(ranks, task_symbols, work)

    position_expr = (
        f"if(place < {mod1_count}, 3 * place + 1, 3 * (place - {mod1_count}) + 2)"
    )
    num_empty_suffixes = int(size % 3 == 1)
    return ranks.toDF("place", "rank").selectExpr(
        f"{position_expr} AS position", f"rank - {num_empty_suffixes} AS rank"
    )


def _with_lead_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the value of ``col_name`` at each position and at the next two, defaulting to 0."""
    shifted = df.withColumn("shift", explode(lit([0, 1, 2]))).filter(
        "position >= shift"
    )
    lead_columns = (
        expr(f"max(if(shift = {shift}, {col_name}, 0)) AS {col_name}{shift}")
        for shift in range(3)
    )
    return shifted.groupBy(expr("position - shift AS position")).agg(*lead_columns)


def _rank_in_task(text: pa.Table) -> pa.Table:
    positions = suffix_array(text.sort_by("position")["symbol"].to_numpy())
    return pa.table({"position": positions, "rank": np.arange(1, len(positions) + 1)})
