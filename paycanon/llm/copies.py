"""Deduplicate texts so that each is processed once, then join the results back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from paycanon.llm.columns import (
    alias_columns,
    temp_column_names,
    restore_column_names,
    text_or_empty,
)
from paycanon.llm.workspace import Workspace

_NUM_SALTS = 4096


def distinct_texts(docs: DataFrame, work: Workspace) -> DataFrame:
    """Return each distinct ``text`` with a new ``text_id``, ``digest``, ``n_bytes`` and ``first_id`` (minimum doc_id)."""
    texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").cast("bigint").alias("first_id")
    )
    metadata = {
        "text_id": monotonically_increasing_id(),
        "digest": _text_digest(),
        "n_bytes": octet_length("text"),
    }
    return work.step(texts.withColumns(metadata))


def join_text_results(
    docs: DataFrame, text_results: DataFrame, work: Workspace, place: str | None = None
) -> DataFrame:
    """Left-join ``text_results`` to the documents on the text's ``digest``.

    The join is salted to avoid skew. Each result row is replicated only for the salts its documents use,
    so a heavily duplicated text is spread over thousands of join keys and a unique text adds no rows.
    If given, ``place`` names a column of 1-based row numbers within each (digest, salt), ordered by doc_id.
    """
    key_exprs = {
        "digest": _text_digest(),
        "salt": pmod(xxhash64("doc_id"), lit(_NUM_SALTS)),
    }
    salted = work.result(
        docs.select(*alias_columns(key_exprs)).distinct().join(text_results, "digest")
    )
    temp_names = temp_column_names(salted.columns)
    join_keys = [temp_names.pop(name) for name in key_exprs]
    salted = salted.withColumnsRenamed(
        temp_names | dict(zip(key_exprs, join_keys))
    ).hint("merge")
    joined = docs.withColumns(dict(zip(join_keys, key_exprs.values()))).join(
        salted, join_keys, "left"
    )
    if place:
        window_spec = Window.partitionBy(*join_keys).orderBy(asc_nulls_last("doc_id"))
        joined = joined.withColumn(place, row_number().over(window_spec))
    return restore_column_names(joined, temp_names).drop(*join_keys)


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))
