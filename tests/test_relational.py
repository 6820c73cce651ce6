"""Test tie-breaking in top-N selection and deduplication."""

from __future__ import annotations

from pyspark.sql.functions import desc

from paycanon.operators.relational import deduplicate_by_key, top_rows
from tests.builders import make_df, collect_sorted_values


def table(spark, *rows: tuple):
    schema = "key STRING, size BIGINT, name STRING, note STRING"
    return make_df(
        spark, schema, [dict(zip(("key", "size", "name", "note"), row)) for row in rows]
    )


def test_top_rows_breaks_ties_by_code_point_with_nulls_last(spark):
    names = [None, "🎁", "￮", "a", "B", ""]
    df = table(spark, ("k", 0, ""), *(("k", 1, name) for name in names))
    assert [row.name for row in top_rows(df, desc("size"), 6).collect()] == names[::-1]


def test_deduplicate_by_key_selects_whole_row_regardless_of_input_order(spark):
    expected = [
        ("extremes", 2**63 - 1, "z", "z"),
        ("null name", 1, "z", "z"),
        ("null size", -(2**63), "z", "z"),
    ]
    duplicates = [
        ("extremes", -(2**63), "a", "a"),
        ("null name", 1, None, "a"),
        ("null size", None, "a", "a"),
    ]
    expected.append(("tie", 1, "a", "first"))
    duplicates.append(("tie", 1, "a", "second"))
    for rows in (expected + duplicates, duplicates + expected):
        deduplicated_df = deduplicate_by_key(
            table(spark, *rows), ["key"], greatest=["size"], least=["name"]
        )
        assert (
            collect_sorted_values(deduplicated_df, *deduplicated_df.columns) == expected
        )
