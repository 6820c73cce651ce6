"""Contract tests for the corpus operators: empty input, column name collisions and query plans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from paycanon.llm import inputs
from paycanon.llm.decontamination import find_contamination
from paycanon.llm.jaccard_join import group_near_duplicates
from paycanon.llm.language_model import train_language_model
from paycanon.llm.licenses import scan_licenses
from paycanon.llm.line_dedup import drop_repeated_lines
from paycanon.llm.maxent import ModelShape
from paycanon.llm.packing import packing_manifest
from paycanon.llm.pii import detect_pii, redact
from paycanon.llm.quality import judge_quality
from paycanon.llm.substring_dedup import remove_repeated_passages
from paycanon.llm.token_ledger import count_tokens
from tests.llm.corpora import create_documents_df, generate_text, collect_sorted_tuples

OPERATORS = {
    "token counts": lambda docs: count_tokens(docs, {"v1": inputs.tokenizer_file()}),
    "quality": judge_quality,
    "personal data": lambda docs: redact(detect_pii(docs)),
    "repeated passages": remove_repeated_passages,
    "licences": scan_licenses,
    "near duplicates": group_near_duplicates,
    "packing": lambda docs: packing_manifest(docs, inputs.tokenizer_file()),
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "scores": lambda docs: train_language_model(
        docs, ModelShape(table_bits=8), steps=1
    ).score(docs),
    "repeated lines": drop_repeated_lines,
}

INTERNAL_COLUMN_NAMES = (
    "text_hash text_id first_id digest salt position line line_hash words host serial codes spans row shard "
    "length rank count key n others region root"
).split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, name):
    operator = OPERATORS[name]
    docs = create_documents_df(
        spark, [(1, generate_text(0, 20)), (2, generate_text(0, 20)), (3, None)]
    )
    baseline_df = operator(docs)
    empty_df = operator(create_documents_df(spark, []))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.isEmpty()

    output_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]
    extra_columns = [*INTERNAL_COLUMN_NAMES, "odd.name"]
    result_df = operator(
        docs.select(
            "*",
            *(
                lit("given").alias(column)
                for column in {*output_columns, *extra_columns}
            ),
        )
    )
    assert collect_sorted_tuples(
        result_df, *baseline_df.columns
    ) == collect_sorted_tuples(baseline_df, *baseline_df.columns)
    if "text" in baseline_df.columns:
        assert set(
            collect_sorted_tuples(
                result_df, *(f"`{column}`" for column in extra_columns)
            )
        ) == {("given",) * len(extra_columns)}


@pytest.mark.parametrize("name", ["quality", "personal data", "repeated lines"])
def test_no_python_runs_on_executors(spark, name, capsys):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "'a' AS source"
    )
    OPERATORS[name](docs).explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
