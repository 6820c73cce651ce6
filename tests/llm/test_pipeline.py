"""Tests that each corpus pipeline stage takes effect and leaves clean documents unchanged."""

from __future__ import annotations

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    mutate_text,
)

BENCHMARK_TEXT = generate_text(500, 30)


def write_input_data(spark, data_dir, documents) -> str:
    create_documents_df(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = {n: generate_text(100 + n, 200) for n in range(12)}
    documents = [
        (n, f"{text}\nShare this page", f"site{n}") for n, text in clean_texts.items()
    ]
    documents += [
        (20, "too short"),
        (21, mutate_text(clean_texts[0], 1, 0)),
        (22, clean_texts[1]),
        (23, f"{generate_text(7, 20)} {BENCHMARK_TEXT}"),
    ]
    documents += [
        (24, f"{generate_text(8, 900)} {BENCHMARK_TEXT}"),
        documents[2],
        *make_edge_case_documents(),
    ]
    documents += [(30 + n, generate_text(9, 50), f"site{n}") for n in range(10)]
    data_dir = write_input_data(spark, tmp_path, documents)

    passthrough_columns = {
        name: lit("given")
        for name in ("kept", "kept_text", "given", "contaminated", "is_representative")
    }
    docs_df = create_documents_df(spark, documents).withColumns(passthrough_columns)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df = docs_df
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        assert set(
            collect_sorted_tuples(
                docs_df, "n_chars = length(text)", *passthrough_columns
            )
        ) == {(True, *["given"] * len(passthrough_columns))}
        stage_outputs[name] = sorted(
            collect_sorted_tuples(docs_df.filter("doc_id < 9000"), "doc_id", "text")
        )

    assert [doc_id for doc_id, _ in stage_outputs["quality_rules"]] == sorted(
        [*range(12), 2, *range(21, 25), *range(30, 40)]
    )
    assert [doc_id for doc_id, _ in stage_outputs["line_dedup"][13:]] == [
        21,
        22,
        23,
        24,
    ]
    assert stage_outputs["line_dedup"][:13] == sorted(
        [*clean_texts.items(), (2, clean_texts[2])]
    )
    assert [doc_id for doc_id, _ in stage_outputs["jaccard_join"]] == [
        *range(12),
        23,
        24,
    ]
    assert stage_outputs["decontamination"] == [
        *clean_texts.items(),
        (24, f"{generate_text(8, 900)} "),
    ]
    assert set(
        collect_sorted_tuples(corpus_pipeline.run(spark, data_dir), "doc_id")
    ) == set(collect_sorted_tuples(docs_df, "doc_id"))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [])).isEmpty()
