"""Suffix sorting, and the removal of repeated passages."""

from __future__ import annotations

import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paycanon.llm import substring_dedup
from paycanon.llm.cluster_suffixes import rank_suffixes, repeated_windows
from paycanon.llm.substring_dedup import remove_repeated_passages
from paycanon.llm.suffix_array import suffix_array
from paycanon.llm.workspace import workspace
from paycanon.workers import prepare_workers
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    mutate_text,
)


@given(
    st.lists(st.sampled_from([0, 1, 2, 2**22]), max_size=90)
    | st.lists(st.integers(0, 1), max_size=90)
)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "shard_bytes": 3000, "heavy_count": 5},
        {"min_bytes": 9, "heavy_count": 20},
    ],
    ids=["defaults", "many shards and heavy anchors", "short matches"],
)
def test_substring_dedup_matches_brute_force(spark, options):
    rng = random.Random(0)
    source_text = generate_text(0, 400)

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randrange(30, 120)]

    texts = [
        f"{generate_text(seed, 2)}{sample_substring()}{sample_substring()}"
        for seed in range(10, 90)
    ]
    texts += [mutate_text(source_text, 6, seed) for seed in range(10)]
    texts += ["x" * 49, "x" * 50, "x" * 49, "ab" * 40, "ba" * 40]
    rng.shuffle(texts)
    documents = [*enumerate(texts, -20), *make_edge_case_documents()]
    reference_results = brute_force.remove_duplicate_spans(
        documents, options["min_bytes"]
    )
    result_df = remove_repeated_passages(
        create_documents_df(spark, documents), **options
    )
    expected = sort_rows(
        (doc_id, *dedup_result)
        for (doc_id, _), dedup_result in zip(documents, reference_results)
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "size(removed_spans)", "kept_bytes")
        == expected
    )


def test_match_requires_min_length_within_one_earlier_document(spark):
    text = "".join(f"{n:03d}|" for n in range(25))
    documents = [(1, text[:49]), (2, text[49:]), (3, text), (4, f"<{text[10:60]}>")]
    result_df = remove_repeated_passages(create_documents_df(spark, documents))
    assert collect_sorted_tuples(result_df, "doc_id", "removed_spans") == [
        (1, []),
        (2, []),
        (3, [{"start": 49, "end": 100}]),
        (4, [{"start": 1, "end": 51}]),
    ]


def test_distributed_suffix_sort_across_partitions_and_recursion_levels(
    spark, settings
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    # The recursion levels have 101, 67 and 45 symbols, covering every remainder modulo 3.
    symbols = [*random.Random(0).choices([1, 2], k=41), *[1] * 60]
    symbols_df = spark.createDataFrame(
        list(enumerate(symbols)), "position int, symbol int"
    )
    with workspace(prepare_workers(spark), "test") as ws:
        ranks = sorted(
            collect_sorted_tuples(rank_suffixes(symbols_df, 44, ws), "rank", "position")
        )
    assert ranks == list(
        enumerate(sorted(range(len(symbols)), key=lambda start: symbols[start:]), 1)
    )


def test_oversized_shards_use_distributed_suffix_sort(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "repeated_windows",
        repeated_windows_spy := Mock(wraps=repeated_windows),
    )
    shared_substring = f"\x00{generate_text(0, 10)}\U0001f600"
    texts = [
        f"{generate_text(seed % 25, 3)}{shared_substring}{generate_text(seed, 3)}"
        for seed in range(10, 70)
    ]
    texts += [mutate_text(generate_text(1, 200), 6, seed) for seed in range(3)]
    documents = list(enumerate(texts))
    result_df = remove_repeated_passages(
        create_documents_df(spark, documents), shard_bytes=2000, task_bytes=3000
    )
    expected = sort_rows(
        (doc_id, *dedup_result)
        for doc_id, dedup_result in enumerate(
            brute_force.remove_duplicate_spans(documents, 50)
        )
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "size(removed_spans)", "kept_bytes")
        == expected
    )
    repeated_windows_spy.assert_called_once()
