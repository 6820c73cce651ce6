"""Tests for the suffix automaton and benchmark contamination detection."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paycanon.llm.decontamination import find_contamination
from paycanon.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.text("abc", max_size=9), max_size=5),
    st.text("abc", max_size=30),
    st.integers(1, 5),
)
def test_automaton_finds_all_windows_with_items_and_longest_match(
    items, text, window_size
):
    automaton = SuffixAutomaton([list(item.encode()) for item in items], window_size)
    codes = np.array(
        [ord(char) if char in "".join(items) else -1 for char in text], np.int64
    )
    states, lengths = automaton.match(codes, np.array([0, len(codes)]))
    positions, widths, windows = automaton.windows(states, lengths)
    item_indices, counts = automaton.holders(windows)
    assert set(
        zip(np.repeat(positions, counts), np.repeat(widths, counts), item_indices)
    ) == {
        (end - 1, width, item_index)
        for item_index, item in enumerate(items)
        if (width := min(window_size, len(item)))
        for end in range(width, len(text) + 1)
        if text[end - width : end] in item
    }
    for end in positions + 1:
        assert lengths[end - 1] == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in items)
        )


@pytest.mark.parametrize(
    "options", [{}, {"automaton_bytes": 2000}], ids=["one automaton", "several"]
)
def test_hits_match_brute_force(spark, options):
    rng = random.Random(0)
    items = [
        (n, generate_text(n, rng.randrange(7, 60), vocabulary=2)) for n in range(5, 25)
    ]
    items += [
        (30, generate_text(2, 700)),
        (31, "La, la"),
        (31, "ONE"),
        (32, None),
        (33, "?!"),
        (None, generate_text(1, 20)),
        items[0],
    ]
    documents = [
        (n, generate_text(100 + n, 15 * n, vocabulary=2)) for n in range(60)
    ] + make_edge_case_documents()
    hits = brute_force.find_benchmark_matches(
        [text for _, text in documents], items, 13
    )
    expected = [
        (doc_id, *stats, 0 < 20 * stats[1] >= stats[0])
        for (doc_id, _), stats in zip(documents, hits)
    ]
    result_df = find_contamination(
        create_documents_df(spark, documents),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        **options,
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", "n_hit", "hit_items", "contaminated"
    ) == sort_rows(expected)


def test_removes_matched_spans(spark):
    benchmark_text = generate_text(0, 30)
    documents = [
        (1, f"Né: {generate_text(0, 15)}, more."),
        (2, f"{generate_text(0, 12)} more"),
        (3, f"{generate_text(1, 400)} {generate_text(0, 13)}"),
    ]
    result_df = find_contamination(
        create_documents_df(spark, [*documents, (4, None)]),
        spark.createDataFrame([(7, benchmark_text)], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "longest_match", "contaminated", "kept_text"
    ) == [
        (1, 15, True, "Né: , more."),
        (2, 0, False, documents[1][1]),
        (3, 13, False, f"{generate_text(1, 400)} "),
        (4, 0, False, None),
    ]


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        create_documents_df(spark, [(1, "some words")]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
