"""Tests for line deduplication and quality filtering."""

from __future__ import annotations

import random

from paycanon.llm.line_dedup import drop_repeated_lines
from paycanon.llm.quality import QualityRules, judge_quality
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    lines = [
        "Home",
        " HOME\r",
        "\thome ",
        "École",
        "école",
        "",
        " ",
        *(generate_text(seed, 3) for seed in range(60)),
    ]
    documents = [
        (n, "\n".join(rng.choices(lines, k=4))) for n in range(40)
    ] + make_edge_case_documents()
    reference_results = brute_force.remove_frequent_lines(documents, limit=3)
    expected = [
        (
            doc_id,
            (text or "").count("\n") + 1,
            len(retained_lines),
            text and "\n".join(retained_lines),
        )
        for (doc_id, text), retained_lines in zip(documents, reference_results)
    ]
    result_df = drop_repeated_lines(
        create_documents_df(spark, documents), min_documents=3
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_lines", "n_lines - size(dropped_lines)", "kept_text"
    ) == sort_rows(expected)


def test_line_frequency_counts_distinct_documents(spark):
    documents = [(1, "a\na\na"), (1, "a\na\na"), (2, "a\nb"), (3, "b"), (4, "B\nc")]
    result_df = drop_repeated_lines(
        create_documents_df(spark, documents), min_documents=3
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept_text") == [
        (1, "a\na\na"),
        (1, "a\na\na"),
        (2, "a"),
        (3, ""),
        (4, "c"),
    ]


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\t", "\n", "<é> ", "#"]
    documents = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + make_edge_case_documents()
    metrics = [
        (doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in documents
    ]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in metrics]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_sorted_tuples(
        judge_quality(create_documents_df(spark, documents)), *columns
    ) == sort_rows(expected)


def test_boilerplate_detection_normalizes_ascii_whitespace(spark):
    lines = [
        "see you soon",
        "\tsee \x0byou\x0csoon\r",
        "  see   you\tsoon ",
        "see\xa0you soon",
        " \t",
        "",
        "\r",
    ]
    documents = [(n, f"{generate_text(n, 12)}\n{line}") for n, line in enumerate(lines)]
    result_df = judge_quality(
        create_documents_df(spark, documents), QualityRules(max_line_documents=2)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_boilerplate_words") == list(
        enumerate([3, 3, 3, 0, 0, 0, 0])
    )


def test_detects_boilerplate_per_host_and_rejects_depleted_documents(spark):
    footer = "Copyright 2024  Some Shop"
    banner = generate_text(0, 60)
    large_host_documents = [
        (
            n,
            f"{generate_text(100 + n, 20)}\n{footer.replace('2024', str(2000 + n))}",
            "big",
        )
        for n in range(5)
    ]
    large_host_documents += [
        (n, generate_text(100 + n, 20), "big") for n in range(5, 20)
    ]
    other_host_documents = [(20, f"{generate_text(120, 20)}\n{footer}", "other")] * 6
    no_host_documents = [
        (30, f"{banner}\n{generate_text(130, 15)}"),
        (31, f"{banner.replace('é', 'É')}\n{generate_text(131, 14)}"),
    ]
    no_host_documents += [(32, banner), (33, generate_text(133, 10))]
    rules = QualityRules(max_line_documents=4, min_line_documents=3)
    result_df = judge_quality(
        create_documents_df(
            spark, large_host_documents + other_host_documents + no_host_documents
        ),
        rules,
    )

    rows = collect_sorted_tuples(
        result_df, "doc_id", "boilerplate_lines", "depleted", "kept", "kept_text"
    )
    rows_by_id = {row[0]: row[1:] for row in rows}
    assert rows_by_id[0] == ([1], False, True, generate_text(100, 20))
    assert rows_by_id[5] == ([], False, True, generate_text(105, 20))
    assert rows_by_id[20] == ([], False, True, other_host_documents[0][1])
    assert rows_by_id[30] == ([0], False, True, generate_text(130, 15))
    assert rows_by_id[31] == ([0], True, False, generate_text(131, 14))
    assert rows_by_id[32] == ([0], True, False, "")
    assert rows_by_id[33][2]
