"""Tests for license detection."""

from __future__ import annotations

import random

import pytest

from paycanon.llm.license_templates import CORE_NAME_TEMPLATES, TEMPLATES, Template
from paycanon.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    mutate_text,
)


def test_finds_all_exact_template_occurrences(spark):
    rng = random.Random(0)
    templates = [
        *CORE_NAME_TEMPLATES,
        Template("echo", "la la la la la", min_similarity=1.0),
    ]
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "licenses",
        "Apache",
        "general public",
        "General",
        "émit",
        "la la la",
    ]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(" _\n-") for _ in range(n % 30))
        for n in range(200)
    ]
    documents = [*enumerate(texts), *make_edge_case_documents()]

    def find_exact_matches(text):
        words = brute_force.plain_words(text)
        phrases = [brute_force.plain_words(t.text) for t in templates]
        return [
            [i, n]
            for i in range(len(words))
            for n, phrase in enumerate(phrases)
            if words[i : i + len(phrase)] == phrase
        ]

    result_df = scan_licenses(create_documents_df(spark, documents), templates)
    expected = [
        (doc_id, len(brute_force.plain_words(text)), find_exact_matches(text))
        for doc_id, text in documents
    ]
    matches_expr = "transform(license_matches, m -> array(m.start, m.template))"
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_words", matches_expr
    ) == sort_rows(expected)


def test_matches_edited_notice_once_and_ignores_scrambled_notice(spark):
    template = next(
        template
        for template in TEMPLATES
        if template.text.startswith("Permission is hereby")
    )
    words = brute_force.plain_words(template.text)
    notice, n_words = " ".join(words), len(words)
    edited = " ".join([*words[:20], "two", "more", *words[20:40], *words[43:]])
    scrambled = " ".join(
        " ".join(words[start : start + 5]) for start in reversed(range(0, n_words, 5))
    )
    texts = [
        f"{generate_text(0, 7)} {notice} {notice}",
        edited,
        mutate_text(notice, 4, 0),
        scrambled,
        " ".join(words[:25]),
    ]
    matches_by_id = dict(
        collect_sorted_tuples(
            scan_licenses(create_documents_df(spark, enumerate(texts))),
            "doc_id",
            "license_matches",
        )
    )

    spans = {
        n: [(m["label"], m["start"], m["end"], m["score"]) for m in matches]
        for n, matches in matches_by_id.items()
    }
    assert spans[0] == [
        ("mit", 7, 7 + n_words, 1.0),
        ("mit", 7 + n_words, 7 + 2 * n_words, 1.0),
    ]
    assert spans[1] == [("mit", 0, n_words - 1, pytest.approx((n_words - 3) / n_words))]
    assert [score for *_, score in spans[2]] == [pytest.approx((n_words - 4) / n_words)]
    assert spans[3] == spans[4] == []


def test_every_template_matches_its_own_text(spark):
    result_df = scan_licenses(
        create_documents_df(
            spark, ((n, template.text) for n, template in enumerate(TEMPLATES))
        )
    )
    assert result_df.filter(
        "NOT array_contains(license_matches.template, doc_id)"
    ).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="with words"):
        scan_licenses(create_documents_df(spark, []), [Template("none", "...")])
