"""Tests for PII detection and redaction. All addresses, numbers and secrets are synthetic."""

from __future__ import annotations

import random

from paycanon.llm.pii import CORE_RECOGNIZERS, detect_pii, redact
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, sort_rows, collect_sorted_tuples

CARD_NUMBER = "4111 1111 1111 1111"
FORMAT_SPANS_EXPR = "transform(pii_spans, s -> concat_ws(':', s.kind, s.start, s.end))"


def test_core_recognizers_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        CARD_NUMBER,
        "4111111111111112",
        "a@b.c",
        "_",
        "@",
        ".",
        "x.y",
        "10.0.0.1",
        "256",
        "007",
        "+1 (555) ",
        "010-99",
    ]
    fragments += [" ", " ", "-", "\U0001f600", "é", "\n", " example version "]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)] + [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
    ]
    expected = [(n, brute_force.find_core_pii(text)) for n, text in enumerate(texts)]
    assert {span.split(":")[0] for _, spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    result_df = detect_pii(
        create_documents_df(spark, enumerate(texts)), CORE_RECOGNIZERS
    )
    assert collect_sorted_tuples(result_df, "doc_id", FORMAT_SPANS_EXPR) == sort_rows(
        expected
    )


def test_validates_matches_by_checksum_and_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 NOW": ["iban"],
        "pay to GB83 WEST 1234 5698 7654 32": [],
        "DE89370400440532013000": ["iban"],
        "Amex 378282246310005": ["short_card"],
        "Amex 378282246310006": [],
        "parcel 378282246310005": [],
        "routing 123456780": ["routing_number"],
        "routing 123456781": [],
        "SSN: 123-45-6789": ["ssn"],
        "part 123-45-6789": [],
        "784-1990-1234567-6": ["emirates_id"],
        "call (202) 555-0143": ["local_phone"],
        "call +1 (202) 555-0143": ["phone"],
        'api_key = "0123456789abcdef0123456789abcdef"': ["secret"],
        "commit 0123456789abcdef0123456789abcdef": [],
    }
    assert (
        dict(
            collect_sorted_tuples(
                detect_pii(create_documents_df(spark, enumerate(cases))),
                "text",
                "pii_spans.kind",
            )
        )
        == cases
    )


def test_keywords_affect_score_only_within_context_window(spark):
    texts = [
        CARD_NUMBER,
        f"Visa {CARD_NUMBER}",
        f"{CARD_NUMBER} is a sample",
        f"Visa {'-' * 50} x {CARD_NUMBER}",
        f"discard {CARD_NUMBER}",
    ]
    scores = collect_sorted_tuples(
        detect_pii(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "pii_spans[0].score",
    )
    assert [score for _, score in scores] == [0.8, 1.0, 0.6, 0.8, 0.8]


def test_scales_to_long_repetitive_inputs_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " @",
        "7" * 500_000,
        "1 " * 200_000,
        "a@" + "b." * 100_000 + "c",
        "é a@b.c " * 20_000,
    ]
    redacted_df = redact(detect_pii(create_documents_df(spark, enumerate(texts))))
    assert collect_sorted_tuples(
        redacted_df,
        "doc_id",
        "size(pii_spans)",
        "array_max(pii_spans.end)",
        "length(redacted_text)",
    ) == [
        (0, 0, None, 500_002),
        (1, 0, None, 500_000),
        (2, 0, None, 400_000),
        (3, 1, 200_003, 7),
        (4, 20_000, 159_999, 200_000),
    ]


def test_redaction_replaces_overlapping_spans_once(spark):
    texts = [f"\U0001f600 {CARD_NUMBER}, root@10.0.0.1 or 10.0.0.2.", "nothing", None]
    assert collect_sorted_tuples(
        redact(detect_pii(create_documents_df(spark, enumerate(texts)))),
        "doc_id",
        "redacted_text",
    ) == [
        (0, "\U0001f600 <CARD>, <EMAIL> or <IP>."),
        (1, "nothing"),
        (2, None),
    ]
