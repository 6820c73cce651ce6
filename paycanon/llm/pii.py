"""PII detection: regexes find candidate spans, checksums validate them, and context words adjust their score.

Uses only built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from paycanon.llm.checksums import (
    Validator,
    digit_count_validator,
    luhn,
    mod_97,
    octets_in_range,
    routing_checksum,
)
from paycanon.llm.columns import (
    let,
    alias_columns,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Attributes:
        pattern: A Java regular expression. Its leftmost matches that do not overlap are proposed.
        score: The score of a confirmed match without telling context.
        validator: Confirms a match. One that fails is dropped, and no part of it is tried again.
        supporting: Words that add ``SUPPORT`` to the score if they stand near the match.
        doubting: Words that take ``DOUBT`` from it.
        trigger: A cheap pattern that every match contains. Texts without it are not searched.
    """

    kind: str
    pattern: str
    score: float
    validator: Validator | None = None
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ("example", "sample", "dummy", "test")
    trigger: str = "[0-9]"


_CARD_WORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "cvv",
    "expires",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "whatsapp",
)

# IBAN length in characters, mapped to the countries that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB IE RS",
    23: "AE IL OM",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)

# These base scores are high enough that context cannot push a valid match below the default threshold. Look-behinds
# and possessive quantifiers don't change the matches; they ensure linear time and avoid stack overflows on long runs.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        supporting=("email", "mail", "mailto", "contact"),
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        0.7,
        octets_in_range,
        supporting=("ip", "address", "host", "client", "server"),
        doubting=("version", "release", "section", "example"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        digit_count_validator(16, 19, luhn),
        _CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.7,
        digit_count_validator(8, 15),
        _PHONE_WORDS,
    ),
)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN})\b",
        0.85,
        mod_97,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "emirates_id",
        r"\b784-?[0-9]{4}-?[0-9]{7}-?[0-9]\b",
        0.65,
        luhn,
        ("emirates", "id", "identity"),
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9][\x20-]?)[3-6](?:[\x20-]?[0-9])++",
        0.3,
        digit_count_validator(13, 15, luhn),
        _CARD_WORDS,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        0.2,
        routing_checksum,
        ("routing", "aba", "transit"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])",
        0.4,
        supporting=("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][\x20(-]{0,2})\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}\b",
        0.3,
        supporting=_PHONE_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        0.2,
        supporting=("token", "secret", "password", "key", "apikey", "bearer"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``pii_spans`` column with the validated matches that score at least ``min_score``.

    Each span has ``kind``, ``start`` and ``end`` (zero-based character offsets, end exclusive) and ``score``.
    Spans are ordered by recognizer and then by start; spans of different kinds may overlap. Each row
    is evaluated independently on its full text, and a null or empty text has no spans.
    """
    text = text_or_empty()
    triggers = sorted({recognizer.trigger for recognizer in recognizers})

    def run_recognizers(triggered: Column) -> Column:
        empty_spans = array().cast(_SPANS_TYPE)
        candidates = (
            when(triggered[triggers.index(r.trigger)], _find_spans(text, r)).otherwise(
                empty_spans
            )
            for r in recognizers
        )
        return F.filter(
            concat(empty_spans, *candidates), lambda span: span["score"] >= min_score
        )

    spans = let(array(*(text.rlike(trigger) for trigger in triggers)), run_recognizers)
    return with_struct_fields(docs, struct(spans.alias("pii_spans")))


def redact(docs: DataFrame) -> DataFrame:
    """Add ``redacted_text`` to the output of :func:`detect_pii`, replacing each span with ``<KIND>``.

    Overlapping spans are merged and take the kind of the earliest one. Texts without spans are unchanged.
    """

    def replace_spans(characters: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            slice_text(array_max(max_ends), size(characters)),
        )

    def redact_text(spans: Column) -> Column:
        bindings = struct(
            split("text", "").alias("characters"),
            prefix_scan(spans["end"], greatest).alias("reach"),
        )
        return let(
            bindings,
            lambda bound: replace_spans(bound["characters"], spans, bound["reach"]),
        )

    sorted_spans = array_sort("pii_spans", lambda a, b: a["start"] - b["start"])
    redacted = when(size("pii_spans") > 0, let(sorted_spans, redact_text)).otherwise(
        col("text")
    )
    return docs.withColumn("redacted_text", redacted)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a span per match, with a null score if invalid. Offsets are cumulative gap and match lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_size = lit(CONTEXT_CHARACTERS)
            score = _score_match(
                concat_ws(
                    " ", right(gaps[i], context_size), left(gaps[i + 1], context_size)
                ),
                recognizer,
            )
            if recognizer.validator:
                score = when(recognizer.validator(matches[i]), score)
            start = end - F.length(matches[i])
            return struct(
                *alias_columns(
                    {
                        "kind": lit(recognizer.kind),
                        "start": start,
                        "end": end,
                        "score": score,
                    }
                )
            )

        segment_lengths = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    bindings = struct(
        matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
    )
    return let(bindings, lambda bound: build_spans(bound["matches"], bound["gaps"]))


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    score = lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.supporting, CONTEXT_BOOST),
        (recognizer.doubting, -CONTEXT_PENALTY),
    ):
        if keywords:
            keyword_pattern = (
                rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords))})(?!\p{{L}})"
            )
            score += when(context.rlike(keyword_pattern), adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 4)
