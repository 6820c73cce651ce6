"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aébcßdfgHk")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(num_words)
    )


def mutate_text(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Build documents covering null, empty and very long text, duplicate rows, duplicate and null ids, and unusual characters."""
    duplicate_text = generate_text(1, 60)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "\n\n",
        "one",
        "ONE",
        "nul\x00inside   no-break space İstanbul ÉCOLE \U0001f600\U0001f600 ﻿ end\r\n",
        "x" * 70_000,
        "la " * 5_000,
        generate_text(2, 12_000),
        duplicate_text,
        duplicate_text,
    ]
    documents = list(enumerate(texts, first_id))
    null_id_documents = [
        (None, duplicate_text),
        (None, generate_text(4, 40)),
        (None, None),
    ]
    return [
        *documents,
        documents[-1],
        (documents[-1][0], generate_text(3, 40)),
        *null_id_documents,
    ]


def create_documents_df(
    spark: SparkSession,
    documents: Iterable[Document | tuple[int | None, str | None, str | None]],
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples, coalesced to three partitions."""
    rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else None,
            None if text is None else len(text),
        )
        for doc_id, text, *source in documents
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(3)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted deterministically by their values."""
    return sort_rows(
        tuple(row.values()) for row in df.selectExpr(*columns).toArrow().to_pylist()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
