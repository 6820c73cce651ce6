"""Tests comparing the named corpus queries with SQL or brute-force references on a realistic table."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from paycanon.llm import queries
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def documents(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def digest(values) -> str:
    return sha256(",".join(values).encode()).hexdigest()


@pytest.mark.parametrize(
    "name", ["quality_verdicts", "near_duplicate_groups", "repeated_lines"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = getattr(queries, name)(spark, sample_dir).toArrow().to_pylist()
    assert_same_rows(
        actual, run_duckdb_query(sample_dir, getattr(queries, f"{name.upper()}_SQL"))
    )


def test_personal_data_spans(spark, sample_dir, documents):
    rows_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            queries.personal_data_spans(spark, sample_dir), "*"
        )
    }
    for doc_id, text in documents:
        spans = brute_force.find_core_pii(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][:5] == (*counts, digest(spans))
        assert rows_by_id[doc_id][5].startswith(",".join(spans))


def test_repeated_passages(spark, sample_dir, documents):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            n_removed_spans,
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (n_removed_spans, retained_bytes) in zip(
            documents, brute_force.remove_duplicate_spans(documents, 50)
        )
    ]
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, sample_dir), "*"
    ) == sort_rows(expected)


def test_license_labels(spark, sample_dir, documents):
    label_by_ngram = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    rows_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(queries.license_labels(spark, sample_dir), "*")
    }
    for doc_id, text in documents:
        words = brute_force.plain_words(text)
        ngrams = [
            *enumerate(brute_force.grams(words, 2)),
            *enumerate(brute_force.grams(words, 3)),
        ]
        matches = {
            start: label_by_ngram[ngram]
            for start, ngram in ngrams
            if ngram in label_by_ngram
        }
        *core_fields, labels, score = rows_by_id[doc_id]
        match_stats = [
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        ]
        assert core_fields == [
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        ]
        assert set(matches.values()) <= set(labels.split(",")) and bool(labels) == (
            0 < score <= 1
        )


def test_packed_pieces(spark, sample_dir, documents, plain_tokenizer):
    token_ids = {
        doc_id: np.array([*plain_tokenizer.encode(text).ids, 0], "<u4")
        for doc_id, text in documents
    }
    sequence_lengths = defaultdict(int)
    for row in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) == sum(map(len, token_ids.values()))
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048


def test_benchmark_overlap(spark, sample_dir, documents):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    hits = brute_force.find_benchmark_matches(
        [text for _, text in documents], items, 13
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(hit_items),
            digest(hit_items),
            0 < 20 * n_hit >= n_words,
        )
        for (doc_id, _), (n_words, n_hit, hit_items) in zip(documents, hits)
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.benchmark_overlap(spark, sample_dir).drop("longest_match"), "*"
    ) == sort_rows(expected)


def test_language_model_scores(spark, sample_dir, documents):
    held_out_ids = {
        doc_id for doc_id, _ in documents if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in documents if doc_id not in held_out_ids]
    scores = brute_force.unigram_scores(train_texts, [text for _, text in documents])
    rows_by_id = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, sample_dir).collect()
    }
    n_train_tokens = sum(
        row.n_tokens for row in rows_by_id.values() if not row.held_out
    )
    for (doc_id, _), (n_tokens, n_known, base_score) in zip(documents, scores):
        assert rows_by_id[doc_id][1:6] == (
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            n_train_tokens,
            pytest.approx(base_score, rel=1e-10),
        )
    assert (
        np.mean(
            [
                rows_by_id[doc_id].score > rows_by_id[doc_id].base_score
                for doc_id in held_out_ids
            ]
        )
        > 0.9
    )
