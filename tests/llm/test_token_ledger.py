"""Tests that incremental token totals match a full recomputation, including after replays and failures."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from paycanon.llm import inputs
from paycanon.llm.token_ledger import GROUP_KEYS, TokenLedger, count_tokens
from paycanon.sources import filesystem
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    collect_sorted_tuples,
)

TOKEN_COUNTS_SCHEMA = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"


def collect_totals(ledger):
    return collect_sorted_tuples(
        ledger.totals(), *GROUP_KEYS, "n_documents", "n_tokens"
    )


def test_counts_tokens_per_tokenizer_version(spark, plain_tokenizer):
    documents = make_edge_case_documents()
    tokenizer_files = {
        "bytes": inputs.tokenizer_file(),
        "words": inputs.tokenizer_file("word_bpe_49k"),
    }
    counts = collect_sorted_tuples(
        count_tokens(create_documents_df(spark, documents), tokenizer_files),
        "tokenizer_version",
        "doc_id",
        "n_tokens",
    )
    expected = [
        ("bytes", doc_id, len(plain_tokenizer.encode(text or "").ids))
        for doc_id, text in documents
    ]
    assert counts[: len(documents)] == sort_rows(expected)
    assert ("words", 9002, 0) in counts[len(documents) :]


def test_totals_match_full_recomputation_after_each_batch(spark, tmp_path):
    rng, ledger, current_rows = random.Random(0), TokenLedger(spark, str(tmp_path)), []
    assert collect_totals(ledger) == []
    column_values = (
        [None, *range(25)],
        ["a", "b", None],
        ["en", None],
        ["v1", "v2", None],
        [None, 0, 5, 70, 900],
    )
    for batch in range(3):
        upserts = [tuple(map(rng.choice, column_values)) for _ in range(30)]
        upserts += upserts[:3]
        deleted_ids = rng.sample(column_values[0], 6) * 2
        change_dfs = spark.createDataFrame(
            upserts, TOKEN_COUNTS_SCHEMA
        ), spark.createDataFrame([(n,) for n in deleted_ids], "doc_id int")
        assert ledger.commit(f"day/{batch}=*", *change_dfs)

        upsert_keys = {(row[0], row[3]) for row in upserts}
        current_rows = [
            row
            for row in current_rows
            if row[0] not in deleted_ids and (row[0], row[3]) not in upsert_keys
        ] + upserts
        counts_by_group = defaultdict(list)
        for _, *group_key, n_tokens in current_rows:
            counts_by_group[tuple(group_key)].append(n_tokens or 0)
        assert collect_totals(ledger) == sort_rows(
            (*group_key, len(counts), sum(counts))
            for group_key, counts in counts_by_group.items()
        )
    assert TokenLedger(spark, str(tmp_path)).batch_ids() == [
        "day/0=*",
        "day/1=*",
        "day/2=*",
    ]


def test_batch_is_applied_exactly_once_despite_failures_and_replays(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("lost the file system")

    ledger = TokenLedger(spark, str(tmp_path))
    first_df = spark.createDataFrame(
        [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 20)], TOKEN_COUNTS_SCHEMA
    )
    second_df = spark.createDataFrame(
        [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 15)], TOKEN_COUNTS_SCHEMA
    )
    ledger.commit("first", first_df)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(filesystem, "write_bytes", fail_write)
        ledger.commit("second", second_df)
    assert collect_totals(ledger) == [("a", "en", "v1", 2, 30)]

    assert ledger.commit("second", second_df)
    assert not ledger.commit("second", second_df) and not ledger.commit(
        "first", first_df
    )
    assert ledger.commit("nothing")
    assert collect_totals(ledger) == [("a", "en", "v1", 2, 25)]
    assert collect_sorted_tuples(
        ledger.deltas("second"), "doc_id", "n_documents", "n_tokens"
    ) == [(2, 0, -5)]


def test_combines_signed_deltas_with_absolute_counts(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.commit(
        "insert",
        spark.createDataFrame(
            [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 20)], TOKEN_COUNTS_SCHEMA
        ),
    )
    delta_rows = [(1, "a", "en", "v1", -10, -1), (1, "a", "de", "v1", 7, 1)]
    deltas_df = spark.createDataFrame(
        delta_rows, f"{TOKEN_COUNTS_SCHEMA}, n_documents int"
    )
    assert [ledger.commit_deltas("move", deltas_df) for _ in range(2)] == [True, False]
    assert collect_totals(ledger) == [("a", "de", "v1", 1, 7), ("a", "en", "v1", 1, 20)]
    ledger.commit("delete", deleted=deltas_df)
    assert collect_totals(ledger) == [("a", "en", "v1", 1, 20)]


def test_compacts_old_batches_and_ignores_incomplete_snapshot(
    spark, tmp_path, monkeypatch
):
    def create_counts_df(doc_id, n_tokens):
        return spark.createDataFrame(
            [(doc_id, "a", "en", "v1", n_tokens)], TOKEN_COUNTS_SCHEMA
        ).coalesce(1)

    ledger = TokenLedger(spark, str(tmp_path), fold_after=2)
    for doc_id in range(3):
        ledger.commit(f"insert {doc_id}", create_counts_df(doc_id, 10))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_bytes", Mock(side_effect=OSError))
        ledger.commit("revise", create_counts_df(0, 7))
    # Corrupt the incomplete snapshot, then the compacted batches, to verify that neither is read again.
    for file in tmp_path.glob("snapshots/*/*.parquet"):
        file.write_text("damaged")
    ledger.commit("revise", create_counts_df(0, 7))
    for file in tmp_path.glob("batches/00000000000[012]-*/deltas/*.parquet"):
        file.write_text("damaged")
    ledger.commit(
        "revise again and delete",
        create_counts_df(0, 5),
        deleted=create_counts_df(1, 0),
    )
    assert collect_totals(ledger) == [("a", "en", "v1", 2, 15)]
