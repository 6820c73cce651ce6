"""Tests for tokenization, packing plans and sequence packing."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from paycanon.llm import inputs
from paycanon.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from paycanon.llm.packing_plan import plan_sequences
from paycanon.llm.tokenizer import Tokenizer
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aB1.,'é \n\t\r\x00\x1c\x7f\x85\xa0  —　あ\U0001f600",
        " ",
        "'s",
        "'ll",
        " the",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts += [None, "a  <|endoftext|> b<|endoftext|>"]
    path = inputs.tokenizer_file(name)
    ids, offsets = Tokenizer.load(spark, path).encode(pa.array(texts))
    reference_tokenizer = tokenizers.Tokenizer.from_str(Path(path).read_text())
    expected = reference_tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


@settings(deadline=None)
@given(
    counts=st.dictionaries(
        st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**10)
    ),
    groups=st.integers(1, 20),
    small_length=st.integers(0, 30),
)
def test_plan_assigns_every_piece_once_within_capacity(counts, groups, small_length):
    assigned_counts = Counter()
    for copies, pattern in plan_sequences(counts, 60, groups, small_length):
        assert copies > 0 and 0 < sum(length * count for length, count in pattern) <= 60
        for length, count in pattern:
            assigned_counts[length] += copies * count
    assert assigned_counts == counts


def test_configuration_packing_outperforms_best_fit_on_adversarial_input():
    """Best-fit decreasing uses 11/9 of the optimal number of sequences for these lengths."""
    counts = {510: 6000, 270: 6000, 260: 6000, 230: 12000}
    assert (
        sum(
            layout.copies
            for layout in plan_sequences(counts, 1000, groups=5, small_length=100)
        )
        == 9000
    )
    assert (
        sum(
            layout.copies
            for layout in plan_sequences(counts, 1000, groups=5, small_length=1000)
        )
        == 11000
    )


def test_large_corpus_packing_is_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 2048 + 1
    plan = plan_sequences(
        {length: 10**5 * n for length, n in Counter(lengths.tolist()).items()},
        2048,
        256,
        512,
    )
    assert sum(layout.copies for layout in plan) <= 1.003 * 10**5 * lengths.sum() / 2048
    assert len(plan) < 4 * 2048


def test_packed_sequences_preserve_all_document_tokens(spark, plain_tokenizer):
    documents = [(n, generate_text(n, n % 40)) for n in range(200)] + [
        (300, "a " * 62 + "a"),
        (301, "a " * 63 + "a"),
    ]
    documents += make_edge_case_documents()
    packed_df = pack_pieces(
        split_into_pieces(
            create_documents_df(spark, documents), inputs.tokenizer_file(), capacity=64
        ),
        capacity=64,
    )

    expected = Counter()
    for doc_id, text in documents:
        ids = [*plain_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        expected.update(
            (doc_id, n, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end]))
            for n, end in enumerate(ends)
        )
    sequence_rows = collect_sorted_tuples(
        assemble_sequences(packed_df), "sequence_id", "ids"
    )
    sequences = {n: np.frombuffer(ids, "<u4").tolist() for n, ids in sequence_rows}
    assignments = collect_sorted_tuples(
        packed_df,
        "doc_id",
        "piece",
        "start",
        "sequence_id",
        "offset",
        "offset + length",
    )
    assert (
        Counter(
            (*piece, tuple(sequences[n][start:end]))
            for *piece, n, start, end in assignments
        )
        == expected
    )
    assert len({(n, start) for *_, n, start, _ in assignments}) == len(assignments)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.01 * sum(map(len, sequences.values())) / 64


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 65), (2, 0, None)], "doc_id int, piece int, length int"
            ),
            capacity=64,
        )


def test_substitution_recovers_capacity_lost_to_rounding():
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 200_000).astype(int).clip(1, 2048)
    )
    n_sequences = sum(
        layout.copies
        for layout in plan_sequences(Counter(lengths.tolist()), 2048, 256, 512)
    )
    assert n_sequences <= 1.001 * lengths.sum() / 2048
