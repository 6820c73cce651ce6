"""Tests for the maximum-entropy language model: normalization, use of context and exact token counts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paycanon.llm.language_model import LanguageModel, train_language_model
from paycanon.llm.maxent import MaxEntModel, ModelShape
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
)

SMALL_MODEL_SHAPE = ModelShape(fan_out=4, depth=3, table_bits=11)


def test_next_word_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    unigram_probs = rng.dirichlet(np.ones(SMALL_MODEL_SHAPE.shortlist + 1))
    model = MaxEntModel.unigram(SMALL_MODEL_SHAPE, unigram_probs[:-1])
    model.weights[:] = rng.normal(size=model.weights.shape)
    history = [3, SMALL_MODEL_SHAPE.shortlist]
    sequences = np.array([[*history, leaf] for leaf in range(len(unigram_probs))])
    gains = model.gains(
        sequences.ravel(), 3 * np.arange(len(sequences) + 1)
    ) - model.gains(np.array(history), np.array([0, 2]))
    assert gains.std() > 0.1
    assert (unigram_probs * 10**gains).sum() == pytest.approx(1, abs=1e-5)


def test_base_scores_match_brute_force_for_broadcast_and_joined_counts(spark):
    train_documents = [
        (n, generate_text(n, 50, vocabulary=900)) for n in range(30)
    ] + make_edge_case_documents()
    documents = [
        *train_documents,
        *((n, generate_text(n, 50, vocabulary=2000)) for n in range(30, 40)),
    ]
    model = train_language_model(
        create_documents_df(spark, train_documents),
        SMALL_MODEL_SHAPE,
        steps=1,
        broadcast_tokens=100,
    )
    actual = collect_sorted_tuples(
        model.score(create_documents_df(spark, documents)),
        "doc_id",
        "text",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    scores = brute_force.unigram_scores(
        [text for _, text in train_documents], [text for _, text in documents]
    )
    expected = sort_rows(
        (*document, *score_row) for document, score_row in zip(documents, scores)
    )
    assert [row[:5] for row in actual] == [
        (*row[:4], pytest.approx(row[4], rel=1e-10)) for row in expected
    ]
    assert all(-np.inf < row[5] < 0 for row in actual)


def test_skip_gram_context_predicts_held_out_text(spark):
    def generate_interleaved_words(seed: int) -> list[str]:
        rng = random.Random(seed)
        first_step = rng.randrange(20)
        return [
            word
            for step in range(40)
            for word in (f"step{(first_step + step) % 20}", f"noise{rng.randrange(20)}")
        ]

    model = train_language_model(
        create_documents_df(
            spark, ((n, " ".join(generate_interleaved_words(n))) for n in range(900))
        ),
        SMALL_MODEL_SHAPE,
        steps=2,
    )
    held_out = [generate_interleaved_words(seed) for seed in range(1000, 1020)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in held_out]
    scored_df = model.score(
        create_documents_df(spark, enumerate(map(" ".join, held_out + shuffled)))
    )
    gains = dict(
        collect_sorted_tuples(scored_df, "doc_id", "(score - base_score) / n_tokens")
    )
    assert min(gains[n] for n in range(20)) > 0.4
    assert max(gains[n] for n in range(20, 40)) < 0


@pytest.mark.parametrize("broadcast_tokens", [1000, 5])
def test_learns_dependencies_between_out_of_shortlist_words(spark, broadcast_tokens):
    shape = ModelShape(fan_out=4, depth=1, table_bits=11)
    train_documents = [(n, f"a b c left{n % 40} right{n % 40}") for n in range(4000)]
    model = train_language_model(
        create_documents_df(spark, train_documents),
        shape,
        steps=2,
        broadcast_tokens=broadcast_tokens,
    )
    mismatched_documents = [
        (40 + n, f"a b c left{n} right{(n + 7) % 40}") for n in range(40)
    ]
    scores = dict(
        collect_sorted_tuples(
            model.score(
                create_documents_df(spark, train_documents[:40] + mismatched_documents)
            ),
            "doc_id",
            "score",
        )
    )
    assert np.mean([scores[n] - scores[40 + n] for n in range(40)]) > 0.5


def test_ranked_hashed_and_unseen_word_probabilities_sum_to_one(spark):
    # The only context is two positions back, so the end token's probability is independent of the preceding word.
    shape = ModelShape(contexts=((2,),), fan_out=4, depth=2, table_bits=8)
    words = [f"w{n}" for n in range(90)]
    train_documents = [(n, " ".join(words[: n + 1])) for n in range(90)]
    model = train_language_model(
        create_documents_df(spark, train_documents), shape, steps=1, broadcast_tokens=30
    )
    texts = ["", "unheard", "unseen", *words]
    scores = dict(
        collect_sorted_tuples(
            model.score(create_documents_df(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    assert scores[1] == pytest.approx(scores[2])
    assert 10 ** scores[0] + sum(
        10 ** (scores[n] - scores[0]) for n in range(2, 93)
    ) == pytest.approx(1, abs=1e-5)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scored_df = train_language_model(
        create_documents_df(spark, []), SMALL_MODEL_SHAPE, steps=1
    ).score(create_documents_df(spark, [(1, "a b")]))
    assert collect_sorted_tuples(
        scored_df, "n_tokens", "n_known", "base_score", "score"
    ) == [(3, 0, 0.0, 0.0)]


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(seed, generate_text(seed, 40, vocabulary=30)) for seed in range(20)]
    )
    shape = ModelShape(contexts=((1,), (1, 3)), fan_out=4, table_bits=8)
    model = train_language_model(docs_df, shape, steps=1, broadcast_tokens=10)
    model.save(str(tmp_path))
    loaded_model = LanguageModel.load(spark, str(tmp_path))
    columns = ("doc_id", "n_known", "round(base_score, 9)", "round(score, 9)")
    assert loaded_model.maxent.value.shape == shape
    assert collect_sorted_tuples(
        loaded_model.score(docs_df), *columns
    ) == collect_sorted_tuples(model.score(docs_df), *columns)
