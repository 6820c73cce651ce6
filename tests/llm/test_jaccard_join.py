"""The metric-space join finds just the components that comparing all pairs finds."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest

from paycanon.llm import jaccard_join
from paycanon.llm.arrays import counts_to_offsets
from paycanon.llm.jaccard_join import group_near_duplicates
from paycanon.llm.voronoi import Region
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    collect_sorted_tuples,
    mutate_text,
)


def expected_groups(documents, size=5, percent=80):
    sets = [brute_force.shingle_set(text, size) for _, text in documents]
    labels = brute_force.connected_component_labels(sets, percent)
    members = [
        (label, doc_id)
        for label, (doc_id, _) in zip(labels, documents)
        if doc_id is not None
    ]
    smallest = dict(sorted(members, reverse=True))
    return sort_rows(
        (doc_id, len(own), smallest.get(label))
        for (doc_id, _), own, label in zip(documents, sets, labels)
    )


@pytest.mark.parametrize("seed", range(12))
def test_a_region_finds_the_components_of_all_pairs(seed):
    chance = random.Random(seed)
    percent = (50, 80, 90)[seed % 3]
    starts = [chance.randrange(30 * (seed + 1)) for _ in range(150)]
    sets = [
        frozenset(chance.sample(range(start, start + 40), chance.randrange(33, 41)))
        for start in starts
    ]
    elements = np.concatenate([list(own) for own in sets])
    bounds = counts_to_offsets(list(map(len, sets)))
    region = Region(elements, bounds, Fraction(percent, 100))
    assert region.join().tolist() == brute_force.connected_component_labels(
        sets, percent
    )


@pytest.mark.parametrize(
    "options", [{}, {"heavy_count": 4}], ids=["defaults", "heavy shingles"]
)
def test_groups_match_brute_force(spark, options):
    texts = [
        mutate_text(generate_text(10 + seed % 6, 150), seed % 5, seed)
        for seed in range(90)
    ]
    chain = generate_text(20, 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    # Eight shingles of ten are just enough, and seven of nine are not.
    texts += [
        generate_text(21, 14),
        generate_text(21, 12),
        generate_text(22, 13),
        generate_text(22, 11),
        "a b c d",
        "A  b\nc d",
        "a b c d e",
    ]
    random.Random(0).shuffle(texts)
    documents = [*enumerate(texts), *make_edge_case_documents()]
    result = group_near_duplicates(create_documents_df(spark, documents), **options)
    assert collect_sorted_tuples(
        result, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(documents)

    rows = collect_sorted_tuples(
        result.filter("component_id < 9000"),
        "doc_id",
        "component_id",
        "is_representative",
    )
    assert Counter(doc_id for doc_id, _, is_first in rows if is_first) == Counter(
        {group for _, group, _ in rows}
    )


def test_regions_too_large_for_a_task_are_split_or_tiled_without_losing_links(
    spark, monkeypatch
):
    chance = random.Random(1)
    chain = generate_text(0, 300).split()
    starts = [
        centre + chance.randrange(14)
        for centre in (0, 25, 50, 75, 100, 125)
        for _ in range(12)
    ]
    texts = [
        mutate_text(" ".join(chain[start : start + 120]), 1, seed)
        for seed, start in enumerate(starts)
    ]
    texts += [
        mutate_text(generate_text(1, 100), chance.randrange(4, 12), seed)
        for seed in range(60)
    ]
    documents = list(enumerate([*texts, generate_text(2, 30), generate_text(2, 29)]))
    rows_from = Counter()

    def counting(step):
        def counted(*arguments):
            rows = step(*arguments)
            rows_from[step.__name__] += rows.count()
            return rows

        return counted

    for name in ("_worth_splitting", "_tile_pairs"):
        monkeypatch.setattr(jaccard_join, name, counting(getattr(jaccard_join, name)))
    result = group_near_duplicates(
        create_documents_df(spark, documents), shingle_words=1, task_shingles=4000
    )
    assert rows_from["_worth_splitting"] > 0 and rows_from["_tile_pairs"] > 0
    assert collect_sorted_tuples(
        result, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(documents, size=1)


def test_a_region_of_many_short_texts_is_not_left_to_one_task(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard_join,
        "_measure_from_pivots",
        measure := Mock(wraps=jaccard_join._measure_from_pivots),
    )
    documents = [(number, f"{generate_text(0, 14)} {number}") for number in range(40)]
    result = group_near_duplicates(
        create_documents_df(spark, documents), task_shingles=4000
    )
    assert collect_sorted_tuples(
        result, "doc_id", "n_shingles", "component_id"
    ) == expected_groups(documents)
    measure.assert_called_once()
