"""Tests for counting hash keys and detecting heavy hitters that must be spread across buckets."""

from __future__ import annotations

import pytest

from paycanon.llm.postings import count_keys, find_heavy_keys
from paycanon.workers import prepare_workers
from tests.llm.corpora import collect_sorted_tuples


@pytest.fixture
def keys(spark):
    """Return a skewed DataFrame: key 0 occurs six times in each of 40 partitions; all other keys are unique."""
    return (
        prepare_workers(spark)
        .range(0, 24_000, numPartitions=40)
        .selectExpr("if(id % 100 = 0, 0, id) AS key")
    )


def test_detects_heavy_key_that_is_rare_in_each_partition(keys):
    assert find_heavy_keys(
        keys, lambda batch: [batch["key"].to_numpy()], min_count=128
    ).value.tolist() == [0]


def test_approximate_counts_preserve_total_with_few_rows(keys):
    approx_counts_df = count_keys(
        keys.coalesce(2), lambda batch: [batch["key"].to_numpy()], unit=20
    )
    [(n_rows, total_count, max_count)] = collect_sorted_tuples(
        approx_counts_df, "count(*)", "sum(n)", "max(n)"
    )
    assert (
        n_rows < 1500
        and total_count == pytest.approx(24_000, rel=0.1)
        and max_count == 240
    )
