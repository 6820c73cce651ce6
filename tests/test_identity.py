"""Tests for connected components and the identity resolution built on them. All identifiers are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from paycanon.errors import IntegrityError
from paycanon.operators.components import connected_components
from paycanon.plans.persons import publish_identities, publish_person_view
from paycanon.schema import CUSTOMER_PROFILE
from tests.builders import (
    event,
    events,
    snapshot_files,
    make_df,
    profile,
    collect_sorted_values,
)


def compute_components(edges_df, work_dir, max_passes: int) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in collect_sorted_values(
        connected_components(edges_df, str(work_dir), max_passes), "node", "component"
    ):
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_components_match_naive_union_find(spark, tmp_path):
    rng = random.Random(5)
    edges = [
        (rng.randrange(-500, 500), rng.randrange(-500, 500)) for _ in range(550)
    ] + [(9000, 9000)]
    components: dict[int, frozenset] = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    edges_df = make_df(
        spark, "a BIGINT, b BIGINT", [{"a": a, "b": b} for a, b in edges]
    )
    assert compute_components(edges_df, tmp_path, 20) == {
        nodes for nodes in components.values() if len(nodes) > 1
    }


def test_long_chain_converges_in_logarithmic_passes(spark, tmp_path):
    chain_df = spark.range(5000).selectExpr("id AS a", "id + 1 AS b")
    assert compute_components(chain_df, tmp_path, 20) == {frozenset(range(5001))}


def test_star_graph_converges_in_two_passes(spark, tmp_path):
    star_df = spark.range(50_000).selectExpr("id AS a", "7L AS b")
    assert compute_components(star_df, tmp_path, 2) == {frozenset(range(50_000))}


def test_identities_are_not_published_without_convergence(spark, tmp_path):
    chained_profiles = [
        profile(i, phone=str(i // 2), email=f"{(i + 1) // 2}@a.example")
        for i in range(12)
    ]
    profiles_df = make_df(spark, CUSTOMER_PROFILE, chained_profiles)
    identities_df = publish_identities(profiles_df, str(tmp_path))
    assert (
        collect_sorted_values(identities_df, "identity_id", "identity_profiles")
        == [(0, 12)] * 12
    )

    files_before = snapshot_files(tmp_path)
    with pytest.raises(IntegrityError):
        publish_identities(profiles_df, str(tmp_path), max_passes=1)
    assert snapshot_files(tmp_path) == files_before


def test_settled_events_are_counted_once_as_matched_or_unmatched(spark, tmp_path):
    profiles = [
        profile(1, phone="+1 5"),
        profile(2, phone="15"),
        profile(3, customer_id="C1", phone="(15)"),
    ]
    identities_df = publish_identities(
        make_df(spark, CUSTOMER_PROFILE, profiles), str(tmp_path)
    )
    events_df = events(
        spark,
        *(
            event(customer_id=customer_id)
            for customer_id in ("C1", "C1", "C2", "c2", "c2")
        ),
    )
    tables = publish_person_view(events_df, identities_df, str(tmp_path))
    assert collect_sorted_values(
        tables["person_360"], "identity_id", "customer_ids", "total_events"
    ) == [(1, 2, 3)]
    assert collect_sorted_values(
        tables["customers_without_profile"], "squad", "customer_id", "events"
    ) == [("cards", "c2", 2)]
