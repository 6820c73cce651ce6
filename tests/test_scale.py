"""Test query plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from paycanon.operators import fx, intake, lifecycle, marts, relational
from paycanon.operators.duplicates import latest_per_event
from paycanon.operators.relational import skew_aware_join
from paycanon.operators.selection import DashboardFilter, filter_recent_partitions
from paycanon.plans import ingest, maintenance, publish
from paycanon.queries import inputs
from paycanon.queries.catalog import QUERIES
from paycanon.sources.scratch import materialize
from paycanon.sources.store import EventStore
from tests.builders import (
    NOW,
    TODAY,
    event,
    events,
    record,
    make_quarantine_df,
    collect_rows,
    collect_sorted_values,
)
from tests.comparison import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def plan_of(result) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(plan) -> int:
    """Return the total uncompressed shuffle size of an executed plan, in bytes."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        shuffled_bytes(plan.children().apply(n)) for n in range(plan.children().size())
    )


@pytest.fixture(autouse=True)
def unabridged_plans(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def store(spark, tmp_path) -> EventStore:
    event_store = EventStore(spark, str(tmp_path))
    event_store.replace(events(spark, event()))
    return event_store


def test_marts_push_down_filters_and_prune_partitions_and_columns(store):
    plan = plan_of(
        marts.daily_volume(filter_recent_partitions(store.read(), TODAY, 30), TODAY)
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2026-03-28", plan)
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(event_timestamp[^]]*EqualTo\(status,settled\)",
        plan,
    )
    assert "raw_payload" not in plan
    assert re.search(
        r"PartitionFilters: \[[^]]*= transfer",
        plan_of(marts.remittance_corridors(store.read())),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= card",
        plan_of(lifecycle.match_auths_to_captures(store.read())),
    )


def test_event_timestamp_has_min_max_statistics_for_data_skipping(store, tmp_path):
    (path,) = tmp_path.rglob("*.parquet")
    metadata = pq.read_metadata(path)
    assert (
        metadata.row_group(0)
        .column(metadata.schema.names.index("event_timestamp"))
        .statistics.has_min_max
    )


def test_feed_adapters_avoid_shuffle_and_parse_each_field_once(spark, sample_dir):
    validated_df = intake.validate_feeds(inputs.feeds(spark, sample_dir), NOW)
    plan = plan_of(intake.select_valid(validated_df))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract") == plan_of(validated_df).count("regexp_extract")


@pytest.mark.parametrize(
    ("name", "bags"),
    [
        ("revalidate_store", 3),
        ("store_rule_violations", 3),
        ("audit_stored_payloads", 1),
        ("decode_card_payloads", 1),
        ("payload_key_drift", 1),
        ("failure_code_mapping", 1),
        ("new_vocabulary_values", 1),
        ("halal_spend_by_customer", 1),
    ],
)
def test_each_json_column_is_parsed_once(spark, sample_dir, name, bags):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("from_json") == bags


def test_duplicate_events_are_partially_aggregated_before_shuffle(store):
    assert re.search(
        r"Exchange.*partial_min", plan_of(latest_per_event(store.read())), re.DOTALL
    )


def test_get_open_authorizations_scans_twice_and_aggregates_replays_before_shuffle(
    store,
):
    plan = plan_of(lifecycle.open_authorizations(store.read()))
    assert re.search(
        r"Exchange hashpartitioning\(initiated_at.*\n.*partial_count", plan
    )
    assert plan.count("FileScan") == 2


def test_snapshot_scans_store_at_most_six_times(spark, store, monkeypatch):
    plans = []
    monkeypatch.setattr(
        publish,
        "write_tables",
        lambda tables, _: plans.extend(map(plan_of, tables.values())),
    )
    publish.publish_snapshot(
        store.read(),
        make_quarantine_df(spark, record()),
        "unused",
        DashboardFilter(),
        NOW,
    )
    rollup_scans = 1
    assert sum(plan.count(store.path) for plan in plans) + rollup_scans == 6


def test_deduplicate_ranks_only_rows_with_duplicate_ids(
    spark, store, tmp_path_factory, monkeypatch
):
    plans = []
    target = EventStore(spark, str(tmp_path_factory.mktemp("target")))
    monkeypatch.setattr(target, "replace", lambda df: plans.append(plan_of(df)))
    maintenance.deduplicate(store, target)
    assert re.search(r"Union.*LeftAnti.*partial_min.*LeftSemi", plans[0], re.DOTALL)


def test_upsert_shuffles_full_rows_only_for_matching_ids(
    spark, settings, store, monkeypatch
):
    def make_large_events(*ids):
        return events(
            spark,
            *(
                event(event_id=str(n), raw_payload=f'{{"memo": "{n:05000}"}}')
                for n in ids
            ),
        )

    def materialize_with_metrics(df, path=None):
        df.collect()
        shuffle_sizes.append(shuffled_bytes(df._jdf.queryExecution().executedPlan()))
        return materialize(df, path)

    shuffle_sizes = []
    settings(NO_BROADCAST_CONF)
    store.replace(make_large_events(*range(500)))
    for module in ("paycanon.plans.ingest", "paycanon.sources.store"):
        monkeypatch.setattr(f"{module}.materialize", materialize_with_metrics)
    ingest.upsert_events(store, make_large_events(*range(495, 1000), 499, 999))
    assert collect_sorted_values(store.read(), "event_id") == sorted(
        map(str, range(1000))
    )
    assert 0 < sum(shuffle_sizes) < 1000 * 5000 / 10


@pytest.mark.parametrize("words", [1, 8])
def test_upsert_is_correct_when_id_filter_is_saturated(
    spark, store, monkeypatch, words
):
    monkeypatch.setattr(relational, "_SIEVE_WORDS", words)
    stored_rows = [event(event_id=f"{n:03}") for n in range(600)]
    unchanged_rows = [event(event_id=None), *stored_rows[:200]]
    replayed_rows = stored_rows[200:400]
    stale_rows = [
        event("2026-04-19 08:00", event_id=event_id)
        for event_id in (None, *map(str, range(500, 700)))
    ]
    latest_rows = [
        event("2026-04-21 08:00", event_id=event_id)
        for event_id in (None, *map(str, range(400, 800)))
    ]
    store.replace(events(spark, *stored_rows, *unchanged_rows))
    actions_df = ingest.upsert_events(
        store, events(spark, *replayed_rows, *stale_rows, *latest_rows)
    )
    assert_same_rows(
        collect_rows(store.read()),
        [*stored_rows[:200], *unchanged_rows, *replayed_rows, *latest_rows],
    )
    assert collect_sorted_values(actions_df, "event_id", "action") == [
        *((str(n), "updated" if n < 600 else "inserted") for n in range(200, 800)),
        (None, "inserted"),
    ]


def test_events_are_written_with_zstd_unless_session_sets_codec(
    spark, settings, store, tmp_path
):
    def read_codecs():
        return [
            pq.read_metadata(path).row_group(0).column(0).compression
            for path in tmp_path.rglob("*.parquet")
        ]

    assert read_codecs() == ["ZSTD"]
    assert spark.conf.get("spark.sql.parquet.compression.codec", None) is None
    settings({"spark.sql.parquet.compression.codec": "snappy"})
    store.replace(events(spark, event()))
    assert read_codecs() == ["SNAPPY"]


def test_skewed_join_key_is_split_across_tasks(spark, settings):
    settings(NO_BROADCAST_CONF | TINY_PARTITIONS_CONF)
    skewed_df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "id"
    )
    min_ids_df = skewed_df.groupBy("key").agg(F.min("id").alias("first"))
    result_df = (
        skew_aware_join(skewed_df, min_ids_df, ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") - col("first")).alias("gap"))
    )
    hot_key_df = result_df.filter("gap > 0")
    assert hot_key_df.collect() == [("0", sum(range(0, 150_000, 3)))]
    assert "skew=true" in plan_of(hot_key_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, store):
    settings(TINY_PARTITIONS_CONF)
    ids_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS event_id"
    )
    store.replace(
        ids_df.withColumns({"event_date": lit(TODAY), "payment_type": lit("card")}).to(
            store.schema
        )
    )
    assert store.files().count() > 1
    assert store.read().count() == 20_000


def test_revaluation_uses_equi_join_with_or_without_broadcast(
    spark, settings, sample_dir
):
    def revalue_events():
        return fx.revalue(
            inputs.events(spark, sample_dir), inputs.fx_quotes(spark, sample_dir)
        )

    broadcast_join_df = revalue_events()
    assert "BroadcastHashJoin" in plan_of(
        broadcast_join_df
    ) and "hashpartitioning" not in plan_of(broadcast_join_df)
    expected = collect_rows(broadcast_join_df)

    settings(NO_BROADCAST_CONF)
    sort_merge_join_df = revalue_events()
    assert "SortMergeJoin" in plan_of(sort_merge_join_df)
    assert_same_rows(collect_rows(sort_merge_join_df), expected)
