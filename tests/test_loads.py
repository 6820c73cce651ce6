"""Tests for ingest, backfill, merge and store maintenance, verified against the resulting files on disk."""

from __future__ import annotations

import json
import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest

from paycanon.adapters import SQUADS
from paycanon.adapters.wallet import WALLET
from paycanon.errors import FeedError, IntegrityError
from paycanon.plans import maintenance
from paycanon.plans.daily import run_daily_pipeline, start_monitoring
from paycanon.plans.ingest import IngestPaths, backfill, ingest, merge, upsert_events
from paycanon.plans.replica import sync_replica
from paycanon.sources.quarantine import (
    add_runs,
    read_quarantine,
    read_run_counts,
    list_run_names,
)
from paycanon.sources.store import EventStore
from paycanon.sources.tables import PartitionedTable
from tests.builders import (
    NOW,
    bill,
    card,
    event,
    events,
    snapshot_files,
    record,
    make_quarantine_df,
    collect_rows,
    transfer,
    utc,
    collect_sorted_values,
    write_csv,
    write_exports,
)

NEXT_RUN_TIME = NOW + timedelta(hours=1)


@pytest.fixture
def folders(tmp_path) -> IngestPaths:
    return IngestPaths.under(str(tmp_path))


@pytest.fixture
def exports(folders) -> Path:
    return Path(folders.feeds)


@pytest.fixture
def store(spark, folders) -> EventStore:
    return EventStore(spark, folders.store)


def make_captured_card(txn_id: str, day: int, **overrides) -> dict:
    return card(txn_id=txn_id, captured_ts=f"2026-04-{day}T09:00:00Z", **overrides)


def power_cut(*_, **__):
    raise KeyboardInterrupt


def test_every_row_is_stored_or_quarantined(spark, folders, exports, store):
    write_exports(exports, [card(), card(), card(status="VOID")], [transfer()])
    assert ingest(spark, folders, NOW) == {
        "cards": (2, 1),
        "transfers": (1, 0),
        "bill_payments": (0, 0),
    }
    assert maintenance.revalidate(store).first() == (3, 0)
    assert sorted(
        path.name for path in Path(store.path).glob("event_date=2026-04-20/*")
    ) == [
        "payment_type=card",
        "payment_type=transfer",
    ]
    (rejected,) = collect_rows(read_quarantine(spark, folders.quarantine))
    assert (rejected["run_ts"], json.loads(rejected["raw_json"])) == (
        NOW,
        card(status="VOID"),
    )


def test_second_ingest_overwrites_entire_store(spark, folders, exports, store):
    write_exports(exports, [make_captured_card("old", 21)], [transfer()])
    ingest(spark, folders, NOW)
    write_exports(exports, [make_captured_card("new", 22)])
    ingest(spark, folders, NEXT_RUN_TIME)
    assert collect_sorted_values(store.read(), "source_event_id", "ingested_at") == [
        ("new", NEXT_RUN_TIME)
    ]
    assert len(list(Path(store.path).rglob("*.parquet"))) == 1


@pytest.mark.parametrize(
    ("step", "survivor"),
    [("_mark_ready", "old"), ("_write", "new"), ("_vacate", "new")],
)
def test_interrupted_replace_recovers_to_consistent_state(
    spark, store, monkeypatch, step, survivor
):
    store.replace(
        events(spark, event(event_id="old"), event("2026-04-19 08:00", event_id="old"))
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(EventStore, step, power_cut)
        store.replace(
            events(
                spark, event(event_id="new"), event("2026-04-21 08:00", event_id="new")
            )
        )
    store.recover()
    assert collect_sorted_values(store.read(), "event_id") == [survivor] * 2


def test_interrupted_initial_load_recovers_to_empty_store(spark, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(EventStore, "_mark_applied", power_cut)
        store.replace(events(spark, event()))
    store.recover()
    assert not store.has_rows()


def test_clean_rerun_records_counts_and_clears_its_quarantined_rows(
    spark, folders, exports
):
    write_exports(exports, [card(), card(status="VOID")])
    for run_time in (NOW, NEXT_RUN_TIME):
        ingest(spark, folders, run_time)
    write_exports(exports, [card(), card()])
    ingest(spark, folders, NEXT_RUN_TIME)
    assert collect_sorted_values(
        read_quarantine(spark, folders.quarantine), "run_ts"
    ) == [NOW]
    assert read_quarantine(spark, folders.quarantine, latest_only=True).isEmpty()
    counts = [
        read_run_counts(spark, folders.quarantine, name)["cards"]
        for name in list_run_names(spark, folders.quarantine)
    ]
    assert counts == [{"valid": 1, "quarantined": 1}, {"valid": 2, "quarantined": 0}]


def test_ingest_and_merge_handle_extreme_timestamps(spark, folders, exports, store):
    timestamps = (
        "0001-01-01T00:00+04:00",
        "1582-10-10T00:00Z",
        "9999-12-31T23:59-05:00",
    )
    write_exports(exports, [card(txn_id=ts, captured_ts=ts) for ts in timestamps])
    ingest(spark, folders, NOW)
    merge(spark, folders, NEXT_RUN_TIME)
    assert collect_sorted_values(store.read(), "source_event_id", "ingested_at") == [
        (ts, NEXT_RUN_TIME) for ts in timestamps
    ]


def test_nothing_is_written_if_feed_or_required_column_is_missing(
    spark, tmp_path, folders, exports
):
    write_csv(exports / "cards.csv", card(), card(status="VOID"))
    write_csv(exports / "transfers.csv", transfer())
    with pytest.raises(FeedError, match="bill_payments"):
        run_daily_pipeline(spark, folders, str(tmp_path / "marts"), NOW)
    write_csv(
        exports / "bill_payments.csv",
        {name: value for name, value in bill().items() if name != "amount"},
    )
    with pytest.raises(FeedError, match="amount"):
        run_daily_pipeline(spark, folders, str(tmp_path / "marts"), NOW)
    assert list(tmp_path.iterdir()) == [exports]


def test_monitoring_ingests_only_when_store_is_empty(spark, folders, exports):
    Path(folders.store).mkdir()
    write_exports(exports, [card()])
    assert collect_sorted_values(
        start_monitoring(spark, folders, NOW), "events", "health"
    ) == [(1, "ok")]
    write_exports(exports, [card(), card(status="VOID")])
    assert collect_sorted_values(
        start_monitoring(spark, folders, NEXT_RUN_TIME), "events", "health"
    ) == [(1, "ok")]


def test_new_squad_requires_only_an_adapter(spark, folders, exports, store):
    wallet_row = {
        "operation_id": "W-1",
        "holder_id": "CUST-1",
        "peer_wallet": "wallet-9",
        "value_minor": "1000",
        "currency": "GBP",
        "outcome": "done",
        "created_ms": str(int(NOW.timestamp()) * 1000),
    }
    write_exports(exports, [card()])
    write_csv(exports / "wallet.csv", wallet_row, wallet_row | {"created_ms": "9" * 19})
    squads_with_wallet = SQUADS.register(WALLET)

    assert ingest(spark, folders, NOW, squads_with_wallet)["wallet"] == (1, 1)
    wallet_df = store.read_partitions({("2026-04-27", "wallet")})
    assert collect_sorted_values(
        wallet_df, "status", "amount_usd_minor", "event_timestamp"
    ) == [("settled", 1270, NOW)]
    assert maintenance.revalidate(store, squads_with_wallet).first() == (2, 0)
    assert maintenance.revalidate(store).first() == (1, 1)


def test_backfill_overwrites_only_in_range_partitions_with_incoming_events(
    spark, folders, exports, store
):
    write_exports(exports, [make_captured_card("old", day) for day in (21, 22, 23)])
    ingest(spark, folders, NOW)
    unaffected_files = snapshot_files(
        f"{store.path}/event_date=2026-04-22"
    ) | snapshot_files(f"{store.path}/event_date=2026-04-23")

    write_exports(
        exports, [make_captured_card("new", 21), make_captured_card("new", 23)]
    )
    for _ in range(2):
        assert backfill(
            spark, folders, NEXT_RUN_TIME, date(2026, 4, 21), date(2026, 4, 22)
        ) == {("2026-04-21", "card")}
        assert collect_sorted_values(store.read(), "source_event_id") == [
            "new",
            "old",
            "old",
        ]
    assert unaffected_files.items() <= snapshot_files(store.path).items()


def test_merge_moves_corrected_events_and_preserves_other_partitions(
    spark, folders, exports, store
):
    write_exports(
        exports,
        [
            make_captured_card("moved", 21),
            make_captured_card("moved", 22),
            make_captured_card("kept", 22),
            make_captured_card("far", 25),
        ],
    )
    ingest(spark, folders, NOW)
    unaffected_files = snapshot_files(f"{store.path}/event_date=2026-04-25")

    corrections = [
        make_captured_card("moved", 23, auth_amount_usd=amount) for amount in ("9", "7")
    ]
    write_exports(exports, [*corrections, make_captured_card("new", 22)])
    assert collect_sorted_values(merge(spark, folders, NEXT_RUN_TIME), "action") == [
        "inserted",
        "updated",
    ]
    merged = collect_sorted_values(
        store.read(), "source_event_id", "event_date", "amount_minor", "ingested_at"
    )
    assert merged == [
        ("far", date(2026, 4, 25), 2050, NOW),
        ("kept", date(2026, 4, 22), 2050, NOW),
        ("moved", date(2026, 4, 23), 900, NEXT_RUN_TIME),
        ("new", date(2026, 4, 22), 2050, NEXT_RUN_TIME),
    ]
    assert snapshot_files(f"{store.path}/event_date=2026-04-25") == unaffected_files

    all_files = snapshot_files(store.path)
    assert collect_sorted_values(merge(spark, folders, NEXT_RUN_TIME), "action") == [
        "updated",
        "updated",
    ]
    assert snapshot_files(store.path) == all_files
    assert (
        collect_sorted_values(
            store.read(), "source_event_id", "event_date", "amount_minor", "ingested_at"
        )
        == merged
    )
    assert snapshot_files(f"{store.path}/_journal") == {}


def test_merge_skips_only_unchanged_events_without_stored_duplicates(spark, store):
    unchanged, duplicated, changed = (
        event(f"2026-04-{day} 08:00", event_id=str(day)) for day in (20, 21, 22)
    )
    store.replace(events(spark, unchanged, duplicated, duplicated, changed))
    unaffected_files = snapshot_files(f"{store.path}/event_date=2026-04-20")
    changed["completed_at"] += timedelta(microseconds=1)
    upsert_events(store, events(spark, unchanged, duplicated, changed))
    assert collect_rows(store.read().orderBy("event_id")) == [
        unchanged,
        duplicated,
        changed,
    ]
    assert snapshot_files(f"{store.path}/event_date=2026-04-20") == unaffected_files


def test_merge_preserves_existing_files_in_insert_only_partitions(spark, store):
    unchanged = event(event_id="kept")
    moved = event("2026-04-21 08:00", event_id="moved")
    store.replace(events(spark, unchanged, moved))
    unaffected_files = snapshot_files(f"{store.path}/event_date=2026-04-20")
    incoming = [event(event_id="moved"), event(event_id="new")]
    upsert_events(store, events(spark, *incoming))
    assert collect_rows(store.read().orderBy("event_id")) == [unchanged, *incoming]
    assert unaffected_files.items() < snapshot_files(store.path).items()


@pytest.mark.parametrize("published", [0, 1, 2])
def test_merge_interrupted_during_append_writes_new_events_exactly_once(
    spark, store, monkeypatch, published
):
    store.replace(events(spark, event(event_id="kept"), event(event_id="kept")))
    original_append = PartitionedTable.append

    def fail_after_partial_append(table, df):
        original_append(table, df.limit(published))
        power_cut()

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(PartitionedTable, "append", fail_after_partial_append)
        upsert_events(
            store,
            events(spark, event(event_id="a"), event("2026-04-21 08:00", event_id="b")),
        )
    store.recover()
    assert collect_sorted_values(store.read(), "event_id") == ["a", "b", "kept", "kept"]


def test_merge_creates_store_if_missing(spark, folders, exports, store):
    write_exports(exports, [card(), card()])
    assert collect_sorted_values(merge(spark, folders, NOW), "action") == ["inserted"]
    assert store.read().count() == 1


def test_merge_interrupted_during_partition_swap_loses_no_data(
    spark, store, monkeypatch
):
    store.replace(events(spark, event(event_id="kept"), event(event_id="corrected")))
    correction_df = events(
        spark, event("2026-04-21 08:00", event_id="corrected", amount_minor=1)
    )

    def fail_after_partition_delete(*_):
        shutil.rmtree(f"{store.path}/event_date=2026-04-20")
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            PartitionedTable, "replace_partitions", fail_after_partition_delete
        )
        upsert_events(store, correction_df)

    upsert_events(store, correction_df)
    assert collect_sorted_values(store.read(), "event_id", "amount_minor") == [
        ("corrected", 1),
        ("kept", 1000),
    ]
    store.replace(events(spark, event(event_id="only")))
    store.recover()
    assert collect_sorted_values(store.read(), "event_id") == ["only"]


def test_deduplicate_keeps_latest_row_intact_and_is_idempotent(spark, tmp_path, store):
    latest = event(
        ingested_at=NEXT_RUN_TIME, amount_minor=1, raw_payload='{"version": 2}'
    )
    store.replace(events(spark, event(), latest, event()))
    first_target, second_target = (
        EventStore(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    assert collect_rows(maintenance.deduplicate(store, first_target)) == [
        latest | {"copies": 3}
    ]
    assert collect_rows(maintenance.deduplicate(first_target, second_target)) == [
        latest | {"copies": 1}
    ]


def test_repartition_changes_only_event_date_and_detects_row_loss(
    spark, tmp_path, store, monkeypatch
):
    evening_event = event("2026-04-20 22:00")
    store.replace(
        events(spark, evening_event, evening_event | {"event_date": date(2026, 4, 21)})
    )
    target = EventStore(spark, str(tmp_path / "refiled"))
    assert collect_sorted_values(
        maintenance.repartition_by_utc_date(store, target), "events", "moved_in"
    ) == [(2, 1)]
    assert collect_rows(target.read()) == [evening_event, evening_event]

    monkeypatch.setattr(
        target, "replace", lambda df: EventStore.replace(target, df.limit(1))
    )
    with pytest.raises(IntegrityError):
        maintenance.repartition_by_utc_date(store, target)


def test_compaction_merges_small_files_and_preserves_rows(spark, store):
    store.append(events(spark, event("2026-04-21 08:00")))
    for _ in range(3):
        store.append(events(spark, event()))
    assert maintenance.compact(store) == {("2026-04-20", "card")}
    assert (store.files().count(), store.read().count()) == (2, 4)
    assert maintenance.compact(store) == set()


def test_compaction_writes_one_file_per_small_partition_regardless_of_advisory_size(
    spark, store, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    for batch in range(3):
        store.append(
            events(spark, *(event(event_id=f"{batch} {n}") for n in range(300)))
        )
    assert maintenance.compact(store, small_bytes=10) == set()
    maintenance.compact(store)
    assert (
        len(list(Path(store.path).rglob("*.parquet"))),
        store.read().distinct().count(),
    ) == (1, 900)


def test_replica_sync_rewrites_only_changed_partitions(
    spark, tmp_path, store, monkeypatch
):
    by_day = {day: event(f"2026-04-{day} 08:00") for day in range(20, 25)}
    replica = EventStore(spark, str(tmp_path / "replica"))
    store.replace(
        events(spark, by_day[20], by_day[21], by_day[22], by_day[22], by_day[23])
    )
    replica.replace(
        events(
            spark,
            by_day[20],
            by_day[22],
            by_day[23] | {"status_reason": ""},
            by_day[24],
        )
    )
    unaffected_files = snapshot_files(store.path) | snapshot_files(
        f"{replica.path}/event_date=2026-04-20"
    )
    with monkeypatch.context() as patch, pytest.raises(IntegrityError):
        patch.setattr(replica, "replace_partitions", lambda *_: None)
        sync_replica(store, replica)

    assert [
        row[1:]
        for row in collect_sorted_values(
            sync_replica(store, replica), "event_date", "action", "rows_before"
        )
    ] == [
        ("unchanged", 1),
        ("added", 0),
        ("replaced", 1),
        ("replaced", 1),
        ("removed", 1),
    ]
    assert collect_sorted_values(replica.read(), "*") == collect_sorted_values(
        store.read(), "*"
    )
    files_after_sync = snapshot_files(tmp_path)
    assert unaffected_files.items() <= files_after_sync.items()
    assert (
        collect_sorted_values(sync_replica(store, replica), "action")
        == ["unchanged"] * 4
    )
    assert snapshot_files(tmp_path) == files_after_sync


def test_quarantine_replay_deduplicates_recovered_rows_and_preserves_earlier_runs(
    spark, folders, store
):
    recoverable = record(run_ts=utc("2026-04-01"), raw_json=json.dumps(card()))
    still_invalid = record(
        run_ts=utc("2026-04-02"), raw_json=json.dumps(card(auth_ts="soon"))
    )
    add_runs(
        make_quarantine_df(spark, recoverable, recoverable, still_invalid),
        folders.quarantine,
    )
    files_before = snapshot_files(folders.quarantine)

    maintenance.replay_quarantine(
        read_quarantine(spark, folders.quarantine), store, folders.quarantine, NOW
    )
    assert maintenance.revalidate(store).first() == (1, 0)
    assert collect_sorted_values(
        read_quarantine(spark, folders.quarantine), "run_ts", "bad_fields"
    )[3:] == [(NOW, "initiated_at")]
    assert files_before.items() <= snapshot_files(folders.quarantine).items()
