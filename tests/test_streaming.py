"""Tests for streaming jobs across stops, restarts and replays of already written micro-batches."""

from __future__ import annotations

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paycanon.errors import JobError
from paycanon.plans.ingest import IngestPaths, ingest
from paycanon.queries import streams
from paycanon.schema import CHANGE_MESSAGE, STORED_EVENT
from paycanon.sources.quarantine import read_quarantine
from paycanon.sources.store import EventStore
from paycanon.streaming import change_views, event_views, runtime
from paycanon.streaming.feed_ingest import FeedIngest
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    NOW,
    bill,
    card,
    change,
    event,
    events,
    make_df,
    collect_rows,
    collect_sorted_values,
    write_csv,
    write_exports,
    write_parquet,
)
from tests.comparison import assert_same_rows, run_duckdb_query


def crash_before_commit(start_job) -> None:
    """Run a job and fail it after its first micro-batch is written but before Spark commits it to the checkpoint."""
    original_start = runtime.start

    def start_failing_query(stream, write_batch, *args):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_start(stream, write_and_crash, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(runtime, "start", start_failing_query)
        start_job().awaitTermination()


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=200, seed=2)


EVENT_SOURCE = ("payment_events", STORED_EVENT, runtime.stream_events)
CDC_SOURCE = ("squad_changes", CHANGE_MESSAGE, runtime.stream_changes)
VIEW_CASES = {
    event_views.DailyVolume: (*EVENT_SOURCE, streams.STREAM_DAILY_VOLUME_SQL),
    event_views.FailureWindows: (*EVENT_SOURCE, streams.STREAM_FAILURE_WINDOWS_SQL),
    event_views.CaptureMatches: (*EVENT_SOURCE, streams.STREAM_AUTH_CAPTURE_MATCH_SQL),
    event_views.PaymentStatus: (*EVENT_SOURCE, streams.STREAM_PAYMENT_STATUS_SQL),
    event_views.Customer360: (*EVENT_SOURCE, streams.STREAM_CUSTOMER_360_SQL),
    change_views.SquadMirror: (*CDC_SOURCE, streams.APPLY_SQUAD_CHANGES_SQL),
    change_views.ChangeEvents: (*CDC_SOURCE, streams.STREAM_CHANGES_TO_EVENTS_SQL),
    change_views.QuarantineAlerts: (*CDC_SOURCE, streams.STREAM_QUARANTINE_ALERTS_SQL),
}


@pytest.mark.parametrize("view", VIEW_CASES)
def test_view_matches_reference_query_after_restart_and_crash(
    spark, tmp_path, awkward_dir, view
):
    table, schema, read_stream, reference_sql = VIEW_CASES[view]
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
    view_dir = str(tmp_path / "view")
    input_dir = tmp_path / "arrivals"

    def write_input_and_start(part: int):
        write_parquet(input_dir / f"{part}.parquet", schema, rows[part::3])
        return view(spark, view_dir).start(read_stream(spark, str(input_dir)))

    write_input_and_start(2).awaitTermination()
    crash_before_commit(lambda: write_input_and_start(1))
    write_input_and_start(0).awaitTermination()

    expected = run_duckdb_query(awkward_dir, reference_sql)
    assert_same_rows(
        collect_rows(view(spark, view_dir).read().select(*expected[0])), expected
    )


def test_running_totals_are_correct_after_compaction(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    for batch_id in range(18):
        replayed_and_new = [event(), event(event_id=f"N{batch_id}")]
        write_parquet(
            tmp_path / "arrivals" / f"{batch_id}.parquet",
            STORED_EVENT,
            replayed_and_new,
        )
    view = event_views.DailyVolume(spark, str(tmp_path / "view"))
    view.start(
        runtime.stream_events(spark, str(tmp_path / "arrivals"), files_per_batch=1)
    ).awaitTermination()
    assert collect_sorted_values(view.read(), "event_count", "gross_volume_usd") == [
        (19, 190.0)
    ]
    assert len(view.table.superseded()) == 16


def test_stale_message_does_not_undo_delete(spark, tmp_path):
    mirror = change_views.SquadMirror(spark, str(tmp_path))
    batches = [
        (change(2, "b"), ["b"]),
        (change(3, None, op="d"), []),
        (change(1, "a"), []),
        (change(4, "c"), ["c"]),
    ]
    for batch_id, (message, expected) in enumerate(batches):
        mirror.apply(make_df(spark, CHANGE_MESSAGE, [message]), batch_id)
        assert collect_sorted_values(mirror.read(), "row_json") == expected


def run_cdc_stream(spark, view, input_dir: Path, *messages: dict) -> None:
    write_parquet(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
        CHANGE_MESSAGE,
        messages,
    )
    view.start(runtime.stream_changes(spark, str(input_dir))).awaitTermination()


def test_existing_view_fails_to_start_without_checkpoint(spark, tmp_path):
    mirror = change_views.SquadMirror(spark, str(tmp_path / "view"))
    mirror.apply(make_df(spark, CHANGE_MESSAGE, [change(1, "a")]), 0)
    with pytest.raises(JobError, match="no checkpoint"):
        run_cdc_stream(spark, mirror, tmp_path / "arrivals", change(2, "b"))


def test_invalid_message_is_quarantined_once(spark, tmp_path):
    view = change_views.ChangeEvents(spark, str(tmp_path / "view"))
    messages = [
        change(1, "{"),
        change(2, json.dumps(card()), squad="loans"),
        change(3, "{}"),
        change(4, None, op="d"),
    ]
    for _ in range(2):
        run_cdc_stream(spark, view, tmp_path / "arrivals", *messages, *messages)
    quarantined = collect_sorted_values(
        view.quarantine.read(), "change_id", "error_kind"
    )
    assert quarantined == [(1, "unreadable"), (2, "unknown_squad"), (3, "parse")]


def test_alert_is_cleared_when_quarantine_rate_drops(spark, tmp_path):
    view = change_views.QuarantineAlerts(spark, str(tmp_path / "view"))
    valid_messages = [
        change(change_id, json.dumps(card())) for change_id in range(1, 51)
    ]
    run_cdc_stream(
        spark, view, tmp_path / "arrivals", change(0, "{"), *valid_messages[:49]
    )
    assert collect_sorted_values(view.read(), "quarantine_rate_pct", "level") == [
        (2.0, "warn")
    ]
    run_cdc_stream(
        spark, view, tmp_path / "arrivals", change(0, "{"), valid_messages[49]
    )
    assert view.read().count() == 0


def test_streaming_ingest_writes_rows_exactly_once(spark, tmp_path):
    paths = IngestPaths.under(str(tmp_path))
    feeds_dir = tmp_path / "feeds"

    def make_job() -> FeedIngest:
        return FeedIngest(spark, paths, str(tmp_path / "state"))

    invalid_row = card(status="VOID")
    write_exports(
        feeds_dir,
        [card(txn_id="A"), card(txn_id="A"), invalid_row, invalid_row],
        name="1.csv",
    )
    make_job().start().awaitTermination()

    redated_duplicate = card(txn_id="A", captured_ts="2026-04-25T08:00:00Z")
    write_exports(
        feeds_dir, [redated_duplicate, card(txn_id="B"), invalid_row], name="2.csv"
    )
    crash_before_commit(make_job().start)

    write_exports(
        feeds_dir,
        [card(txn_id="B")],
        bills=[bill(id="C", executed_at="1999-01-01T00:00Z")],
        name="3.csv",
    )
    os.utime(feeds_dir / "bill_payments" / "3.csv", (0, 1))
    make_job().start().awaitTermination()

    assert collect_sorted_values(make_job().store.read(), "source_event_id") == [
        "A",
        "B",
        "C",
    ]
    assert (
        read_quarantine(spark, paths.quarantine).filter("run_ts IS NOT NULL").count()
        == 3
    )
    assert collect_sorted_values(
        make_job().counts.read(), "batch", "squad", "valid", "quarantined"
    ) == [
        (0, "cards", 2, 2),
        (1, "cards", 2, 1),
        (2, "bill_payments", 1, 0),
        (2, "cards", 1, 0),
    ]


def test_streaming_ingest_deduplicates_against_batch_loaded_store(spark, tmp_path):
    paths = IngestPaths.under(str(tmp_path))
    write_exports(tmp_path / "feeds", [card(txn_id="A"), card(txn_id="B")])
    ingest(spark, paths, NOW)

    job = FeedIngest(spark, paths, str(tmp_path / "state"))
    for filename, txn_ids in (("export.csv", "AC"), ("later.csv", "BD")):
        rows = [
            card(txn_id=txn_id, captured_ts="2026-04-25T08:00:00Z")
            for txn_id in txn_ids
        ]
        write_csv(tmp_path / "feeds" / "cards" / filename, *rows, encoding="utf-8-sig")
        job.start().awaitTermination()
    assert collect_sorted_values(job.store.read(), "source_event_id") == [
        "A",
        "B",
        "C",
        "D",
    ]


def test_running_view_processes_appends_to_initially_empty_store(spark, tmp_path):
    (tmp_path / "store").mkdir()
    store = EventStore(spark, str(tmp_path / "store"))
    view = event_views.DailyVolume(spark, str(tmp_path / "view"))
    query = view.start(
        runtime.stream_events(spark, store.path), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        store.append(events(spark, event(), event(payment_type="")))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_values(view.read(), "payment_type", "gross_volume_usd") == [
        ("", 10.0),
        ("card", 10.0),
    ]


def test_streaming_ingest_started_on_empty_dirs_matches_batch_ingest(spark, tmp_path):
    feeds_dir = tmp_path / "feeds"
    paths = IngestPaths.under(str(tmp_path))
    for squad in ("cards", "transfers", "bill_payments"):
        (feeds_dir / squad).mkdir(parents=True)

    def run_streaming_ingest() -> None:
        FeedIngest(
            spark, paths, str(tmp_path / "state"), NOW
        ).start().awaitTermination()

    run_streaming_ingest()
    write_exports(feeds_dir, [card(txn_id="normal")])
    write_csv(feeds_dir / "cards" / "unnamed.csv", {"": "7"} | card(txn_id="unnamed"))
    run_streaming_ingest()
    write_csv(
        feeds_dir / "cards" / "reordered.csv",
        dict(reversed(({"": "8"} | card(txn_id="reordered")).items())),
    )
    write_csv(
        feeds_dir / "cards" / "extended.csv", card(txn_id="extended", channel="pos")
    )
    run_streaming_ingest()

    batch_paths = IngestPaths(
        paths.feeds, str(tmp_path / "batch store"), str(tmp_path / "batch quarantine")
    )
    assert ingest(spark, batch_paths, NOW)["cards"] == (4, 0)
    expected = collect_sorted_values(EventStore(spark, batch_paths.store).read(), "*")

    write_csv(feeds_dir / "cards" / "foreign.csv", bill(), bill())
    run_streaming_ingest()
    assert collect_sorted_values(EventStore(spark, paths.store).read(), "*") == expected
    assert collect_sorted_values(
        read_quarantine(spark, paths.quarantine), "error_kind"
    ) == ["header", "header"]
