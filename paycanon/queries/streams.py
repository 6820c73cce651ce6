"""Queries that replay a table through a streaming job in several micro-batches and run it to completion."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paycanon.adapters import SQUADS
from paycanon.plans.ingest import IngestPaths
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import (
    STATUS_ORDER_SQL,
    VETTED_FEEDS_SQL,
    build_customer_view_sql,
    build_validation_ctes,
)
from paycanon.schema import CHANGE_MESSAGE, STORED_EVENT
from paycanon.session import run_concurrently
from paycanon.sources.feeds import write_feed
from paycanon.sources.filesystem import list_files
from paycanon.sources.scratch import temporary_folder, work_folder
from paycanon.sources.tables import PARQUET_OPTIONS, read_table
from paycanon.streaming import change_views, event_views
from paycanon.streaming.feed_ingest import FeedIngest
from paycanon.streaming.runtime import stream_changes, stream_events
from paycanon.streaming.views import StreamingView

BATCHES = 3
_MAX_ROWS_PER_FILE = 100_000
_ALL_FILES = 2**31 - 1

# Assigns a feed row to a delivery batch by string comparison on its raw payment start time.
_DELIVERY = (
    "CASE WHEN {0} >= '2026-04-18' THEN 2 WHEN {0} >= '2026-04-08' THEN 1 ELSE 0 END"
)


def _rows_per_file(rows: DataFrame) -> int:
    """Return a row limit that yields one file per batch, capped so large batches can be read in parallel."""
    return min(ceil(rows.count() / BATCHES), _MAX_ROWS_PER_FILE)


def _files_per_batch(spark: SparkSession, folder: str) -> int:
    return max(ceil(list_files(spark, folder).count() / BATCHES), 1)


@contextmanager
def _split_into_batch_files(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[str]:
    """Yield the table's path if it has at least one file per batch, else a temporary copy split into more files."""
    if list_files(spark, path).count() >= BATCHES:
        yield path
        return
    df = read_table(spark, path, schema)
    with temporary_folder(spark, "replay") as folder:
        df.write.options(
            **PARQUET_OPTIONS, maxRecordsPerFile=_rows_per_file(df)
        ).parquet(f"{folder}/arrivals")
        yield f"{folder}/arrivals"


def _run_event_stream(
    spark: SparkSession, data_dir: str, view: StreamingView
) -> DataFrame:
    with _split_into_batch_files(
        spark, inputs.table_path(data_dir, "payment_events"), STORED_EVENT
    ) as folder:
        view.start(
            stream_events(spark, folder, _files_per_batch(spark, folder))
        ).awaitTermination()
    return view.read()


def _run_change_stream(
    spark: SparkSession, data_dir: str, view: StreamingView
) -> DataFrame:
    with _split_into_batch_files(
        spark, inputs.table_path(data_dir, "squad_changes"), CHANGE_MESSAGE
    ) as folder:
        view.start(
            stream_changes(spark, folder, _files_per_batch(spark, folder))
        ).awaitTermination()
    return view.read()


def stream_ingest_feeds(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Ingest the feeds as CSV file streams, deduplicating replayed events."""

    def stage_feed(squad: str, feeds_dir: str) -> int:
        feed_df = inputs.feed(spark, data_dir, squad)
        write_feed(feed_df, f"{feeds_dir}/{squad}", _rows_per_file(feed_df))
        return _files_per_batch(spark, f"{feeds_dir}/{squad}")

    root = work_folder(spark, "feed-stream")
    with temporary_folder(spark, "feeds") as feeds_dir:
        batch_sizes = run_concurrently(
            spark,
            [partial(stage_feed, squad, feeds_dir) for squad in inputs.FEED_TABLES],
        )
        job = FeedIngest(
            spark,
            replace(IngestPaths.under(root), feeds=feeds_dir),
            f"{root}/state",
            run_time,
        )
        job.start(files_per_batch=max(batch_sizes)).awaitTermination()
    return job.store.read().selectExpr(
        "event_id",
        "source_squad",
        "source_event_id",
        "correlation_id",
        "event_type",
        "status",
        "amount_minor",
        "currency",
        "event_timestamp",
    )


# The stream stores one of these rows per event ID; which one depends on arrival order.
EVENT_VERSIONS_SQL = f"""
WITH {VETTED_FEEDS_SQL}
SELECT DISTINCT event_id, source_squad, source_event_id, correlation_id, event_type, status, amount_minor,
    currency, event_timestamp
FROM accepted
"""


def stream_ingest_batch_counts(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Ingest the feeds in three batches and return the valid and quarantined row counts per batch and squad."""
    feeds = inputs.feeds(spark, data_dir)
    root = work_folder(spark, "feed-stream")
    with temporary_folder(spark, "feeds") as feeds_dir:

        def stage_batch(squad: str, feed_df: DataFrame, batch_index: int) -> bool:
            feed_df = feed_df.filter(
                f"{_DELIVERY.format(SQUADS[squad].parsed['initiated_at'])} = {batch_index}"
            )
            write_feed(feed_df, f"{feeds_dir}/{squad}/delivery-{batch_index}")
            return not feed_df.isEmpty()

        job = FeedIngest(
            spark,
            replace(IngestPaths.under(root), feeds=feeds_dir),
            f"{root}/state",
            run_time,
        )
        for batch_index in range(BATCHES):
            if any(
                run_concurrently(
                    spark, [partial(stage_batch, *feed, batch_index) for feed in feeds]
                )
            ):
                job.start(files_per_batch=_ALL_FILES).awaitTermination()
    return job.counts.read().toDF("batch_no", "squad", "valid_rows", "quarantined_rows")


_START_CELL_SQL = """(raw_payload::JSON ->> CASE source_squad
    WHEN 'cards' THEN 'auth_ts' WHEN 'transfers' THEN 'initiated_at' ELSE 'scheduled_for' END)"""
STREAM_INGEST_BATCH_COUNTS_SQL = f"""
WITH {VETTED_FEEDS_SQL}
SELECT dense_rank() OVER (ORDER BY delivery) - 1 AS batch_no, source_squad AS squad,
    count(*) - count(error_kind) AS valid_rows, count(error_kind) AS quarantined_rows
FROM (SELECT *, {_DELIVERY.format(_START_CELL_SQL)} AS delivery FROM vetted) GROUP BY delivery, source_squad
"""


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily settled volume per payment type, ignoring replayed events."""
    view = event_views.DailyVolume(spark, work_folder(spark, "daily-volume"))
    return _run_event_stream(spark, data_dir, view)


STREAM_DAILY_VOLUME_SQL = """
SELECT event_timestamp::DATE AS event_day, payment_type, count(*) AS event_count,
    sum(amount_usd_minor) / 100 AS gross_volume_usd
FROM (
    SELECT DISTINCT event_id, payment_type, event_timestamp, amount_usd_minor
    FROM payment_events WHERE status = 'settled'
)
GROUP BY ALL
"""


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each squad's failure rate over seven-day windows with a one-day slide, for on-call monitoring."""
    view = event_views.FailureWindows(spark, work_folder(spark, "failure-windows"))
    return _run_event_stream(spark, data_dir, view)


STREAM_FAILURE_WINDOWS_SQL = """
SELECT first_day::TIMESTAMPTZ AS window_start, (first_day + 7)::TIMESTAMPTZ AS window_end, source_squad,
    count(*) AS total_events, count(*) FILTER (status = 'failed') AS failures,
    100 * failures / total_events AS failure_rate_pct
FROM (SELECT source_squad, status, event_timestamp::DATE - unnest(range(7))::INT AS first_day FROM payment_events)
GROUP BY first_day, source_squad
"""


def stream_auth_capture_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming card authorizations to their captures, regardless of arrival order."""
    view = event_views.CaptureMatches(spark, work_folder(spark, "capture-matches"))
    return _run_event_stream(spark, data_dir, view)


STREAM_AUTH_CAPTURE_MATCH_SQL = """
SELECT correlation_id,
    min(event_timestamp) FILTER (event_type = 'card_auth' AND status = 'authorized') AS authorized_at,
    min(event_timestamp) FILTER (event_type = 'card_capture') AS captured_at,
    (epoch_us(captured_at) - epoch_us(authorized_at)) / 1e6 AS latency_seconds, captured_at IS NULL AS is_open
FROM payment_events WHERE payment_type = 'card' GROUP BY correlation_id HAVING authorized_at IS NOT NULL
"""


def stream_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a lookup table of each payment's current status, handling out-of-order events."""
    view = event_views.PaymentStatus(spark, work_folder(spark, "payment-status"))
    return _run_event_stream(spark, data_dir, view)


STREAM_PAYMENT_STATUS_SQL = f"""
SELECT DISTINCT ON (source_squad, correlation_id)
    source_squad, correlation_id, status, amount_minor, event_timestamp, ingested_at
FROM payment_events WHERE status IN {STATUS_ORDER_SQL}
ORDER BY list_position({STATUS_ORDER_SQL}, status) DESC, ingested_at DESC, event_timestamp DESC, amount_minor DESC
"""


def stream_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the cross-product customer view without recomputing history."""
    view = event_views.Customer360(spark, work_folder(spark, "customer-360"))
    return _run_event_stream(spark, data_dir, view)


STREAM_CUSTOMER_360_SQL = build_customer_view_sql("payment_events")


def apply_squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the squads' databases by applying their CDC log as upserts and deletes."""
    view = change_views.SquadMirror(spark, work_folder(spark, "mirror"))
    return _run_change_stream(spark, data_dir, view)


APPLY_SQUAD_CHANGES_SQL = """
SELECT squad, source_key, change_id, changed_at, row_json
FROM (SELECT DISTINCT ON (squad, source_key) * FROM squad_changes ORDER BY change_id DESC) WHERE op <> 'd'
"""

_VETTED_CHANGES_SQL = build_validation_ctes(
    """SELECT DISTINCT squad AS source_squad, row_json AS raw_payload, change_id, changed_at
    FROM squad_changes WHERE op <> 'd'"""
)


def stream_changes_to_events(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Convert the squads' CDC stream to canonical events, keeping the latest version of each event."""
    view = change_views.ChangeEvents(
        spark, work_folder(spark, "change-events"), run_time
    )
    return _run_change_stream(spark, data_dir, view).selectExpr(
        "event_id",
        "source_squad",
        "source_event_id",
        "event_type",
        "status",
        "amount_minor",
        "currency",
        "amount_usd_minor",
        "event_timestamp",
        "change_id",
    )


STREAM_CHANGES_TO_EVENTS_SQL = f"""
WITH {_VETTED_CHANGES_SQL}
SELECT DISTINCT ON (event_id) event_id, source_squad, source_event_id, event_type, status, amount_minor, currency,
    amount_usd_minor, event_timestamp, change_id
FROM accepted ORDER BY change_id DESC
"""


def stream_quarantine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each hour in which a squad's CDC stream reaches the quarantine rate threshold."""
    view = change_views.QuarantineAlerts(spark, work_folder(spark, "quarantine-alerts"))
    return _run_change_stream(spark, data_dir, view)


STREAM_QUARANTINE_ALERTS_SQL = f"""
WITH {_VETTED_CHANGES_SQL}
SELECT source_squad AS squad, date_trunc('hour', changed_at) AS hour_start, count(*) AS messages,
    count(error_kind) AS rejected, 100 * rejected / messages AS quarantine_rate_pct,
    if(quarantine_rate_pct >= 5, 'crit', 'warn') AS level
FROM vetted GROUP BY source_squad, hour_start HAVING quarantine_rate_pct >= 2
"""
