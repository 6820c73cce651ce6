"""Queries that validate squad feeds and convert them to canonical events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.operators import intake, payloads
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import VETTED_FEEDS_SQL
from paycanon.sources.quarantine import add_runs, read_quarantine
from paycanon.sources.scratch import work_folder

_BUSINESS_COLUMNS = (
    "source_event_id",
    "event_type",
    "status",
    "status_reason",
    "amount_minor",
    "currency",
    "customer_id",
    "counterparty_id",
    "counterparty_name",
    "initiated_at",
    "completed_at",
)

_ENVELOPE_COLUMNS = (
    "event_id",
    "schema_version",
    "source_squad",
    "source_event_id",
    "correlation_id",
    "idempotency_key",
    "payment_type",
    "event_type",
    "counterparty_type",
    "amount_minor",
    "currency",
    "amount_usd_minor",
    "fx_rate",
    "fx_timestamp",
    "event_timestamp",
    "event_date",
    "ingested_at",
    "pipeline_version",
)


def _load_validated_feeds(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    return intake.validate_feeds(inputs.feeds(spark, data_dir), run_time)


def _load_adapted_events(spark: SparkSession, data_dir: str, squad: str) -> DataFrame:
    validated = intake.validate_feeds(
        [(squad, inputs.feed(spark, data_dir, squad))], inputs.RUN_TIME
    )
    return intake.select_valid(validated).selectExpr(*_BUSINESS_COLUMNS)


_ADAPTED_SQL = (
    f"WITH {VETTED_FEEDS_SQL} SELECT {', '.join(_BUSINESS_COLUMNS)} FROM accepted"
)


def adapt_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid card rows to authorization, capture and reversal events with readable decline reasons."""
    return _load_adapted_events(spark, data_dir, "cards")


ADAPT_CARDS_SQL = f"{_ADAPTED_SQL} WHERE source_squad = 'cards'"


def adapt_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid transfer rows to events, splitting currency from amount and normalizing timestamps to UTC."""
    return _load_adapted_events(spark, data_dir, "transfers")


ADAPT_TRANSFERS_SQL = f"{_ADAPTED_SQL} WHERE source_squad = 'transfers'"


def adapt_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert valid bill rows to scheduled, paid and failed events."""
    return _load_adapted_events(spark, data_dir, "bill_payments")


ADAPT_BILLS_SQL = f"{_ADAPTED_SQL} WHERE source_squad = 'bill_payments'"


def canonical_envelope(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Return the envelope columns common to all squads' valid events: IDs, USD amounts, versions and timestamps."""
    return intake.select_valid(
        _load_validated_feeds(spark, data_dir, run_time)
    ).selectExpr(*_ENVELOPE_COLUMNS)


CANONICAL_ENVELOPE_SQL = (
    f"WITH {VETTED_FEEDS_SQL} SELECT {', '.join(_ENVELOPE_COLUMNS)} FROM accepted"
)


def canonical_json_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the three JSON columns of valid events into key-value rows, to show that the adapters lose no data."""
    return payloads.explode_json_columns(
        intake.select_valid(_load_validated_feeds(spark, data_dir))
    )


CANONICAL_JSON_BAGS_SQL = f"""
WITH {VETTED_FEEDS_SQL},
fields AS (SELECT source_squad, source_event_id, event_type, body, unnest(json_keys(body)) AS field FROM accepted)
SELECT source_squad, source_event_id, event_type,
    unnest(CASE
        WHEN field IN ('mcc', 'biller_category') THEN ['raw_payload', 'counterparty_metadata']
        WHEN field IN ('card_last4', 'transfer_type', 'from_account', 'memo', 'funding_source',
                       'account_at_biller_last4') THEN ['raw_payload', 'payment_method_details']
        ELSE ['raw_payload'] END) AS bag,
    field, nullif(body ->> field, '') AS field_value
FROM fields
"""


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine feed rows that fail validation and return the written records."""
    quarantine_dir = work_folder(spark, "quarantine")
    add_runs(
        intake.select_rejected(_load_validated_feeds(spark, data_dir)), quarantine_dir
    )
    return read_quarantine(spark, quarantine_dir).select(
        "squad", "source_event_id", "error_kind", "bad_fields", "error_text", "raw_json"
    )


# Omits the error message and raw JSON, whose wording and whitespace are implementation-specific.
FEED_ROW_FAULTS_SQL = f"""
WITH {VETTED_FEEDS_SQL}
SELECT source_squad AS squad, source_event_id, error_kind, bad_fields FROM vetted WHERE error_kind IS NOT NULL
"""


def feed_counts_by_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion and return the valid and quarantined row counts per squad."""
    return intake.count_by_squad(_load_validated_feeds(spark, data_dir))


FEED_COUNTS_BY_SQUAD_SQL = f"""
WITH {VETTED_FEEDS_SQL}
SELECT source_squad AS squad, count(*) - count(error_kind) AS valid, count(error_kind) AS quarantined
FROM vetted GROUP BY source_squad
"""
