"""Validation and maintenance queries for the canonical event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, collect_set, count, lit, unix_date

from paycanon.functions.times import utc_date
from paycanon.operators import duplicates, monitoring, payloads, validation
from paycanon.plans import maintenance
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import (
    STATUS_ORDER_SQL,
    json_object,
    build_validation_ctes,
)
from paycanon.sources.scratch import materialize, work_folder
from paycanon.sources.store import PARTITION_COLUMNS, EventStore
from paycanon.sources.tables import PartitionedTable

# Header columns of the cards squad's export.
CARD_EXPORT_COLUMNS = (
    "txn_id",
    "card_last4",
    "merchant_name",
    "mcc",
    "auth_amount_usd",
    "auth_ts",
    "captured_ts",
    "status",
    "decline_code",
    "customer_ref",
    "currency_code",
)

_FAULTS_SQL = f"""
SELECT event_id, source_squad, list_filter([
    CASE WHEN schema_version <> 'v2' THEN ['schema_version', 'literal_error'] END,
    CASE WHEN source_squad NOT IN ('cards', 'transfers', 'bill_payments')
        THEN ['source_squad', 'literal_error'] END,
    CASE WHEN payment_type NOT IN ('card', 'transfer', 'bill_payment') THEN ['payment_type', 'literal_error'] END,
    CASE WHEN counterparty_type NOT IN ('merchant', 'account', 'biller')
        THEN ['counterparty_type', 'literal_error'] END,
    CASE WHEN status NOT IN {STATUS_ORDER_SQL} THEN ['status', 'literal_error'] END,
    CASE WHEN amount_minor < 0 THEN ['amount_minor', 'greater_than_equal'] END,
    CASE WHEN length(currency) < 3 THEN ['currency', 'string_too_short'] END,
    CASE WHEN length(currency) > 3 THEN ['currency', 'string_too_long'] END,
    CASE WHEN {json_object("counterparty_metadata")} IS NULL THEN ['counterparty_metadata', 'dict_type'] END,
    CASE WHEN {json_object("payment_method_details")} IS NULL THEN ['payment_method_details', 'dict_type'] END,
    CASE WHEN {json_object("raw_payload")} IS NULL THEN ['raw_payload', 'dict_type'] END
], lambda fault: fault IS NOT NULL) AS faults
FROM payment_events
"""


def revalidate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events that pass and fail validation against the current schema."""
    return maintenance.revalidate(inputs.store(spark, data_dir))


REVALIDATE_STORE_SQL = f"""
SELECT count(*) FILTER (len(faults) = 0) AS valid_rows, count(*) FILTER (len(faults) > 0) AS invalid_rows
FROM ({_FAULTS_SQL})
"""


def store_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored event's schema rule violations so the owning squad can fix them."""
    return validation.find_rule_violations(inputs.events(spark, data_dir))


STORE_RULE_VIOLATIONS_SQL = f"""
SELECT event_id, source_squad, unnest(faults)[1] AS field, unnest(faults)[2] AS rule,
    len(faults)::INT AS row_violations
FROM ({_FAULTS_SQL})
"""


def audit_stored_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events that cannot be rebuilt from their raw payload or that differ from the rebuilt event."""
    return payloads.audit_events(inputs.events(spark, data_dir))


_REBUILT_SQL = build_validation_ctes(
    "SELECT source_squad, raw_payload, e AS stored FROM payment_events e"
)
_DIFFERENCES_SQL = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM stored.{name} THEN '{name}' END"
    for name in payloads.AUDITED_FIELDS
)
AUDIT_STORED_PAYLOADS_SQL = f"""
WITH {_REBUILT_SQL}
SELECT stored.event_id, source_squad, stored.ingested_at,
    CASE WHEN error_kind IS NULL THEN 'differs' WHEN error_kind IN ('parse', 'rule') THEN 'rejected'
        ELSE error_kind END AS finding,
    CASE WHEN error_kind IS NULL THEN concat_ws(',', {_DIFFERENCES_SQL}) END AS differing_fields
FROM vetted WHERE differing_fields IS DISTINCT FROM ''
"""


_REPAIRED_COLUMNS = (*payloads.AUDITED_FIELDS, "event_timestamp", "event_date")


def repair_store_from_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the store, rebuilding incorrectly parsed events from their raw payloads, and return the copy's events."""
    target = EventStore(spark, work_folder(spark, "repaired"))
    maintenance.repair_from_payloads(inputs.store(spark, data_dir), target)
    return target.read().selectExpr(*_REPAIRED_COLUMNS, "ingested_at")


REPAIR_STORE_FROM_PAYLOADS_SQL = f"""
WITH {_REBUILT_SQL}
SELECT {", ".join(f"if(differs, {name}, stored.{name}) AS {name}" for name in _REPAIRED_COLUMNS)}, stored.ingested_at
FROM (SELECT *, error_kind IS NULL AND concat_ws(',', {_DIFFERENCES_SQL}) <> '' AS differs FROM vetted)
"""


def decode_card_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cards squad's source columns from the stored raw payloads."""
    return payloads.extract_source_columns(
        inputs.events(spark, data_dir), "cards", CARD_EXPORT_COLUMNS
    )


DECODE_CARD_PAYLOADS_SQL = f"""
SELECT event_id, body IS NOT NULL AS readable,
    {", ".join(f"body ->> '{name}' AS {name}" for name in CARD_EXPORT_COLUMNS)}
FROM (SELECT event_id, {json_object("raw_payload")} AS body FROM payment_events WHERE source_squad = 'cards')
"""


def dedupe_store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store deduplicated by event ID and return the retained rows with their original copy counts."""
    target = EventStore(spark, work_folder(spark, "deduplicated"))
    return maintenance.deduplicate(inputs.store(spark, data_dir), target).selectExpr(
        "event_id",
        "source_squad",
        "event_type",
        "status",
        "amount_minor",
        "currency",
        "customer_id",
        "event_timestamp",
        "ingested_at",
        "copies",
    )


DEDUPE_STORE_EVENTS_SQL = """
SELECT event_id, source_squad, event_type, status, amount_minor, currency, customer_id, event_timestamp,
    ingested_at, count(*) OVER (PARTITION BY event_id) AS copies
FROM payment_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, event_timestamp DESC,
    amount_minor DESC, source_squad, event_type, status, currency, customer_id) = 1
"""


def refile_store_by_utc_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store repartitioned by UTC event date and return per-partition statistics."""
    target = EventStore(spark, work_folder(spark, "refiled"))
    return maintenance.repartition_by_utc_date(inputs.store(spark, data_dir), target)


REFILE_STORE_BY_UTC_DATE_SQL = """
SELECT event_timestamp::DATE AS event_date, payment_type, count(*) AS events,
    count(*) FILTER (e.event_date <> event_timestamp::DATE) AS moved_in,
    min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM payment_events e GROUP BY event_timestamp::DATE, payment_type
"""


def compact_store_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store copy written with one file per partition and load date, and return per-partition statistics."""
    store = EventStore(spark, work_folder(spark, "compacted"))
    _write_by_load_day(inputs.events(spark, data_dir), store)

    def count_files(alias: str) -> DataFrame:
        return store.files().groupBy(*PARTITION_COLUMNS).agg(count("*").alias(alias))

    counts_before_df = materialize(count_files("files_before"))
    rewritten_partitions = maintenance.compact(store)
    keys = list(PARTITION_COLUMNS)
    flagged_df = counts_before_df.select(
        *keys, store.is_among(rewritten_partitions).alias("rewritten"), "files_before"
    )
    return flagged_df.join(count_files("files_after"), keys).join(
        monitoring.compute_partition_totals(store.read()), keys
    )


def _write_by_load_day(events: DataFrame, store: EventStore) -> None:
    """Write events with one task per load date, producing one file per table partition and load date."""
    load_day = unix_date(utc_date("ingested_at"))
    load_days = events.agg(collect_set(load_day)).first()[0] or [0]
    repartitioned_df = events.repartitionById(
        len(load_days), array_position(lit(load_days), load_day).cast("int")
    )
    PartitionedTable(
        store.spark, store.path, store.schema, store.columns, shuffle=False
    ).append(repartitioned_df)


# Assumes every partition is smaller than the small-file threshold.
COMPACT_STORE_FILES_SQL = """
SELECT event_date, payment_type, count(DISTINCT ingested_at::DATE) > 2 AS rewritten,
    count(DISTINCT ingested_at::DATE) AS files_before, if(rewritten, 1, files_before) AS files_after,
    count(*) AS events, count(DISTINCT event_id) AS distinct_events,
    coalesce(sum(amount_usd_minor), 0)::BIGINT AS amount_usd_minor
FROM payment_events GROUP BY event_date, payment_type
"""


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colliding event and correlation IDs. Review these before using the IDs as deduplication or join keys."""
    return duplicates.id_collisions(inputs.events(spark, data_dir))


ID_COLLISIONS_SQL = """
SELECT 'correlation_id' AS id_kind, correlation_id AS id_value, count(DISTINCT source_squad) AS variants,
    count(*) AS stored_rows
FROM payment_events GROUP BY correlation_id HAVING variants > 1
UNION ALL
SELECT 'event_id', event_id,
    count(DISTINCT (customer_id, status, amount_minor, currency, event_timestamp)) AS variants, count(*)
FROM payment_events GROUP BY event_id HAVING variants > 1
"""
