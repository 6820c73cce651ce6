"""Queries for the data-quality dashboard: health, volume, drift and freshness."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.operators import drift, latency, monitoring
from paycanon.operators.selection import DashboardFilter
from paycanon.plans.publish import publish_snapshot
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import (
    ERROR_CLASS_SQL,
    RUN_TIME_SQL,
    json_field,
    json_object,
)
from paycanon.sources.scratch import work_folder

SNAPSHOT_SELECTION = DashboardFilter(
    first_day=date(2026, 2, 1),
    last_day=date(2026, 4, 27),
    squads=("cards", "bill_payments"),
    statuses=("authorized", "pending", "settled", "failed"),
)

EXPLORER_SELECTION = DashboardFilter(
    first_day=date(2026, 4, 1),
    last_day=date(2026, 4, 26),
    squads=("cards", "transfers"),
    statuses=("settled", "failed", "reversed"),
)


def publish_quality_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Write the dashboard tables for ``SNAPSHOT_SELECTION`` and return the KPIs."""
    events = inputs.events(spark, data_dir)
    quarantine = inputs.quarantine(spark, data_dir)
    output_dir = work_folder(spark, "dashboard")
    return publish_snapshot(
        events, quarantine, output_dir, SNAPSHOT_SELECTION, run_time
    )["key_figures"]


PUBLISH_QUALITY_SNAPSHOT_SQL = f"""
WITH records AS (SELECT {ERROR_CLASS_SQL} AS class FROM quarantine_log WHERE squad IN ('cards', 'bill_payments'))
SELECT *, 100 * quarantined_rows / greatest(events + quarantined_rows, 1) AS quarantine_rate_pct
FROM (
    SELECT count(*) AS events, coalesce(sum(amount_usd_minor) FILTER (status = 'settled'), 0) / 100 AS settled_usd,
        count(DISTINCT customer_id) AS distinct_customers, max(event_timestamp) AS latest_event_at,
        (epoch_us({RUN_TIME_SQL}) - epoch_us(latest_event_at)) / 3.6e9 AS hours_since_latest,
        (SELECT count(*) FROM records) AS quarantined_rows,
        (SELECT count(DISTINCT class) FROM records) AS error_classes
    FROM payment_events
    WHERE event_timestamp::DATE BETWEEN DATE '2026-02-01' AND DATE '2026-04-27'
        AND source_squad IN ('cards', 'bill_payments') AND status IN ('authorized', 'pending', 'settled', 'failed')
)
"""


def health_status(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Compute the overall health status for on-call from the quarantine rate and overdue bill count."""
    return monitoring.compute_health_status(
        inputs.events(spark, data_dir),
        inputs.quarantine(spark, data_dir),
        run_time.date(),
    )


# Excludes the message because its wording may vary.
HEALTH_LEVELS_SQL = """
SELECT events, quarantined_rows, 100 * quarantined_rows / greatest(events + quarantined_rows, 1)
        AS quarantine_rate_pct,
    CASE WHEN quarantine_rate_pct >= 5 THEN 'crit' WHEN quarantine_rate_pct >= 2 THEN 'warn' ELSE 'ok' END
        AS quarantine_level,
    overdue_bills, if(overdue_bills > 30, 'warn', 'ok') AS overdue_level,
    CASE WHEN quarantine_level = 'crit' THEN 'crit' WHEN 'warn' IN (quarantine_level, overdue_level) THEN 'warn'
        ELSE 'ok' END AS health
FROM (
    SELECT count(*) AS events, (SELECT count(*) FROM quarantine_log) AS quarantined_rows,
        count(*) FILTER ((payment_type, status) = ('bill_payment', 'pending') AND initiated_at < DATE '2026-04-27')
            AS overdue_bills
    FROM payment_events
)
"""


def week_over_week_delta(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Compare event count and settled volume for the last seven days with the previous seven."""
    return monitoring.week_over_week(inputs.events(spark, data_dir), run_time.date())


WEEK_OVER_WEEK_DELTA_SQL = """
SELECT count(*) FILTER (recent) AS events_last, count(*) FILTER (NOT recent) AS events_prior,
    coalesce(100 * (events_last - events_prior) / nullif(events_prior, 0), 0) AS events_delta_pct,
    coalesce(sum(cents) FILTER (recent), 0) / 100 AS volume_last_usd,
    coalesce(sum(cents) FILTER (NOT recent), 0) / 100 AS volume_prior_usd,
    coalesce(100 * (volume_last_usd - volume_prior_usd) / nullif(volume_prior_usd, 0), 0) AS volume_delta_pct
FROM (
    SELECT event_timestamp >= DATE '2026-04-20' AS recent, if(status = 'settled', amount_usd_minor, 0) AS cents
    FROM payment_events WHERE event_timestamp BETWEEN TIMESTAMPTZ '2026-04-13' AND TIMESTAMPTZ '2026-04-27'
)
"""


def daily_events_by_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and squad to detect gaps in each squad's feed."""
    return monitoring.daily_events(inputs.events(spark, data_dir))


DAILY_EVENTS_BY_SQUAD_SQL = """
SELECT event_timestamp::DATE AS event_day, source_squad, count(*) AS events FROM payment_events GROUP BY ALL
"""


def outcome_mix_by_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status distribution of each squad's events."""
    return monitoring.outcome_mix(inputs.events(spark, data_dir))


OUTCOME_MIX_BY_SQUAD_SQL = """
SELECT source_squad, status, count(*) AS events,
    100 * events / sum(events) OVER (PARTITION BY source_squad) AS share_pct
FROM payment_events GROUP BY source_squad, status
"""


def settled_share_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's settled USD volume and its share of the total."""
    return monitoring.settled_share(inputs.events(spark, data_dir))


SETTLED_SHARE_BY_PAYMENT_TYPE_SQL = """
SELECT payment_type, coalesce(sum(amount_usd_minor), 0) / 100 AS volume_usd,
    coalesce(100 * volume_usd / nullif(sum(volume_usd) OVER (), 0), 0) AS share_pct
FROM payment_events WHERE status = 'settled' GROUP BY payment_type
"""


def event_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 events matching ``EXPLORER_SELECTION`` with their raw payloads, for support."""
    filtered_events = EXPLORER_SELECTION.of_events(inputs.events(spark, data_dir))
    return monitoring.get_latest_events(filtered_events, rows=50, with_raw_payload=True)


EVENT_EXPLORER_SQL = """
SELECT event_timestamp, source_squad, event_type, status, amount_minor, currency, amount_usd_minor, customer_id,
    counterparty_id, counterparty_name, correlation_id, raw_payload
FROM payment_events
WHERE event_timestamp::DATE BETWEEN DATE '2026-04-01' AND DATE '2026-04-26'
    AND source_squad IN ('cards', 'transfers') AND status IN ('settled', 'failed', 'reversed')
ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12 LIMIT 50
"""


def vocabulary_mix_by_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each status, currency and event type per squad."""
    return drift.vocabulary_mix(inputs.events(spark, data_dir))


VOCABULARY_MIX_BY_SQUAD_SQL = """
SELECT source_squad, field, field_value, count(*) AS events
FROM (UNPIVOT payment_events ON status, currency, event_type INTO NAME field VALUE field_value) GROUP BY ALL
"""


def new_vocabulary_values(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Return each squad's categorical values first seen in the last seven days."""
    return drift.new_vocabulary(inputs.events(spark, data_dir), run_time.date())


NEW_VOCABULARY_VALUES_SQL = f"""
WITH words AS (
    SELECT *, {json_field("payment_method_details", "transfer_type")} AS transfer_type,
        {json_field("payment_method_details", "funding_source")} AS funding_source
    FROM payment_events
)
SELECT source_squad, field, field_value, min(event_timestamp) AS first_seen_at, count(*) AS events
FROM (
    UNPIVOT words ON status, event_type, currency, transfer_type, funding_source INTO NAME field VALUE field_value
)
GROUP BY ALL HAVING first_seen_at >= DATE '2026-04-20'
"""


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift (added or dropped columns) in squad exports from the stored raw payloads."""
    return drift.profile_payload_keys(inputs.events(spark, data_dir))


PAYLOAD_KEY_DRIFT_SQL = f"""
WITH payloads AS (
    SELECT source_squad, event_timestamp::DATE AS day, {json_object("raw_payload")} AS body,
        count(body) OVER (PARTITION BY source_squad) AS readable
    FROM payment_events
)
SELECT source_squad, payload_key, count(*) AS rows_with_key, max(readable) - count(*) AS rows_without_key,
    min(day) AS first_day, max(day) AS last_day, rows_without_key > 0 AS drifted
FROM (SELECT *, unnest(list_distinct(json_keys(body))) AS payload_key FROM payloads)
GROUP BY source_squad, payload_key
"""


def fx_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with a null USD amount per squad and currency."""
    return drift.fx_gaps(inputs.events(spark, data_dir))


FX_COVERAGE_GAPS_SQL = """
SELECT source_squad, currency, count(*) AS missing_rows, (sum(count(*)) OVER ())::BIGINT AS total_missing_rows
FROM payment_events WHERE amount_usd_minor IS NULL GROUP BY source_squad, currency
"""


def freshness_slo_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the freshness SLO (95% of events ingested within 30 seconds) per squad and day."""
    return latency.compute_freshness_slo(inputs.events(spark, data_dir))


FRESHNESS_SLO_DAILY_SQL = """
SELECT source_squad, ingested_at::DATE AS load_day, count(*) AS events, count(*) FILTER (lag > 30) AS late_events,
    quantile_cont(lag, 0.95) AS p95_seconds, max(lag) AS max_seconds, 20 * late_events <= events AS meets_target
FROM (SELECT *, (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS lag FROM payment_events)
WHERE lag >= 0 GROUP BY source_squad, load_day
"""


def failure_code_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each squad's raw statuses and decline codes were mapped, and flag failures with no reason."""
    return drift.status_mapping(inputs.events(spark, data_dir))


FAILURE_CODE_MAPPING_SQL = f"""
SELECT *, status = 'failed' AND status_reason = '(none)' AS unexplained
FROM (
    SELECT source_squad,
        coalesce(nullif(body ->> if(source_squad = 'transfers', 'state', 'status'), ''), '(none)') AS raw_status,
        coalesce(nullif(body ->> 'decline_code', ''), '(none)') AS decline_code, event_type, status,
        coalesce(status_reason, '(none)') AS status_reason, count(*) AS events, max(ingested_at) AS last_seen_at
    FROM (SELECT *, {json_object("raw_payload")} AS body FROM payment_events) GROUP BY ALL
)
"""
