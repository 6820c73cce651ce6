"""Queries for the five business marts and the analyst report built from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.operators import marts, report
from paycanon.plans.publish import publish_report
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import CORRIDOR_SQL, build_customer_view_sql
from paycanon.sources.scratch import work_folder


def daily_volume_by_payment_type(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Aggregate settled events, USD volume and distinct customers by day and payment type for the last 30 days."""
    return marts.daily_volume(inputs.events(spark, data_dir), run_time.date())


DAILY_VOLUME_BY_PAYMENT_TYPE_SQL = """
SELECT day AS event_date, payment_type, sum(events)::BIGINT AS event_count, sum(cents) / 100 AS gross_volume_usd,
    count(*) AS distinct_customers
FROM (
    SELECT event_timestamp::DATE AS day, payment_type, customer_id, count(*) AS events,
        sum(amount_usd_minor) AS cents
    FROM payment_events WHERE status = 'settled' AND day >= DATE '2026-03-28' GROUP BY ALL
)
GROUP BY ALL ORDER BY day DESC, payment_type
"""


def failure_breakdown_by_squad(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Return the top 50 (squad, reason) pairs by failure count in the last seven days, for on-call triage."""
    return marts.failure_breakdown(inputs.events(spark, data_dir), run_time.date())


FAILURE_BREAKDOWN_BY_SQUAD_SQL = """
SELECT *, ((100000 * failures // total_events + 5) // 10) / 100 AS failure_rate_pct
FROM (
    SELECT source_squad, ifnull(status_reason, '(none)') AS status_reason,
        sum((status = 'failed')::INT)::BIGINT AS failures, count(*) AS total_events
    FROM payment_events WHERE event_timestamp >= DATE '2026-04-20' GROUP BY ALL
)
WHERE failures > 0 ORDER BY failures DESC, source_squad, status_reason LIMIT 50
"""


def capture_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of card authorization-to-capture latency, for service-level reviews."""
    return marts.capture_latency(inputs.events(spark, data_dir))


_STATISTICS_SQL = ", ".join(
    f"""round((sorted[{p} * (n - 1) // 100 + 1] * (100 - {p} * (n - 1) % 100)
        + sorted[least({p} * (n - 1) // 100 + 2, n)] * ({p} * (n - 1) % 100)) / 1e6) / 100 AS {name}_seconds"""
    for name, p in (("min", 0), ("p50", 50), ("p95", 95), ("p99", 99), ("max", 100))
)
CAPTURE_LATENCY_PERCENTILES_SQL = f"""
SELECT n AS captured_events, {_STATISTICS_SQL}
FROM (
    SELECT count(*) AS n, list_sort(list(epoch_us(completed_at)::HUGEINT - epoch_us(initiated_at))) AS sorted
    FROM payment_events WHERE (payment_type, event_type) = ('card', 'card_capture') AND completed_at IS NOT NULL
)
"""


def customer_360_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by settled volume across cards, transfers and bills."""
    return marts.top_customers(inputs.events(spark, data_dir))


CUSTOMER_360_TOP_SQL = f"""
{build_customer_view_sql("payment_events")} ORDER BY sum(amount_usd_minor) DESC NULLS LAST, customer_id LIMIT 20
"""


def remittance_corridors_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weekly settled transfer volume per destination in USD and AED, for treasury and regulatory reporting."""
    return marts.remittance_corridors(inputs.events(spark, data_dir))


REMITTANCE_CORRIDORS_WEEKLY_SQL = f"""
SELECT event_timestamp::DATE - (isodow(event_timestamp) - 1)::INT AS week_start, {CORRIDOR_SQL} AS destination,
    count(*) AS transfer_count, sum(amount_usd_minor) / 100 AS volume_usd,
    round(sum(if(currency = 'AED', amount_minor::HUGEINT * 100, amount_usd_minor::HUGEINT * 367)) / 100) / 100
        AS volume_aed_equiv
FROM payment_events WHERE (payment_type, status) = ('transfer', 'settled')
GROUP BY ALL ORDER BY week_start DESC, volume_usd DESC NULLS LAST, destination
"""


def failure_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each (squad, reason) pair's share of the failures in the seven-day failure breakdown."""
    return report.compute_failure_shares(failure_breakdown_by_squad(spark, data_dir))


FAILURE_SHARE_BY_LABEL_SQL = f"""
SELECT source_squad, status_reason, source_squad || ' | ' || status_reason AS label, failures,
    100 * failures / sum(failures) OVER () AS share_pct
FROM ({FAILURE_BREAKDOWN_BY_SQUAD_SQL})
"""


def capture_latency_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot capture latency to one row per metric, for charts."""
    return report.unpivot_latency_metrics(capture_latency_percentiles(spark, data_dir))


CAPTURE_LATENCY_LONG_SQL = f"""
SELECT unnest(['Min', 'p50', 'p95', 'p99', 'Max']) AS metric,
    unnest([min_seconds, p50_seconds, p95_seconds, p99_seconds, max_seconds]) AS seconds, captured_events
FROM ({CAPTURE_LATENCY_PERCENTILES_SQL})
"""


def customer_360_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the top customers' volume to one row per customer and product, for stacked charts."""
    return report.unpivot_product_volume(customer_360_top(spark, data_dir))


CUSTOMER_360_LONG_SQL = f"""
SELECT customer_id, products_used, unnest(['card', 'transfer', 'bill_payment']) AS payment_type,
    unnest([card_volume_usd, transfer_volume_usd, bill_volume_usd]) AS volume_usd
FROM ({CUSTOMER_360_TOP_SQL})
"""


def sample_event_per_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each squad's earliest event as a sample."""
    return report.sample_per_squad(inputs.events(spark, data_dir))


SAMPLE_EVENT_PER_SQUAD_SQL = """
SELECT DISTINCT ON (source_squad) source_squad, event_type, amount_minor, currency, amount_usd_minor, status,
    customer_id, counterparty_type, counterparty_id
FROM payment_events ORDER BY event_timestamp, event_id, 2, 3, 4, 5 NULLS LAST, 6, 7, 8, 9
"""


def publish_analyst_report(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Write all analyst report tables and return the summary metrics."""
    events = inputs.events(spark, data_dir)
    quarantine = inputs.quarantine(spark, data_dir)
    return publish_report(
        events, quarantine, work_folder(spark, "report"), run_time.date()
    )["headline"]


PUBLISH_ANALYST_REPORT_SQL = """
SELECT *, 100 * quarantined_rows / greatest(total_events + quarantined_rows, 1) AS quarantine_rate_pct
FROM (
    SELECT count(*) AS total_events,
        coalesce(sum(amount_usd_minor) FILTER (status = 'settled'), 0) / 100 AS settled_usd,
        count(DISTINCT customer_id) AS distinct_customers, count(DISTINCT source_squad) AS squads,
        min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at,
        (SELECT count(*) FROM quarantine_log) AS quarantined_rows
    FROM payment_events
)
"""
