"""Payment lifecycle queries: open payments, backlog and completion latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.operators import latency, lifecycle
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import STATUS_ORDER_SQL, json_field


def open_card_auths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest uncaptured card authorizations, with the total count."""
    return lifecycle.open_authorizations(inputs.events(spark, data_dir))


OPEN_CARD_AUTHS_SQL = """
SELECT initiated_at, customer_id, counterparty_name, amount_minor, currency, correlation_id,
    count(*) OVER () AS open_total
FROM payment_events
WHERE (payment_type, event_type, status) = ('card', 'card_auth', 'authorized') AND correlation_id NOT IN (
    SELECT correlation_id FROM payment_events WHERE (payment_type, event_type) = ('card', 'card_capture'))
ORDER BY 1 DESC, 2, 3, 4, 5, 6 LIMIT 20
"""


def pending_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest transfer events pending settlement, with the total count."""
    return lifecycle.get_pending_transfers(inputs.events(spark, data_dir))


PENDING_TRANSFERS_SQL = """
SELECT initiated_at, customer_id, counterparty_id, amount_minor, currency, count(*) OVER () AS pending_total
FROM payment_events WHERE (payment_type, status) = ('transfer', 'pending') ORDER BY 1 DESC, 2, 3, 4, 5 LIMIT 20
"""


def overdue_bills(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Return the 20 oldest pending bills past their scheduled date, with the total count."""
    return lifecycle.overdue_bills(inputs.events(spark, data_dir), run_time.date())


OVERDUE_BILLS_SQL = """
SELECT initiated_at::DATE AS scheduled, customer_id, counterparty_name, amount_minor, currency,
    count(*) OVER () AS overdue_total
FROM payment_events WHERE (payment_type, status) = ('bill_payment', 'pending') AND scheduled < DATE '2026-04-27'
ORDER BY 1, 2, 3, 4, 5 LIMIT 20
"""


def payment_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment with its lifecycle stages and current status."""
    return lifecycle.payments(inputs.events(spark, data_dir))


PAYMENT_LIFECYCLES_SQL = f"""
SELECT source_squad, correlation_id, count(*) AS events, min(initiated_at) AS started_at,
    max(event_timestamp) AS last_event_at,
    array_to_string(list_select({STATUS_ORDER_SQL}, list(DISTINCT rank ORDER BY rank)), '>') AS stages,
    arg_max(status, rank) AS final_status, final_status IN ('initiated', 'pending', 'authorized') AS is_open,
    first(amount_minor ORDER BY ingested_at DESC, amount_minor DESC) FILTER (status = 'settled') AS settled_minor
FROM (SELECT *, list_position({STATUS_ORDER_SQL}, status) AS rank FROM payment_events)
WHERE rank > 0 GROUP BY source_squad, correlation_id
"""


def auth_capture_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join card authorizations to their captures and compute the latency and amount difference."""
    return lifecycle.match_auths_to_captures(inputs.events(spark, data_dir))


AUTH_CAPTURE_PAIRS_SQL = """
WITH sides AS (
    SELECT correlation_id, event_type, min(event_timestamp) AS time, count(DISTINCT event_timestamp) AS times,
        first(amount_minor ORDER BY event_timestamp, amount_minor) AS amount
    FROM payment_events
    WHERE payment_type = 'card' AND (event_type = 'card_capture' OR status = 'authorized') GROUP BY ALL
)
SELECT correlation_id, a.time AS authorized_at, c.time AS captured_at,
    (epoch_us(c.time) - epoch_us(a.time)) / 1e6 AS latency_seconds, a.amount AS authorized_minor,
    c.amount AS captured_minor, c.amount - a.amount AS difference_minor, c.times AS captures
FROM sides a JOIN sides c USING (correlation_id) WHERE a.event_type = 'card_auth' AND c.event_type = 'card_capture'
"""


def open_backlog_daily(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Return end-of-day open payment counts per squad for the last 31 days."""
    return lifecycle.open_backlog(inputs.events(spark, data_dir), run_time.date())


OPEN_BACKLOG_DAILY_SQL = """
WITH payments AS (
    SELECT source_squad,
        min(initiated_at::DATE) FILTER (status IN ('initiated', 'pending', 'authorized')) AS opened,
        min(event_timestamp::DATE) FILTER (status IN ('settled', 'failed', 'reversed', 'refunded')) AS closed
    FROM payment_events GROUP BY source_squad, correlation_id HAVING opened IS NOT NULL
),
days AS (SELECT *, DATE '2026-03-28' + unnest(range(31))::INT AS backlog_day FROM payments)
SELECT backlog_day, source_squad, count(age) AS open_payments, max(age)::INT AS oldest_age_days
FROM (
    SELECT *, CASE WHEN opened <= backlog_day AND (closed IS NULL OR closed > backlog_day)
        THEN backlog_day - opened END AS age
    FROM days
)
GROUP BY ALL
"""


def transfer_settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer settlement latency per country and transfer type, to inform partner bank selection."""
    return latency.compute_settlement_times(inputs.events(spark, data_dir))


TRANSFER_SETTLEMENT_TIMES_SQL = f"""
SELECT upper(left(counterparty_id, 2)) AS country,
    coalesce({json_field("payment_method_details", "transfer_type")}, '(none)') AS transfer_type,
    count(*) AS transfers, quantile_cont(duration, 0.5) AS p50_seconds,
    quantile_cont(duration, 0.95) AS p95_seconds, max(duration) AS max_seconds
FROM (SELECT *, (epoch_us(completed_at) - epoch_us(initiated_at)) / 1e6 AS duration FROM payment_events)
WHERE (payment_type, status) = ('transfer', 'settled') AND completed_at IS NOT NULL GROUP BY ALL
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly completion latency percentiles per payment type in a single scan."""
    return latency.estimate_completion_times(inputs.events(spark, data_dir))
