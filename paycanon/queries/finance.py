"""Finance queries: ledger reconciliation, foreign exchange and net settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paycanon.operators import fx, settlement, shadow
from paycanon.plans.publish import publish_shadow_report
from paycanon.queries import inputs
from paycanon.sources.scratch import work_folder


def shadow_delta_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily reconciliation of the squad ledgers against the event store."""
    events = inputs.events(spark, data_dir)
    ledger = inputs.ledger(spark, data_dir)
    return publish_shadow_report(events, ledger, work_folder(spark, "shadow"))


SHADOW_DELTA_DAILY_SQL = """
WITH books AS (
    SELECT squad, booked_at::DATE AS business_day, currency, count(*) AS n, sum(amount) * 100 AS minor
    FROM squad_ledger GROUP BY ALL
),
store AS (
    SELECT source_squad AS squad, event_timestamp::DATE AS business_day, currency, count(*) AS n,
        sum(amount_minor) AS minor
    FROM payment_events GROUP BY ALL
)
SELECT squad, business_day, coalesce(sum(books.n), 0)::BIGINT AS ledger_rows,
    coalesce(sum(store.n), 0)::BIGINT AS store_rows,
    100 * abs(ledger_rows - store_rows) / nullif(ledger_rows, 0) AS row_delta_pct,
    sum(abs(coalesce(store.minor, 0) - coalesce(books.minor::HUGEINT, 0)))::BIGINT AS amount_gap_minor,
    coalesce(row_delta_pct < 0.01 AND amount_gap_minor = 0, false) AS green
FROM books FULL JOIN store USING (squad, business_day, currency) GROUP BY squad, business_day
"""


def shadow_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-level mismatches between the squad ledgers and the event store."""
    return shadow.find_mismatches(
        inputs.events(spark, data_dir), inputs.ledger(spark, data_dir)
    )


SHADOW_MISMATCHES_SQL = """
WITH books AS (
    SELECT squad, source_event_id, event_type, count(*) AS n, sum(amount) * 100 AS minor
    FROM squad_ledger GROUP BY ALL
),
store AS (
    SELECT source_squad AS squad, source_event_id, event_type, count(*) AS n, sum(amount_minor) AS minor
    FROM payment_events GROUP BY ALL
)
SELECT squad, source_event_id, event_type, coalesce(books.n, 0) AS ledger_rows, coalesce(store.n, 0) AS store_rows,
    coalesce(books.minor, 0)::BIGINT AS ledger_minor, coalesce(store.minor, 0)::BIGINT AS store_minor,
    CASE WHEN store.n IS NULL THEN 'missing_in_store' WHEN books.n IS NULL THEN 'missing_in_ledger'
        WHEN store.n <> books.n THEN 'row_count' WHEN ledger_minor <> store_minor THEN 'amount' END AS finding
FROM books FULL JOIN store USING (squad, source_event_id, event_type) WHERE finding IS NOT NULL
"""


def shadow_green_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each squad's streaks of days that pass reconciliation; 14 consecutive days end shadow mode."""
    reconciliation = shadow.reconcile_daily(
        inputs.events(spark, data_dir), inputs.ledger(spark, data_dir)
    )
    return shadow.find_green_streaks(reconciliation)


SHADOW_GREEN_STREAKS_SQL = f"""
WITH starts AS (
    SELECT *, lag(business_day) OVER (PARTITION BY squad ORDER BY business_day)
        IS DISTINCT FROM business_day - 1 AS is_start
    FROM ({SHADOW_DELTA_DAILY_SQL}) WHERE green
)
SELECT squad, min(business_day) AS first_day, max(business_day) AS last_day, count(*)::INT AS green_days,
    sum(store_rows)::BIGINT AS store_rows, count(*) >= 14 AS meets_exit
FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY squad ORDER BY business_day) AS streak FROM starts)
GROUP BY squad, streak
"""


def fx_revalue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each event in USD at the FX rate as of its timestamp, and include the quote used."""
    return fx.revalue(inputs.events(spark, data_dir), inputs.fx_quotes(spark, data_dir))


FX_REVALUE_AS_OF_SQL = """
WITH quotes AS (
    SELECT DISTINCT ON (currency, quoted_at) * FROM fx_rates WHERE usd_rate > 0 ORDER BY quote_id DESC
)
SELECT event_id, e.currency, event_timestamp, amount_minor, quote_id, quoted_at, usd_rate,
    (amount_minor * (usd_rate * 1000000)::HUGEINT // 1000000)::BIGINT AS revalued_usd_minor,
    revalued_usd_minor - amount_usd_minor AS difference_minor
FROM payment_events e ASOF LEFT JOIN quotes q ON e.currency = q.currency AND event_timestamp >= quoted_at
"""


def currency_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily settled volume per currency, with trailing 7-day and running totals, for the FX desk."""
    return fx.currency_exposure(inputs.events(spark, data_dir))


CURRENCY_EXPOSURE_DAILY_SQL = """
SELECT *,
    (sum(day_minor) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS trailing_7d_minor,
    (sum(day_minor) OVER days)::BIGINT AS running_minor
FROM (
    SELECT currency, event_timestamp::DATE AS business_day, count(*) AS events,
        sum(amount_minor)::BIGINT AS day_minor
    FROM payment_events WHERE status = 'settled' GROUP BY ALL
)
WINDOW days AS (PARTITION BY currency ORDER BY business_day)
"""


def net_settlement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly settled volume net of reversals and refunds per squad and currency, deduplicated by payment."""
    return settlement.compute_monthly_net_settlement(inputs.events(spark, data_dir))


NET_SETTLEMENT_MONTHLY_SQL = """
WITH movements AS (
    SELECT *, status = 'settled' AS settles FROM payment_events WHERE status IN ('settled', 'reversed', 'refunded')
    QUALIFY bool_or(settles) OVER (PARTITION BY source_squad, correlation_id, customer_id, currency)
        AND row_number() OVER (PARTITION BY source_squad, correlation_id, customer_id, currency, settles
            ORDER BY ingested_at DESC, amount_minor DESC, event_timestamp DESC) = 1
)
SELECT date_trunc('month', event_timestamp)::DATE AS month, source_squad, currency,
    count(*) FILTER (settles) AS settled_payments, sum(if(settles, amount_minor, 0))::BIGINT AS gross_minor,
    count(*) FILTER (NOT settles) AS returned_payments, sum(if(settles, 0, amount_minor))::BIGINT AS returned_minor,
    gross_minor - returned_minor AS net_minor
FROM movements GROUP BY 1, 2, 3
"""
