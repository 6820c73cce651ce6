"""Queries over rows quarantined by previous loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.operators import rejections
from paycanon.plans import maintenance, publish
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import (
    ERROR_CLASS_SQL,
    json_object,
    build_validation_ctes,
)
from paycanon.sources.quarantine import add_runs, add_runs_as_arrays, read_quarantine
from paycanon.sources.scratch import work_folder
from paycanon.sources.store import EventStore

_RECOVERED_COLUMNS = ("event_id", "event_type", "amount_minor", "event_timestamp")


def load_quarantine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarantine records as JSON per run and squad, then read all runs back with error class and preview."""
    quarantine_dir = work_folder(spark, "quarantine")
    add_runs(inputs.quarantine(spark, data_dir), quarantine_dir)
    records = rejections.with_error_details(read_quarantine(spark, quarantine_dir))
    return records.select(
        "run_name", "squad", "error_class", "error_text", "raw_preview"
    )


LOAD_QUARANTINE_RUNS_SQL = f"""
SELECT strftime(run_ts, '%Y-%m-%dT%H-%M-%SZ') AS run_name, squad, {ERROR_CLASS_SQL} AS error_class, error_text,
    left(raw_json, 180) AS raw_preview
FROM quarantine_log
"""


def quarantine_by_error_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per squad and error class to identify the most common errors."""
    return rejections.count_by_error_class(inputs.quarantine(spark, data_dir))


QUARANTINE_BY_ERROR_CLASS_SQL = f"""
SELECT squad, {ERROR_CLASS_SQL} AS error_class, count(*) AS quarantined_rows FROM quarantine_log GROUP BY ALL
"""


def latest_run_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest logged run's quarantined rows per squad and error class, excluding earlier runs and reruns."""
    return rejections.count_by_error_class(
        rejections.latest_run(inputs.quarantine(spark, data_dir))
    )


LATEST_RUN_ERROR_CLASSES_SQL = f"""
SELECT squad, {ERROR_CLASS_SQL} AS error_class, count(*) AS quarantined_rows
FROM quarantine_log WHERE run_ts = (SELECT max(run_ts) FROM quarantine_log) GROUP BY ALL
"""


def quarantine_rate_by_squad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each squad's quarantine rate with the 2% target and compute its share of all quarantined rows."""
    return rejections.compute_rate_by_squad(
        inputs.events(spark, data_dir), inputs.quarantine(spark, data_dir)
    )


QUARANTINE_RATE_BY_SQUAD_SQL = f"""
SELECT squad, coalesce(good, 0) AS events, coalesce(bad, 0) AS quarantined_rows,
    100 * quarantined_rows / (events + quarantined_rows) AS quarantine_rate_pct,
    coalesce(100 * bad / sum(bad) OVER (), 0) AS share_pct, coalesce(classes, 0) AS error_classes,
    quarantine_rate_pct < 2 AS meets_target
FROM (SELECT source_squad AS squad, count(*) AS good FROM payment_events GROUP BY ALL)
FULL JOIN (
    SELECT squad, count(*) AS bad, count(DISTINCT {ERROR_CLASS_SQL}) AS classes FROM quarantine_log GROUP BY ALL
) USING (squad)
"""


def recent_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently quarantined rows, for debugging."""
    return rejections.get_latest_records(inputs.quarantine(spark, data_dir))


RECENT_QUARANTINED_ROWS_SQL = f"""
SELECT run_ts, squad, {ERROR_CLASS_SQL} AS error_class, left(raw_json, 180) AS raw_preview
FROM quarantine_log ORDER BY run_ts DESC, squad, error_class, raw_preview LIMIT 50
"""


def publish_quarantine_report(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Write the quarantine and health reports from JSON array files and return metrics per run and squad."""
    quarantine_dir = work_folder(spark, "quarantine")
    output_dir = work_folder(spark, "quarantine-report")
    add_runs_as_arrays(inputs.quarantine(spark, data_dir), quarantine_dir)
    events = inputs.events(spark, data_dir)
    records = read_quarantine(spark, quarantine_dir)
    return publish.publish_quarantine_report(
        events, records, output_dir, run_time.date()
    )["quarantine_by_run"]


PUBLISH_QUARANTINE_REPORT_SQL = f"""
WITH records AS (
    SELECT date_trunc('second', run_ts) AS run, squad, {ERROR_CLASS_SQL} AS error_class,
        nullif({json_object("raw_json")} ->> CASE squad WHEN 'cards' THEN 'txn_id'
            WHEN 'transfers' THEN 'transfer_uuid' WHEN 'bill_payments' THEN 'id' END, '') AS payment
    FROM quarantine_log
)
SELECT run AS run_ts, squad, count(*) AS quarantined_rows, count(DISTINCT error_class) AS error_classes,
    count(DISTINCT payment) AS payments, count(DISTINCT payment) FILTER (run = first_run) AS new_payments
FROM (SELECT *, min(run) OVER (PARTITION BY squad, payment) AS first_run FROM records) GROUP BY run, squad
"""


def quarantine_daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each squad's daily quarantine rate against the 2% and 5% thresholds and write the alerts."""
    events = inputs.events(spark, data_dir)
    quarantine = inputs.quarantine(spark, data_dir)
    return publish.publish_quarantine_alerts(
        events, quarantine, work_folder(spark, "alerts")
    )


QUARANTINE_DAILY_ALERTS_SQL = """
SELECT squad, load_day, coalesce(good, 0) AS events, coalesce(bad, 0) AS quarantined_rows,
    100 * quarantined_rows / (events + quarantined_rows) AS quarantine_rate_pct,
    CASE WHEN quarantine_rate_pct >= 5 THEN 'crit' WHEN quarantine_rate_pct >= 2 THEN 'warn' ELSE 'ok' END AS level
FROM (
    SELECT source_squad AS squad, ingested_at::DATE AS load_day, count(*) AS good FROM payment_events GROUP BY ALL
)
FULL JOIN (SELECT squad, run_ts::DATE AS load_day, count(*) AS bad FROM quarantine_log GROUP BY ALL)
USING (squad, load_day)
"""


def replay_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Reprocess each distinct quarantined row with the current adapters and report which rows are recovered."""
    replay_dir = work_folder(spark, "replay")
    recovered_store = EventStore(spark, f"{replay_dir}/recovered")
    records = inputs.quarantine(spark, data_dir)
    return maintenance.replay_quarantine(
        records, recovered_store, f"{replay_dir}/quarantine", run_time
    ).selectExpr(
        "source_squad AS squad",
        "raw_payload AS raw_json",
        "times_quarantined",
        "last_run_ts",
        "error_kind IS NULL AS recovered",
        *(
            f"if(error_kind IS NULL, {name}, NULL) AS {name}"
            for name in _RECOVERED_COLUMNS
        ),
    )


_DIFFERENT_ROWS_SQL = """
SELECT squad AS source_squad, raw_json AS raw_payload, count(*) AS times_quarantined, max(run_ts) AS last_run_ts
FROM quarantine_log GROUP BY ALL"""
REPLAY_QUARANTINE_SQL = f"""
WITH {build_validation_ctes(_DIFFERENT_ROWS_SQL)}
SELECT source_squad AS squad, raw_payload AS raw_json, times_quarantined, last_run_ts,
    error_kind IS NULL AS recovered,
    {", ".join(f"if(error_kind IS NULL, {name}, NULL) AS {name}" for name in _RECOVERED_COLUMNS)}
FROM vetted
"""
