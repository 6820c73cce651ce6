"""Publish tables for reports, dashboards and downstream teams.

Each job writes named Parquet tables to one output directory, and a rerun overwrites them.
Independent tables are computed concurrently.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from paycanon.functions.times import to_utc
from paycanon.operators import (
    drift,
    lifecycle,
    marts,
    monitoring,
    rejections,
    report,
    shadow,
    tokenization,
)
from paycanon.operators.selection import DashboardFilter, filter_recent_partitions
from paycanon.session import run_concurrently
from paycanon.sources.filesystem import require_disjoint_paths
from paycanon.sources.scratch import materialize, temporary_folder
from paycanon.sources.tables import PartitionedTable, write_table, write_tables

# The report truncates error classes more than the dashboard does, so that they fit on a chart axis.
_REPORT_CLASS_LENGTH = 80


def publish_marts(
    events: DataFrame, output_dir: str, as_of: date, filed_by_utc_date: bool = False
) -> dict[str, DataFrame]:
    """Write the five data marts.

    Set ``filed_by_utc_date`` if the store is partitioned by UTC date, so that marts with a lookback
    window can prune older partitions.
    """
    return write_tables(_build_marts(events, as_of, filed_by_utc_date), output_dir)


def _build_marts(
    events: DataFrame, as_of: date, filed_by_utc_date: bool = False
) -> dict[str, DataFrame]:
    def prune_partitions(lookback_days: int) -> DataFrame:
        return (
            filter_recent_partitions(events, as_of, lookback_days)
            if filed_by_utc_date
            else events
        )

    return {
        "daily_volume": marts.daily_volume(prune_partitions(marts.VOLUME_DAYS), as_of),
        "failure_breakdown": marts.failure_breakdown(
            prune_partitions(marts.FAILURE_DAYS), as_of
        ),
        "capture_latency": marts.capture_latency(events),
        "customer_360": marts.top_customers(events),
        "remittance_corridors": marts.remittance_corridors(events),
    }


def publish_report(
    events: DataFrame, quarantine: DataFrame, output_dir: str, as_of: date
) -> dict[str, DataFrame]:
    """Write the analyst report: summary metrics, the five marts, chart data, sample events and quarantine counts."""
    tables = _build_marts(events, as_of) | {
        "headline": report.compute_summary_metrics(events, quarantine),
        "sample_events": report.sample_per_squad(events),
        "quarantine_by_error_class": rejections.count_by_error_class(
            quarantine, _REPORT_CLASS_LENGTH
        ),
    }
    written = write_tables(tables, output_dir)
    charts = {
        "failure_shares": report.compute_failure_shares(written["failure_breakdown"]),
        "latency_by_metric": report.unpivot_latency_metrics(written["capture_latency"]),
        "volume_by_product": report.unpivot_product_volume(written["customer_360"]),
    }
    return written | write_tables(charts, output_dir)


def publish_snapshot(
    store: DataFrame,
    quarantine: DataFrame,
    output_dir: str,
    dashboard_filter: DashboardFilter,
    now: datetime,
) -> dict[str, DataFrame]:
    """Write all data quality dashboard tables, filtered by date range, squad and status."""
    today = to_utc(now).date()
    events = dashboard_filter.of_events(store)
    quarantined = dashboard_filter.of_quarantine(quarantine)
    with temporary_folder(store.sparkSession, "snapshot") as temp_dir:
        daily_rollup = materialize(
            monitoring.build_daily_rollup(events), f"{temp_dir}/roll-up"
        )
        tables = {
            "key_figures": monitoring.key_figures(events, quarantined, now),
            "health": monitoring.compute_health_status(
                daily_rollup, quarantined, today
            ),
            "open_authorizations": lifecycle.open_authorizations(events, store),
            "pending_transfers": lifecycle.get_pending_transfers(
                events, rolled_up=daily_rollup
            ),
            "overdue_bills": lifecycle.overdue_bills(
                events, today, rolled_up=daily_rollup
            ),
            "quarantine_by_squad": rejections.compute_rate_by_squad(
                daily_rollup, quarantined
            ),
            "quarantine_by_error_class": rejections.count_by_error_class(quarantined),
            "recent_quarantined": rejections.get_latest_records(quarantined),
            "week_over_week": monitoring.week_over_week(
                daily_rollup, dashboard_filter.last_day or today
            ),
            "daily_events": monitoring.daily_events(daily_rollup),
            "outcome_mix": monitoring.outcome_mix(daily_rollup),
            "settled_share": monitoring.settled_share(daily_rollup),
            "vocabulary_mix": drift.vocabulary_mix(daily_rollup),
            "fx_gaps": drift.fx_gaps(daily_rollup),
        }
        return write_tables(tables, output_dir)


def publish_quarantine_report(
    events: DataFrame, quarantine: DataFrame, output_dir: str, as_of: date
) -> dict[str, DataFrame]:
    """Write quarantine summaries, the latest rejected rows and the health status. Each input is scanned once."""
    with temporary_folder(events.sparkSession, "quarantine-report") as temp_dir:
        inputs = {
            "records": quarantine,
            "roll-up": monitoring.build_daily_rollup(events),
        }
        quarantined, daily_rollup = write_tables(inputs, temp_dir).values()
        tables = {
            "quarantine_by_run": rejections.summarize_by_run(quarantined),
            "quarantine_by_error_class": rejections.count_by_error_class(quarantined),
            "recent_quarantined_rows": rejections.get_latest_records(quarantined),
            "quarantine_rate_by_squad": rejections.compute_rate_by_squad(
                daily_rollup, quarantined
            ),
            "health_status": monitoring.compute_health_status(
                daily_rollup, quarantined, as_of
            ),
        }
        return write_tables(tables, output_dir)


def publish_quarantine_alerts(
    events: DataFrame, quarantine: DataFrame, output_dir: str
) -> DataFrame:
    """Write each squad's daily quarantine alert levels and the resulting alerts. Return the levels."""
    levels = write_table(
        rejections.compute_daily_levels(events, quarantine),
        output_dir,
        "quarantine_levels",
    )
    write_table(levels.filter("level <> 'ok'"), output_dir, "quarantine_alerts")
    return levels


def publish_shadow_report(events: DataFrame, ledger: DataFrame, path: str) -> DataFrame:
    """Write the daily shadow-mode reconciliation report and return the full table.

    Only partitions for days present in the input are overwritten.
    """
    reconciliation = shadow.reconcile_daily(events, ledger)
    table = PartitionedTable(
        events.sparkSession, path, reconciliation.schema, ["business_day"]
    )
    table.replace_partitions(reconciliation)
    return table.read()


def publish_tokenized(
    events: DataFrame, export_dir: str, vault_dir: str, secret: bytes
) -> DataFrame:
    """Write the tokenized analyst export and the token vault to separate directories. Return the export."""
    spark = events.sparkSession
    require_disjoint_paths(spark, export_dir, vault_dir)
    export = tokenization.tokenize(events, secret)
    vault = tokenization.build_vault_entries(events, secret)
    written, _ = run_concurrently(
        spark,
        [
            lambda: write_table(export, export_dir, "tokenized_events"),
            lambda: write_table(vault, vault_dir, "token_vault"),
        ],
    )
    return written
