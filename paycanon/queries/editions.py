"""Queries that publish report editions: date-dependent reports computed for a given as-of date."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from paycanon.plans.editions import publish_edition
from paycanon.queries import inputs, lifecycle, marts, monitoring, predictions
from paycanon.session import run_concurrently
from paycanon.sources.scratch import work_folder

EDITION_OFFSETS = (timedelta(days=-3), timedelta(days=3))

# Report name -> (control total expression used to validate an edition, reference SQL).
_CONTROLS = {
    "daily_volume_by_payment_type": (
        "sum(event_count)",
        marts.DAILY_VOLUME_BY_PAYMENT_TYPE_SQL,
    ),
    "failure_breakdown_by_squad": (
        "sum(failures)",
        marts.FAILURE_BREAKDOWN_BY_SQUAD_SQL,
    ),
    "week_over_week_delta": ("sum(events_last)", monitoring.WEEK_OVER_WEEK_DELTA_SQL),
    "overdue_bills": ("max(overdue_total)", lifecycle.OVERDUE_BILLS_SQL),
    "new_vocabulary_values": ("sum(events)", monitoring.NEW_VOCABULARY_VALUES_SQL),
    "open_backlog_daily": ("sum(open_payments)", lifecycle.OPEN_BACKLOG_DAILY_SQL),
    "corridor_volume_forecast": (
        "sum(forecast_usd)",
        predictions.CORRIDOR_VOLUME_FORECAST_SQL,
    ),
    "card_decline_model": ("count_if(declined)", predictions.SCORED_PAYMENTS_SQL),
}


def _control_total_exprs(as_of: date, report_name: str) -> list[str]:
    return [
        f"DATE '{as_of}' AS as_of",
        f"'{report_name}' AS report",
        "count(*) AS report_rows",
        f"CAST(coalesce({_CONTROLS[report_name][0]}, 0) AS DOUBLE) AS control_total",
    ]


def publish_dated_reports(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Publish reports as of three days before and after the run date. Return their row counts and control totals."""
    events = inputs.events(spark, data_dir)
    output_dir = work_folder(spark, "editions")
    as_of_dates = [run_time.date() + offset for offset in EDITION_OFFSETS]
    editions = run_concurrently(
        spark,
        [partial(publish_edition, events, output_dir, as_of) for as_of in as_of_dates],
    )
    control_totals = (
        table.selectExpr(*_control_total_exprs(as_of, report_name))
        for as_of, tables in zip(as_of_dates, editions)
        for report_name, table in tables.items()
    )
    return reduce(DataFrame.union, control_totals)


def _shift_date_literals(statement: str, offset: timedelta) -> str:
    return re.sub(
        r"\d{4}-\d\d-\d\d",
        lambda match: str(date.fromisoformat(match[0]) + offset),
        statement,
    )


PUBLISH_DATED_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {', '.join(_control_total_exprs(inputs.RUN_TIME.date() + offset, report_name))} FROM ({_shift_date_literals(statement, offset)})"
    for offset in EDITION_OFFSETS
    for report_name, (_, statement) in _CONTROLS.items()
)
