"""Date-dependent reports, published as daily snapshots (editions)."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from paycanon.models import declines
from paycanon.models.forecast import forecast_corridors
from paycanon.operators import drift, lifecycle, marts, monitoring
from paycanon.session import run_concurrently
from paycanon.sources.tables import write_table

_EVENT_REPORT_BUILDERS: dict[str, Callable[[DataFrame, date], DataFrame]] = {
    "daily_volume_by_payment_type": marts.daily_volume,
    "failure_breakdown_by_squad": marts.failure_breakdown,
    "week_over_week_delta": monitoring.week_over_week,
    "overdue_bills": lifecycle.overdue_bills,
    "new_vocabulary_values": drift.new_vocabulary,
    "open_backlog_daily": lifecycle.open_backlog,
    "corridor_volume_forecast": forecast_corridors,
}

REPORTS = (*_EVENT_REPORT_BUILDERS, declines.SCORES_TABLE)


def publish_edition(
    events: DataFrame,
    folder: str,
    as_of: date | None = None,
    reports: Sequence[str] = REPORTS,
) -> dict[str, DataFrame]:
    """Write reports to ``<folder>/<as_of>/`` and return the written tables. ``as_of`` defaults to today in UTC.

    A rerun overwrites only the selected reports for that date.
    """
    as_of = as_of or datetime.now(timezone.utc).date()
    snapshot_folder = f"{folder}/{as_of}"

    def publish(name: str) -> DataFrame:
        if name == declines.SCORES_TABLE:
            return declines.score_recent(events, as_of, snapshot_folder)
        return write_table(
            _EVENT_REPORT_BUILDERS[name](events, as_of), snapshot_folder, name
        )

    return dict(
        zip(
            reports,
            run_concurrently(
                events.sparkSession, [partial(publish, name) for name in reports]
            ),
        )
    )
