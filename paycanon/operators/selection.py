"""Row filters shared by reports. All support predicate pushdown to the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from paycanon.functions.times import day_start

SETTLED = "status = 'settled'"
FAILED = "status = 'failed'"
CARD_AUTHORIZATION = (
    "payment_type = 'card' AND event_type = 'card_auth' AND status = 'authorized'"
)
CARD_CAPTURE = "payment_type = 'card' AND event_type = 'card_capture'"
SETTLED_TRANSFER = "payment_type = 'transfer' AND status = 'settled'"

# Rollup column holding the number of events each row represents.
EVENT_WEIGHT_COLUMN = "stands_for"


def events_per_row(events: DataFrame) -> Column:
    """Return the number of events each row represents: its weight in a rollup, otherwise 1."""
    return col(EVENT_WEIGHT_COLUMN) if EVENT_WEIGHT_COLUMN in events.columns else lit(1)


def event_count(events: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate that counts events in a DataFrame or its rollup, optionally filtered by ``condition``."""
    weight = events_per_row(events)
    return coalesce(
        F.sum(weight if condition is None else when(condition, weight)), lit(0)
    )


def filter_recent_events(
    events: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Keep events at or after 00:00 UTC, ``lookback_days`` before ``as_of``. There is no upper bound."""
    return events.filter(col("event_timestamp") >= day_start(as_of, -lookback_days))


def filter_recent_partitions(
    events: DataFrame, as_of: date, lookback_days: int
) -> DataFrame:
    """Prune to the date partitions needed by :func:`filter_recent_events`.

    Requires that no event's partition date precedes its UTC date, as in stores written by ingest or the repartition
    job. For other stores, use ``filter_recent_events`` alone; it skips old files using timestamp statistics.
    """
    return events.filter(col("event_date") >= as_of - timedelta(days=lookback_days))


@dataclass(frozen=True)
class DashboardFilter:
    """Dashboard filters. Date bounds are inclusive UTC dates of the event time; None means no restriction."""

    first_day: date | None = None
    last_day: date | None = None
    squads: Sequence[str] | None = None
    statuses: Sequence[str] | None = None

    def of_events(self, events: DataFrame) -> DataFrame:
        """Return the matching events. An empty list of squads or statuses matches nothing."""
        if self.first_day is not None:
            events = events.filter(col("event_timestamp") >= day_start(self.first_day))
        if self.last_day is not None:
            events = events.filter(col("event_timestamp") < day_start(self.last_day, 1))
        if self.squads is not None:
            events = events.filter(col("source_squad").isin(list(self.squads)))
        if self.statuses is not None:
            events = events.filter(col("status").isin(list(self.statuses)))
        return events

    def of_quarantine(self, records: DataFrame) -> DataFrame:
        """Filter records by squad, keeping all if none is selected. Rejected rows have no event time or status."""
        return (
            records.filter(col("squad").isin(list(self.squads)))
            if self.squads
            else records
        )
