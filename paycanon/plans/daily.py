"""Multi-stage pipelines. A failed stage raises an exception, so downstream stages do not run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.adapters import SQUADS, Registry
from paycanon.functions.times import to_utc
from paycanon.operators.monitoring import compute_health_status
from paycanon.plans.ingest import IngestPaths, ingest
from paycanon.plans.publish import publish_marts
from paycanon.sources.quarantine import read_quarantine
from paycanon.sources.store import EventStore


def run_daily_pipeline(
    spark: SparkSession,
    folders: IngestPaths,
    marts_folder: str,
    run_time: datetime,
    registry: Registry = SQUADS,
) -> dict[str, DataFrame]:
    """Ingest the exports, then publish and return the five marts from the new store as of the UTC run date."""
    ingest(spark, folders, run_time, registry)
    events = EventStore(spark, folders.store).read()
    return publish_marts(
        events, marts_folder, to_utc(run_time).date(), filed_by_utc_date=True
    )


def start_monitoring(
    spark: SparkSession,
    folders: IngestPaths,
    now: datetime,
    registry: Registry = SQUADS,
) -> DataFrame:
    """Return the health status of the store and quarantine, running ingest first if the store is missing or empty."""
    store = EventStore(spark, folders.store)
    if not store.has_rows():
        ingest(spark, folders, now, registry)
    return compute_health_status(
        store.read(), read_quarantine(spark, folders.quarantine), to_utc(now).date()
    )
