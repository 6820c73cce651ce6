"""Input table readers and the default run time for the named queries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paycanon import schema
from paycanon.plans.ingest import IngestPaths
from paycanon.session import run_concurrently, apply_performance_defaults
from paycanon.sources.feeds import write_feed
from paycanon.sources.scratch import temporary_folder, work_folder
from paycanon.sources.store import EventStore
from paycanon.sources.tables import read_table

RUN_TIME = datetime(2026, 4, 27, 12, tzinfo=timezone.utc)

FEED_TABLES = {
    "cards": "card_feed",
    "transfers": "transfer_feed",
    "bill_payments": "bill_feed",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def store(spark: SparkSession, data_dir: str) -> EventStore:
    return EventStore(spark, table_path(data_dir, "payment_events"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, data_dir).read()


def legacy_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "legacy_events"), schema.LEGACY_EVENT)


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "quarantine_log"), schema.QUARANTINE_RECORD
    )


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "squad_ledger"), schema.LEDGER_ENTRY)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "squad_changes"), schema.CHANGE_MESSAGE
    )


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "customer_profiles"), schema.CUSTOMER_PROFILE
    )


def fx_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "fx_rates"), schema.FX_QUOTE)


def spend_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "spend_classes"), schema.SPEND_CLASS)


def feed(spark: SparkSession, data_dir: str, squad: str) -> DataFrame:
    """Read a squad's raw feed with all exported columns; feeds have no declared schema."""
    return apply_performance_defaults(spark).read.parquet(
        table_path(data_dir, FEED_TABLES[squad])
    )


def feeds(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    tables = run_concurrently(
        spark, [partial(feed, spark, data_dir, squad) for squad in FEED_TABLES]
    )
    return list(zip(FEED_TABLES, tables))


@contextmanager
def delivered(
    spark: SparkSession, exports: Iterable[tuple[str, DataFrame]]
) -> Iterator[IngestPaths]:
    """Stage squad exports as gzipped CSV files and yield new ingest paths. The staged files are deleted on exit."""
    paths = IngestPaths.under(work_folder(spark, "load"))
    with temporary_folder(spark, "feeds") as feeds_dir:
        write_tasks = [
            partial(write_feed, df, f"{feeds_dir}/{squad}", compression="gzip")
            for squad, df in exports
        ]
        run_concurrently(spark, write_tasks)
        yield replace(paths, feeds=feeds_dir)
