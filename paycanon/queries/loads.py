"""End-to-end loads from CSV exports into the event store."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from paycanon.adapters import SQUADS
from paycanon.errors import IntegrityError
from paycanon.operators.monitoring import compute_partition_totals
from paycanon.plans.daily import run_daily_pipeline, start_monitoring
from paycanon.plans.ingest import IngestPaths, backfill, ingest, merge, screened_feeds
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import VETTED_FEEDS_SQL, build_customer_view_sql
from paycanon.schema import JSON_COLUMNS, STORED_EVENT
from paycanon.sources.quarantine import read_quarantine
from paycanon.sources.scratch import work_folder
from paycanon.sources.store import EventStore

BACKFILL_WEEK = (date(2026, 4, 13), date(2026, 4, 19))

_MERGE_COLUMNS = (
    "event_id",
    "source_squad",
    "event_type",
    "status",
    "amount_minor",
    "currency",
    "customer_id",
    "event_timestamp",
    "event_date",
    "ingested_at",
)


def ingest_squad_feeds(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Ingest the three squads' CSV exports, quarantine invalid rows, and return the stored events."""
    with inputs.delivered(spark, inputs.feeds(spark, data_dir)) as folders:
        ingest(spark, folders, run_time)
    return EventStore(spark, folders.store).read()


# Excludes the JSON columns because their whitespace may vary.
INGESTED_EVENTS_SQL = f"""
WITH {VETTED_FEEDS_SQL}
SELECT {", ".join(name for name in STORED_EVENT.names if name not in JSON_COLUMNS)} FROM accepted
"""


def feeds_to_marts(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Run the daily pipeline (ingest, then build the five marts) and return the written customer mart."""
    with inputs.delivered(spark, inputs.feeds(spark, data_dir)) as folders:
        return run_daily_pipeline(
            spark, folders, work_folder(spark, "marts"), run_time
        )["customer_360"]


FEEDS_TO_MARTS_SQL = f"""
WITH {VETTED_FEEDS_SQL} {build_customer_view_sql("accepted")}
ORDER BY sum(amount_usd_minor) DESC NULLS LAST, customer_id LIMIT 20
"""


def ingest_rerun_and_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Simulate recovery: run a full ingest, then interrupt the next hour's run before it publishes and restart it.

    Returns counts per squad, which should cover only the second run's events and each run's quarantined rows once.
    """
    with inputs.delivered(spark, inputs.feeds(spark, data_dir)) as folders:
        store = EventStore(spark, folders.store)
        first_run_counts = ingest(spark, folders, run_time)

        second_run_time = run_time + timedelta(hours=1)
        with screened_feeds(spark, folders, second_run_time):
            retained_count = store.read().filter(col("ingested_at") == run_time).count()
        if retained_count != sum(counts.valid for counts in first_run_counts.values()):
            raise IntegrityError("the stopped run changed the published store")
        ingest(spark, folders, second_run_time)

    events = store.read().withColumnRenamed("source_squad", "squad")
    event_stats = events.groupBy("squad").agg(
        count("*").alias("stored_events"),
        count_distinct("event_id").alias("distinct_events"),
        F.min("ingested_at").alias("oldest_ingested_at"),
    )
    quarantine_stats = (
        read_quarantine(spark, folders.quarantine)
        .groupBy("squad")
        .agg(
            count_distinct("run_name").alias("quarantine_runs"),
            count("*").alias("quarantined_rows"),
        )
    )
    squads = spark.range(1).select(explode(lit(list(SQUADS.squads))).alias("squad"))
    return (
        squads.join(event_stats, "squad", "left")
        .join(quarantine_stats, "squad", "left")
        .fillna(0)
    )


INGEST_RERUN_AND_RESTART_SQL = f"""
WITH {VETTED_FEEDS_SQL}
SELECT source_squad AS squad,
    count(event_id) FILTER (error_kind IS NULL) AS stored_events,
    count(DISTINCT event_id) FILTER (error_kind IS NULL) AS distinct_events,
    min(ingested_at + INTERVAL 1 HOUR) FILTER (error_kind IS NULL) AS oldest_ingested_at,
    2 * least(count(error_kind), 1) AS quarantine_runs,
    2 * count(error_kind) AS quarantined_rows
FROM kinds LEFT JOIN vetted USING (source_squad) GROUP BY source_squad
"""


def cold_start_monitoring(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Start monitoring twice with no existing store and return the second health status. Only the first run ingests."""
    with inputs.delivered(spark, inputs.feeds(spark, data_dir)) as folders:
        start_monitoring(spark, folders, run_time)
        health = start_monitoring(spark, folders, run_time)
    return health.select(
        "events", "quarantined_rows", "quarantine_rate_pct", "overdue_bills", "health"
    )


COLD_START_MONITORING_SQL = f"""
WITH {VETTED_FEEDS_SQL}
SELECT count(*) - count(error_kind) AS events, count(error_kind) AS quarantined_rows,
    100 * count(error_kind) / greatest(count(*), 1) AS quarantine_rate_pct,
    count(*) FILTER (error_kind IS NULL AND event_type = 'bill_scheduled' AND initiated_at < DATE '2026-04-27')
        AS overdue_bills,
    CASE WHEN quarantine_rate_pct >= 5 THEN 'crit'
        WHEN quarantine_rate_pct >= 2 OR overdue_bills > 30 THEN 'warn' ELSE 'ok' END AS health
FROM vetted
"""


def _copy_store(spark: SparkSession, data_dir: str, folders: IngestPaths) -> EventStore:
    store = EventStore(spark, folders.store)
    store.replace(inputs.events(spark, data_dir))
    return store


def merge_feeds_into_store(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Upsert the feeds into a copy of the store and return its rows labeled ``updated``, ``inserted`` or ``kept``."""
    with inputs.delivered(spark, inputs.feeds(spark, data_dir)) as folders:
        store = _copy_store(spark, data_dir, folders)
        actions = merge(spark, folders, run_time)
    return (
        store.read()
        .select(*_MERGE_COLUMNS)
        .join(actions, "event_id", "left")
        .fillna("kept", "action")
    )


MERGE_FEEDS_INTO_STORE_SQL = f"""
WITH {VETTED_FEEDS_SQL},
incoming AS (
    SELECT {", ".join(_MERGE_COLUMNS)} FROM accepted
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp DESC, amount_minor DESC,
        source_squad, event_type, status, currency, customer_id) = 1
)
SELECT *, if(event_id IN (SELECT event_id FROM payment_events), 'updated', 'inserted') AS action FROM incoming
UNION ALL
SELECT {", ".join(_MERGE_COLUMNS)}, 'kept' FROM payment_events ANTI JOIN incoming USING (event_id)
"""


def backfill_date_range(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Backfill one week from the feeds into a copy of the store and return totals for every partition."""
    with inputs.delivered(spark, inputs.feeds(spark, data_dir)) as folders:
        store = _copy_store(spark, data_dir, folders)
        replaced_partitions = backfill(spark, folders, run_time, *BACKFILL_WEEK)
    return compute_partition_totals(store.read()).withColumn(
        "replaced", store.is_among(replaced_partitions)
    )


BACKFILL_DATE_RANGE_SQL = f"""
WITH {VETTED_FEEDS_SQL},
incoming AS (SELECT * FROM accepted WHERE event_date BETWEEN DATE '2026-04-13' AND DATE '2026-04-19'),
final AS (
    SELECT event_date, payment_type, event_id, amount_usd_minor, true AS replaced FROM incoming
    UNION ALL
    SELECT event_date, payment_type, event_id, amount_usd_minor, false
    FROM payment_events ANTI JOIN incoming USING (event_date, payment_type)
)
SELECT event_date, payment_type, count(*) AS events, count(DISTINCT event_id) AS distinct_events,
    coalesce(sum(amount_usd_minor), 0)::BIGINT AS amount_usd_minor, replaced
FROM final GROUP BY ALL
"""
