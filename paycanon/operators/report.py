"""Analyst report tables: summary metrics, sample events and marts reshaped for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct

from paycanon.functions.numbers import percent
from paycanon.operators.marts import PRODUCTS
from paycanon.operators.monitoring import settled_usd
from paycanon.operators.rejections import with_quarantine_rate
from paycanon.operators.relational import deduplicate_by_key, row_count

_SAMPLE_COLUMNS = (
    "event_type",
    "amount_minor",
    "currency",
    "amount_usd_minor",
    "status",
    "customer_id",
    "counterparty_type",
    "counterparty_id",
)


def compute_summary_metrics(events: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return a single row of metrics covering the whole store and all quarantine runs."""
    metrics = events.agg(
        count("*").alias("events"),
        settled_usd().alias("settled_usd"),
        count_distinct("customer_id").alias("distinct_customers"),
        # A second distinct count would triple this aggregation's input; scanning the column separately is cheap.
        row_count(events.select("source_squad").distinct()).alias("squads"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
    )
    return with_quarantine_rate(metrics, quarantine).withColumnRenamed(
        "events", "total_events"
    )


def sample_per_squad(events: DataFrame) -> DataFrame:
    """Return each squad's earliest event, to show that different exports map to one schema."""
    order_by = ("event_timestamp", "event_id", *_SAMPLE_COLUMNS)
    earliest = deduplicate_by_key(
        events.select("source_squad", *order_by), ["source_squad"], least=order_by
    )
    return earliest.drop("event_timestamp", "event_id")


def compute_failure_shares(breakdown: DataFrame) -> DataFrame:
    """Label each row of the failure mart (a small top-N table) and compute its share of the listed failures."""
    return breakdown.select(
        "source_squad",
        "status_reason",
        concat_ws(" | ", "source_squad", "status_reason").alias("label"),
        "failures",
        percent("failures", F.sum("failures").over(Window.partitionBy())).alias(
            "share_pct"
        ),
    )


def unpivot_latency_metrics(latency: DataFrame) -> DataFrame:
    """Unpivot the capture latency mart to one row per statistic."""
    metrics = [
        col(f"{name.lower()}_seconds").alias(name)
        for name in ("Min", "p50", "p95", "p99", "Max")
    ]
    unpivoted = latency.unpivot("captured_events", metrics, "metric", "seconds")
    return unpivoted.select("metric", "seconds", "captured_events")


def unpivot_product_volume(customers: DataFrame) -> DataFrame:
    """Unpivot the customer mart to one row per customer and product."""
    volumes = [
        col(f"{prefix}_volume_usd").alias(payment_type)
        for payment_type, prefix in PRODUCTS.items()
    ]
    return customers.unpivot(
        ["customer_id", "products_used"], volumes, "payment_type", "volume_usd"
    )
