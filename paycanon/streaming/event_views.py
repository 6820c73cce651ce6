"""Streaming views over canonical events. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    size,
    struct,
    window,
)

from paycanon.functions.money import to_major_units, widen_for_sum
from paycanon.functions.numbers import percent
from paycanon.functions.times import seconds_between, utc_date
from paycanon.operators.lifecycle import (
    PAYMENT_KEY,
    filter_auths_and_captures,
    with_status_rank,
)
from paycanon.operators.marts import customer_aggregates
from paycanon.operators.selection import FAILED, SETTLED
from paycanon.streaming.runtime import deduplicate_stream
from paycanon.streaming.views import StreamingView, RunningTotals


class DailyVolume(RunningTotals):
    """Settled event count and USD volume per UTC day and payment type. Replays are deduplicated, however late."""

    keys = ("event_day", "payment_type")
    sums = ("event_count", "usd_minor")
    columns = "event_day DATE, payment_type STRING, event_count BIGINT, usd_minor DECIMAL(38, 0)"

    def follow(self, source_df: DataFrame) -> DataFrame:
        dedup_columns = (
            "event_id",
            "payment_type",
            "event_timestamp",
            "amount_usd_minor",
        )
        return deduplicate_stream(source_df.filter(SETTLED), dedup_columns).select(
            utc_date("event_timestamp").alias("event_day"),
            "payment_type",
            lit(1).alias("event_count"),
            widen_for_sum("amount_usd_minor").alias("usd_minor"),
        )

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumn("gross_volume_usd", to_major_units("usd_minor"))
            .drop("usd_minor")
        )


class FailureWindows(StreamingView):
    """Each squad's failure rate over seven-day sliding windows that start at every UTC midnight."""

    keys = ("window_start", "source_squad")
    columns = """window_start TIMESTAMP, window_end TIMESTAMP, source_squad STRING,
                 total_events BIGINT, failures BIGINT, failure_rate_pct DOUBLE"""

    def follow(self, source_df: DataFrame) -> DataFrame:
        windowed_df = source_df.groupBy(
            window("event_timestamp", "7 days", "1 day"), "source_squad"
        ).agg(
            count("*").alias("total_events"), count_if(expr(FAILED)).alias("failures")
        )
        return windowed_df.withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "failure_rate_pct": percent("failures", "total_events"),
            }
        )


class CaptureMatches(StreamingView):
    """Card authorizations matched to their first capture, or marked as open if there is none.

    State holds two timestamps per payment, so an out-of-order capture is retained until its authorization arrives.
    """

    keys = ("correlation_id",)
    columns = """correlation_id STRING, authorized_at TIMESTAMP, captured_at TIMESTAMP,
                 latency_seconds DOUBLE, is_open BOOLEAN"""

    def follow(self, source_df: DataFrame) -> DataFrame:
        return (
            filter_auths_and_captures(source_df)
            .groupBy("correlation_id")
            .agg(
                expr("min(if(is_capture, NULL, event_timestamp)) AS authorized_at"),
                expr("min(if(is_capture, event_timestamp, NULL)) AS captured_at"),
            )
            .filter("authorized_at IS NOT NULL")
            .withColumn(
                "latency_seconds", seconds_between("authorized_at", "captured_at")
            )
            .withColumn("is_open", isnull("captured_at"))
        )


class PaymentStatus(StreamingView):
    """The current status of each payment. A late pending event never overrides a settled status."""

    keys = PAYMENT_KEY
    columns = """source_squad STRING, correlation_id STRING, status STRING, amount_minor BIGINT,
                 event_timestamp TIMESTAMP, ingested_at TIMESTAMP"""

    def follow(self, source_df: DataFrame) -> DataFrame:
        ranked_status = struct(
            "status_rank", "ingested_at", "event_timestamp", "amount_minor", "status"
        )
        payments_df = (
            with_status_rank(source_df)
            .groupBy(*PAYMENT_KEY)
            .agg(F.max(ranked_status).alias("standing"))
        )
        return payments_df.select(*PAYMENT_KEY, "standing.*")


class Customer360(StreamingView):
    """Per-customer aggregates across all products, with the same columns as the customer mart."""

    keys = ("customer_id",)
    columns = """customer_id STRING, card_events BIGINT, card_volume_usd DOUBLE,
                 transfer_events BIGINT, transfer_volume_usd DOUBLE, bill_events BIGINT, bill_volume_usd DOUBLE,
                 total_events BIGINT, total_volume_usd DOUBLE, products_used BIGINT"""

    def follow(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.filter(SETTLED)
            .withColumns(
                {"events": lit(1), "usd_minor": widen_for_sum("amount_usd_minor")}
            )
            .groupBy("customer_id")
            # Streaming does not support countDistinct. The set holds one entry per product, not per event.
            .agg(
                *customer_aggregates(),
                size(collect_set("payment_type")).alias("products_used"),
            )
        )
