"""Payment completion latency and ingestion freshness metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, percentile_approx

from paycanon.functions.json_text import decode_object
from paycanon.functions.times import (
    MICROS_PER_SECOND,
    micros_to_seconds,
    micros_between,
    seconds_between,
    utc_date,
    utc_week,
)
from paycanon.operators.marts import destination_country
from paycanon.operators.percentiles import exact_percentiles
from paycanon.operators.selection import SETTLED, SETTLED_TRANSFER

FRESHNESS_TARGET_SECONDS = 30


def compute_freshness_slo(
    events: DataFrame, target_seconds: int = FRESHNESS_TARGET_SECONDS
) -> DataFrame:
    """Report whether 95% of events were ingested within the target, per squad and UTC ingestion date.

    Events ingested before their event time, such as scheduled bills, are excluded.
    """
    group_keys = ["source_squad", "load_day"]
    lags_df = events.select(
        "source_squad",
        utc_date("ingested_at").alias("load_day"),
        micros_between("event_timestamp", "ingested_at").alias("lag"),
    ).filter("lag >= 0")
    lag_stats_df = exact_percentiles(
        lags_df,
        group_keys,
        "lag",
        (95,),
        count_above=target_seconds * MICROS_PER_SECOND,
    )
    return lag_stats_df.select(
        *group_keys,
        col("n").alias("events"),
        col("above").alias("late_events"),
        micros_to_seconds("p95").alias("p95_seconds"),
        micros_to_seconds("highest").alias("max_seconds"),
        expr("100 * above <= 5 * n AS meets_target"),
    )


def compute_settlement_times(events: DataFrame) -> DataFrame:
    """Compute the exact median, p95 and maximum settlement time in seconds, per country and transfer type."""
    transfer_type = decode_object("payment_method_details")["transfer_type"]
    durations_df = events.filter(SETTLED_TRANSFER).select(
        destination_country().alias("country"),
        coalesce(transfer_type, lit("(none)")).alias("transfer_type"),
        micros_between("initiated_at", "completed_at").alias("duration"),
    )
    return exact_percentiles(
        durations_df, ["country", "transfer_type"], "duration", (50, 95)
    ).select(
        "country",
        "transfer_type",
        col("n").alias("transfers"),
        micros_to_seconds("p50").alias("p50_seconds"),
        micros_to_seconds("p95").alias("p95_seconds"),
        micros_to_seconds("highest").alias("max_seconds"),
    )


def estimate_completion_times(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate completion time percentiles in seconds, per UTC week and payment type.

    Uses mergeable sketches in a single scan. Counts, minimums and maximums are exact; percentiles
    have a relative rank error of at most ``1 / accuracy``.
    """
    weekly_stats_df = (
        events.filter(f"{SETTLED} AND completed_at IS NOT NULL")
        .withColumn("seconds", seconds_between("initiated_at", "completed_at"))
        .groupBy(utc_week("event_timestamp").alias("week_start"), "payment_type")
        .agg(
            count("*").alias("events"),
            F.min("seconds").alias("min_seconds"),
            percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy).alias(
                "estimates"
            ),
            F.max("seconds").alias("max_seconds"),
        )
    )
    return weekly_stats_df.selectExpr(
        "week_start",
        "payment_type",
        "events",
        "min_seconds",
        "estimates[0] AS p50_seconds",
        "estimates[1] AS p95_seconds",
        "estimates[2] AS p99_seconds",
        "max_seconds",
    )
