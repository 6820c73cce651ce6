"""Freshness, volume and health metrics for the data quality dashboard."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    format_string,
    isnull,
    lit,
    when,
)

from paycanon.functions.money import exact_sum, to_major_units
from paycanon.functions.numbers import zero_if_null, percent
from paycanon.functions.times import (
    day_start,
    to_utc,
    micros_since_midnight,
    seconds_between,
    utc_date,
)
from paycanon.operators.lifecycle import is_overdue_bill
from paycanon.operators.rejections import (
    CRITICAL_RATE_PCT,
    TARGET_RATE_PCT,
    error_class,
    quarantine_level,
    with_quarantine_rate,
)
from paycanon.operators.relational import grand_total, top_rows
from paycanon.operators.selection import (
    SETTLED,
    EVENT_WEIGHT_COLUMN,
    event_count,
    events_per_row,
)

# An overdue bill count above this threshold triggers a warning.
OVERDUE_BILLS_LIMIT = 30

EXPLORER_ROWS = range(10, 501)
_EXPLORER_COLUMNS = (
    "event_timestamp",
    "source_squad",
    "event_type",
    "status",
    "amount_minor",
    "currency",
    "amount_usd_minor",
    "customer_id",
    "counterparty_id",
    "counterparty_name",
    "correlation_id",
)


def build_daily_rollup(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into a few rows per day, so that multiple dashboard tables share one scan.

    Functions that accept a rollup return the same result as for the raw events. Events at exactly
    midnight are grouped separately, because midnight can be a period's inclusive upper bound.
    """
    return (
        events.groupBy(
            "source_squad",
            "payment_type",
            "event_type",
            "status",
            "currency",
            utc_date("event_timestamp").alias("day"),
            (micros_since_midnight("event_timestamp") == 0).alias("at_midnight"),
            isnull("amount_usd_minor").alias("lacks_usd"),
            when(col("status") == "pending", utc_date("initiated_at")).alias(
                "pending_since"
            ),
        )
        .agg(
            count("*").alias(EVENT_WEIGHT_COLUMN),
            exact_sum("amount_usd_minor").alias("amount_usd_minor"),
            F.max("event_timestamp").alias("event_timestamp"),
            F.min("initiated_at").alias("initiated_at"),
        )
        .drop("day", "at_midnight", "lacks_usd", "pending_since")
    )


def settled_usd() -> Column:
    """Return an aggregate that sums settled USD volume, defaulting to 0."""
    return to_major_units(_settled_usd_minor(lit(True)))


def _settled_usd_minor(condition: Column) -> Column:
    return zero_if_null(
        exact_sum(when(expr(SETTLED) & condition, col("amount_usd_minor")))
    )


def key_figures(events: DataFrame, quarantine: DataFrame, now: datetime) -> DataFrame:
    """Return one row of volume, distinct customer, freshness and quarantine metrics."""
    latest_event_at = F.max("event_timestamp")
    metrics_df = events.agg(
        count("*").alias("events"),
        settled_usd().alias("settled_usd"),
        count_distinct("customer_id").alias("distinct_customers"),
        latest_event_at.alias("latest_event_at"),
        (seconds_between(latest_event_at, lit(to_utc(now))) / 3600).alias(
            "hours_since_latest"
        ),
    )
    error_class_count = quarantine.select(count_distinct(error_class())).scalar()
    return with_quarantine_rate(metrics_df, quarantine).select(
        *metrics_df.columns,
        "quarantined_rows",
        error_class_count.alias("error_classes"),
        "quarantine_rate_pct",
    )


def compute_health_status(
    events: DataFrame, quarantine: DataFrame, as_of: date
) -> DataFrame:
    """Return one row with the on-call health status: ``ok``, ``warn`` or ``crit``.

    The status is based on the quarantine rate and the overdue bill count. Also accepts a rollup.
    """
    counts_df = events.agg(
        event_count(events).alias("events"),
        event_count(events, is_overdue_bill(as_of)).alias("overdue_bills"),
    )
    severity_df = with_quarantine_rate(counts_df, quarantine).select(
        "events",
        "quarantined_rows",
        "quarantine_rate_pct",
        quarantine_level("quarantined_rows", expr("events + quarantined_rows")).alias(
            "quarantine_level"
        ),
        "overdue_bills",
        when(col("overdue_bills") > OVERDUE_BILLS_LIMIT, "warn")
        .otherwise("ok")
        .alias("overdue_level"),
    )
    max_severity = expr("if(quarantine_level = 'ok', overdue_level, quarantine_level)")
    return severity_df.withColumn("health", max_severity).withColumn(
        "message", _health_message()
    )


def _health_message() -> Column:
    threshold_pct = when(
        col("quarantine_level") == "crit", CRITICAL_RATE_PCT
    ).otherwise(TARGET_RATE_PCT)
    quarantine_message = format_string(
        "the quarantine rate is %.2f%% (limit %d%%)",
        "quarantine_rate_pct",
        threshold_pct,
    )
    overdue_message = format_string(
        f"%d scheduled bills are overdue (limit {OVERDUE_BILLS_LIMIT})", "overdue_bills"
    )
    issues = concat_ws(
        " and ",
        when(col("quarantine_level") != "ok", quarantine_message),
        when(col("overdue_level") != "ok", overdue_message),
    )
    return when(col("health") == "ok", "No issues found.").otherwise(
        format_string("Needs a look: %s.", issues)
    )


def week_over_week(events: DataFrame, as_of: date) -> DataFrame:
    """Return one row comparing the seven days ending at 00:00 UTC on ``as_of`` with the prior seven days.

    Both bounds of the latest period are inclusive. Also accepts a rollup.
    """
    two_weeks_df = events.filter(
        col("event_timestamp").between(day_start(as_of, -14), day_start(as_of))
    )
    is_last_week = col("event_timestamp") >= day_start(as_of, -7)
    weight = events_per_row(events)
    totals_df = two_weeks_df.agg(
        zero_if_null(F.sum(when(is_last_week, weight))).alias("events_last"),
        zero_if_null(F.sum(when(~is_last_week, weight))).alias("events_prior"),
        _settled_usd_minor(is_last_week).alias("minor_last"),
        _settled_usd_minor(~is_last_week).alias("minor_prior"),
    )
    return totals_df.select(
        "events_last",
        "events_prior",
        percent(expr("events_last - events_prior"), "events_prior").alias(
            "events_delta_pct"
        ),
        to_major_units("minor_last").alias("volume_last_usd"),
        to_major_units("minor_prior").alias("volume_prior_usd"),
        percent(expr("minor_last - minor_prior"), "minor_prior").alias(
            "volume_delta_pct"
        ),
    )


def daily_events(events: DataFrame) -> DataFrame:
    """Count events per UTC day and squad. Also accepts a rollup."""
    return events.groupBy(
        utc_date("event_timestamp").alias("event_day"), "source_squad"
    ).agg(F.sum(events_per_row(events)).alias("events"))


def outcome_mix(events: DataFrame) -> DataFrame:
    """Count events per squad and status, with each status's share of the squad total. Also accepts a rollup."""
    status_counts_df = events.groupBy("source_squad", "status").agg(
        F.sum(events_per_row(events)).alias("events")
    )
    squad_total = F.sum("events").over(Window.partitionBy("source_squad"))
    return status_counts_df.withColumn("share_pct", percent("events", squad_total))


def settled_share(events: DataFrame) -> DataFrame:
    """Sum settled USD volume per payment type, with its share of the grand total. Also accepts a rollup."""
    volumes_df = (
        events.filter(SETTLED)
        .groupBy("payment_type")
        .agg(zero_if_null(exact_sum("amount_usd_minor")).alias("usd_minor"))
    )
    return volumes_df.select(
        "payment_type",
        to_major_units("usd_minor").alias("volume_usd"),
        percent("usd_minor", grand_total(volumes_df, "usd_minor")).alias("share_pct"),
    )


def compute_partition_totals(events: DataFrame) -> DataFrame:
    """Compute control totals per event date and payment type: row count, distinct event IDs and USD minor units."""
    return events.groupBy("event_date", "payment_type").agg(
        count("*").alias("events"),
        count_distinct("event_id").alias("distinct_events"),
        zero_if_null(F.sum("amount_usd_minor")).alias("amount_usd_minor"),
    )


def get_latest_events(
    events: DataFrame, rows: int = 50, with_raw_payload: bool = False
) -> DataFrame:
    """Return the latest events for support staff to inspect."""
    if rows not in EXPLORER_ROWS:
        raise ValueError(
            f"rows must be from {EXPLORER_ROWS[0]} to {EXPLORER_ROWS[-1]}, not {rows}"
        )
    # Find the cutoff from the timestamp column first, so that the wide scan can skip nearly all files.
    latest_timestamps_df = (
        events.select("event_timestamp").orderBy(desc("event_timestamp")).limit(rows)
    )
    candidates_df = events.filter(
        col("event_timestamp")
        >= latest_timestamps_df.select(F.min("event_timestamp")).scalar()
    )
    projected_df = candidates_df.select(
        *_EXPLORER_COLUMNS, *(["raw_payload"] if with_raw_payload else [])
    )
    return top_rows(projected_df, desc("event_timestamp"), rows)
