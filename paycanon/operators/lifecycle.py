"""Reconstruct payment lifecycles from events and find payments that are still open.

A payment is keyed by ``source_squad`` and ``correlation_id``, because two squads may issue the same ID.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    try_subtract,
    when,
)

from paycanon.functions.text import lookup
from paycanon.functions.times import day_start, seconds_between, utc_date
from paycanon.operators.relational import skew_aware_join, top_rows, top_rows_with_total
from paycanon.operators.selection import (
    CARD_AUTHORIZATION,
    CARD_CAPTURE,
    SETTLED,
    event_count,
)
from paycanon.schema import CLOSED_STATUSES, OPEN_STATUSES, STATUSES

PAYMENT_KEY = ("source_squad", "correlation_id")


def with_status_rank(events: DataFrame) -> DataFrame:
    """Filter to events with a canonical status and add ``status_rank``, its position in the lifecycle."""
    rank = lookup({status: rank for rank, status in enumerate(STATUSES)}, col("status"))
    return events.filter(col("status").isin(*STATUSES)).withColumn("status_rank", rank)


def is_overdue_bill(as_of: date) -> Column:
    """Return a predicate matching pending bill events scheduled before ``as_of``."""
    is_scheduled = expr("payment_type = 'bill_payment' AND status = 'pending'")
    return is_scheduled & (col("initiated_at") < day_start(as_of))


def open_authorizations(
    events: DataFrame, all_events: DataFrame | None = None, top: int = 20
) -> DataFrame:
    """Return the latest uncaptured card authorizations, with the count before the limit in ``open_total``.

    If ``events`` is filtered, pass the full table as ``all_events`` so that captures outside the
    filter still close their authorizations.
    """
    captured_ids_df = (
        (events if all_events is None else all_events)
        .filter(CARD_CAPTURE)
        .select("correlation_id")
        .distinct()
    )
    output_cols = (
        "initiated_at",
        "customer_id",
        "counterparty_name",
        "amount_minor",
        "currency",
        "correlation_id",
    )
    # Pre-aggregate duplicate authorizations into one row with a count before the shuffle.
    auths_df = events.filter(CARD_AUTHORIZATION).groupBy(*output_cols).count()
    open_auths_df = skew_aware_join(
        auths_df, captured_ids_df, ["correlation_id"], "left_anti"
    ).select(*output_cols, "count")
    return top_rows_with_total(open_auths_df, desc("initiated_at"), top, "open_total")


def get_pending_transfers(
    events: DataFrame, top: int = 20, rolled_up: DataFrame | None = None
) -> DataFrame:
    """Return the latest pending transfer events, with ``pending_total`` counted from the rollup if given."""
    is_pending = expr("payment_type = 'transfer' AND status = 'pending'")
    pending_df = events.filter(is_pending).select(
        "initiated_at", "customer_id", "counterparty_id", "amount_minor", "currency"
    )
    total_count = _event_count_subquery(
        events if rolled_up is None else rolled_up, is_pending
    )
    return top_rows(pending_df, desc("initiated_at"), top).withColumn(
        "pending_total", total_count
    )


def overdue_bills(
    events: DataFrame, as_of: date, top: int = 20, rolled_up: DataFrame | None = None
) -> DataFrame:
    """Return the oldest overdue bill events, with ``overdue_total`` counted from the rollup if given."""
    scheduled_date = utc_date("initiated_at").alias("scheduled")
    overdue_df = events.filter(is_overdue_bill(as_of)).select(
        scheduled_date, "customer_id", "counterparty_name", "amount_minor", "currency"
    )
    total_count = _event_count_subquery(
        events if rolled_up is None else rolled_up, is_overdue_bill(as_of)
    )
    return top_rows(overdue_df, asc("scheduled"), top).withColumn(
        "overdue_total", total_count
    )


def _event_count_subquery(events: DataFrame, condition: Column) -> Column:
    return events.filter(condition).select(event_count(events)).scalar()


def payments(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per payment, with its lifecycle stages and final status.

    The final status is chosen by rank rather than by timestamp, because return and failure events
    carry the payment's start time.
    """
    payments_df = (
        with_status_rank(events)
        .groupBy(*PAYMENT_KEY)
        .agg(
            count("*").alias("events"),
            F.min("initiated_at").alias("started_at"),
            F.max("event_timestamp").alias("last_event_at"),
            expr("bit_or(shiftleft(1, status_rank)) AS ranks_seen"),
            F.max("status_rank").alias("final_rank"),
            expr(
                f"max(struct(ingested_at, amount_minor)) FILTER (WHERE {SETTLED}) AS settlement"
            ),
        )
    )
    stage_exprs = (
        f"if(getbit(ranks_seen, {rank}) = 1, '{status}', NULL)"
        for rank, status in enumerate(STATUSES)
    )
    return payments_df.select(
        *PAYMENT_KEY,
        "events",
        "started_at",
        "last_event_at",
        concat_ws(">", *map(expr, stage_exprs)).alias("stages"),
        get(lit(list(STATUSES)), "final_rank").alias("final_status"),
        (col("final_rank") < len(OPEN_STATUSES)).alias("is_open"),
        col("settlement.amount_minor").alias("settled_minor"),
    )


def filter_auths_and_captures(events: DataFrame) -> DataFrame:
    """Filter to card authorizations and captures, and add an ``is_capture`` flag."""
    card_events_df = events.filter(f"({CARD_AUTHORIZATION}) OR ({CARD_CAPTURE})")
    return card_events_df.withColumn("is_capture", expr(CARD_CAPTURE))


def match_auths_to_captures(events: DataFrame) -> DataFrame:
    """Match each payment's first authorization to its first capture, with the latency and amount difference.

    Uses conditional aggregation over a single scan, avoiding the fan-out that duplicates cause in a join.
    ``captures`` counts distinct capture timestamps; more than one suggests a double charge.
    """
    deduplicated_df = (
        filter_auths_and_captures(events)
        .groupBy("correlation_id", "is_capture", col("event_timestamp").alias("time"))
        .agg(F.min("amount_minor").alias("amount"))
    )
    auth_capture_df = deduplicated_df.groupBy("correlation_id").agg(
        expr("min(time) FILTER (WHERE NOT is_capture) AS authorized_at"),
        expr("min(time) FILTER (WHERE is_capture) AS captured_at"),
        expr("min_by(amount, time) FILTER (WHERE NOT is_capture) AS authorized_minor"),
        expr("min_by(amount, time) FILTER (WHERE is_capture) AS captured_minor"),
        expr("count_if(is_capture) AS captures"),
    )
    return auth_capture_df.filter(
        "authorized_at IS NOT NULL AND captured_at IS NOT NULL"
    ).select(
        "correlation_id",
        "authorized_at",
        "captured_at",
        seconds_between("authorized_at", "captured_at").alias("latency_seconds"),
        "authorized_minor",
        "captured_minor",
        try_subtract("captured_minor", "authorized_minor").alias("difference_minor"),
        "captures",
    )


def open_backlog(events: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Count open payments per squad at the end of each day, from ``as_of - days`` through ``as_of``."""
    status = col("status")
    open_intervals_df = (
        events.groupBy(*PAYMENT_KEY)
        .agg(
            utc_date(
                F.min(when(status.isin(*OPEN_STATUSES), col("initiated_at")))
            ).alias("opened"),
            utc_date(
                F.min(when(status.isin(*CLOSED_STATUSES), col("event_timestamp")))
            ).alias("closed"),
        )
        .filter("opened IS NOT NULL")
    )
    # Group payments that are open on the same reporting days into cohorts, so that the date range
    # is exploded for a few hundred cohorts per squad rather than for every payment.
    start_date = lit(as_of - timedelta(days=days))
    end_date_exclusive = lit(as_of + timedelta(days=1))
    cohorts_df = open_intervals_df.groupBy(
        "source_squad",
        greatest(least("opened", end_date_exclusive), start_date).alias("open_from"),
        greatest(least("closed", end_date_exclusive), start_date).alias("closed_from"),
    ).agg(count("*").alias("payments"), F.min("opened").alias("opened"))
    is_open = "open_from <= backlog_day AND backlog_day < closed_from"
    return (
        cohorts_df.withColumn("backlog_day", explode(sequence(start_date, lit(as_of))))
        .groupBy("backlog_day", "source_squad")
        .agg(
            expr(f"sum(if({is_open}, payments, 0)) AS open_payments"),
            expr(
                f"max(datediff(backlog_day, opened)) FILTER (WHERE {is_open}) AS oldest_age_days"
            ),
        )
    )
