"""Shadow mode: a squad maintains its own ledger until it has reconciled with the store for two weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr

from paycanon.functions.money import exact_sum
from paycanon.functions.numbers import zero_if_null
from paycanon.functions.times import utc_date

# A day is green if amounts match exactly and row counts differ by less than one in this many rows (0.01%).
ROWS_PER_TOLERATED_DIFFERENCE = 10_000
GREEN_DAYS_TO_EXIT = 14


def reconcile_daily(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute row count and amount differences between the ledger and the store per squad and UTC day.

    Amounts are compared per currency, so discrepancies in different currencies cannot cancel out.
    """
    daily_totals = (
        _compare_totals_by_key(events, ledger, "squad", "business_day", "currency")
        .groupBy("squad", "business_day")
        .agg(
            F.sum("ledger_rows").alias("ledger_rows"),
            F.sum("store_rows").alias("store_rows"),
            expr("bigint(sum(abs(store_minor - ledger_minor))) AS amount_gap_minor"),
        )
        .withColumn("row_gap", expr("abs(ledger_rows - store_rows)"))
    )
    return daily_totals.selectExpr(
        "squad",
        "business_day",
        "ledger_rows",
        "store_rows",
        "try_divide(100D * row_gap, ledger_rows) AS row_delta_pct",
        "amount_gap_minor",
        f"row_gap * {ROWS_PER_TOLERATED_DIFFERENCE} < ledger_rows AND amount_gap_minor = 0 AS green",
    )


def find_mismatches(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return event-level mismatches between the ledger and the store, ignoring dates."""
    keys = ("squad", "source_event_id", "event_type")
    findings = _compare_totals_by_key(events, ledger, *keys).selectExpr(
        *keys,
        "ledger_rows",
        "store_rows",
        "bigint(ledger_minor) AS ledger_minor",
        "bigint(store_minor) AS store_minor",
        """CASE WHEN store_rows = 0 THEN 'missing_in_store'
                WHEN ledger_rows = 0 THEN 'missing_in_ledger'
                WHEN ledger_rows <> store_rows THEN 'row_count'
                WHEN ledger_minor <> store_minor THEN 'amount' END AS finding""",
    )
    return findings.filter("finding IS NOT NULL")


def _compare_totals_by_key(
    events: DataFrame, ledger: DataFrame, *keys: str
) -> DataFrame:
    """Total each side's rows and minor-unit amounts per key, aggregating a union instead of using an outer join."""
    common_columns = ("source_event_id", "event_type", "currency")
    ledger_rows = ledger.selectExpr(
        "squad",
        *common_columns,
        "booked_at AS time",
        "true AS booked",
        "bigint(amount * 100) AS ledger_minor",
    )
    store_rows = events.selectExpr(
        "source_squad AS squad",
        *common_columns,
        "event_timestamp AS time",
        "false AS booked",
        "amount_minor",
    )
    return (
        ledger_rows.unionByName(store_rows, allowMissingColumns=True)
        .withColumn("business_day", utc_date("time"))
        .groupBy(*keys)
        .agg(
            expr("count_if(booked) AS ledger_rows"),
            expr("count_if(NOT booked) AS store_rows"),
            zero_if_null(exact_sum("ledger_minor")).alias("ledger_minor"),
            zero_if_null(exact_sum("amount_minor")).alias("store_minor"),
        )
    )


def find_green_streaks(reconciliation: DataFrame) -> DataFrame:
    """Find each squad's streaks of consecutive green days in the output of :func:`reconcile_daily`."""
    # Gaps and islands: the date minus its row number among green days is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("squad").orderBy("business_day")
    )
    return (
        reconciliation.filter("green")
        .withColumn("streak", date_sub("business_day", row_number))
        .groupBy("squad", "streak")
        .agg(
            F.min("business_day").alias("first_day"),
            F.max("business_day").alias("last_day"),
            count("*").cast("int").alias("green_days"),
            F.sum("store_rows").alias("store_rows"),
        )
        .withColumn("meets_exit", col("green_days") >= GREEN_DAYS_TO_EXIT)
        .drop("streak")
    )
