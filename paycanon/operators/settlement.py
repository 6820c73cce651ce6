"""Net settlement: settlements minus reversals and refunds, with each payment counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from paycanon.functions.money import exact_sum
from paycanon.functions.numbers import zero_if_null
from paycanon.functions.times import utc_month
from paycanon.operators.selection import SETTLED

RETURNED = "status IN ('reversed', 'refunded')"

# Squads reuse IDs, so the key includes customer and currency to help distinguish payments.
_SETTLEMENT_KEY = ("source_squad", "correlation_id", "customer_id", "currency")


def compute_monthly_net_settlement(events: DataFrame) -> DataFrame:
    """Aggregate settled and returned payment counts and amounts per UTC month, squad and currency.

    Only the most recently ingested settlement and return of each payment count, each in its own event
    month. Returns of payments that never settled are excluded because no funds moved.
    """
    latest_expr = "max(struct(ingested_at, amount_minor, event_timestamp))"
    movements = (
        events.filter(f"{SETTLED} OR {RETURNED}")
        .groupBy(*_SETTLEMENT_KEY)
        .agg(
            expr(f"{latest_expr} FILTER (WHERE {SETTLED}) AS settled"),
            expr(f"{latest_expr} FILTER (WHERE {RETURNED}) AS returned"),
        )
        .filter("settled IS NOT NULL")
        .unpivot(
            ["source_squad", "currency"], ["settled", "returned"], "kind", "movement"
        )
        .filter("movement IS NOT NULL")
    )

    def sum_amount(kind: str) -> Column:
        return zero_if_null(
            exact_sum(when(col("kind") == kind, col("movement.amount_minor")))
        )

    return movements.groupBy(
        utc_month("movement.event_timestamp").alias("month"), "source_squad", "currency"
    ).agg(
        expr("count_if(kind = 'settled') AS settled_payments"),
        sum_amount("settled").cast("bigint").alias("gross_minor"),
        expr("count_if(kind = 'returned') AS returned_payments"),
        sum_amount("returned").cast("bigint").alias("returned_minor"),
        (sum_amount("settled") - sum_amount("returned"))
        .cast("bigint")
        .alias("net_minor"),
    )
