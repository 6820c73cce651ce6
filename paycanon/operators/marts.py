"""Core data marts: daily volume, failures, capture latency, top customers and remittance corridors."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    lit,
    substring,
    when,
)

from paycanon.functions.money import exact_sum, to_major_units
from paycanon.functions.numbers import zero_if_null, rounded_percent
from paycanon.functions.text import lookup, upper
from paycanon.functions.times import (
    micros_to_seconds,
    micros_between,
    utc_date,
    utc_week,
)
from paycanon.operators.percentiles import exact_percentiles
from paycanon.operators.selection import (
    CARD_CAPTURE,
    FAILED,
    SETTLED,
    SETTLED_TRANSFER,
    filter_recent_events,
)

VOLUME_DAYS = 30
FAILURE_DAYS = 7

# Maps each payment type in the customer view to its column prefix.
PRODUCTS = {"card": "card", "transfer": "transfer", "bill_payment": "bill"}

# Maps destination account country prefixes to remittance corridor names.
CORRIDORS = {
    "AE": "UAE (domestic)",
    "IN": "India",
    "PH": "Philippines",
    "PK": "Pakistan",
    "BD": "Bangladesh",
    "EG": "Egypt",
}

# The dirham's USD peg, rounded as in regulatory reports.
AED_PER_USD = Decimal("3.67")


def daily_volume(events: DataFrame, as_of: date, days: int = VOLUME_DAYS) -> DataFrame:
    """Aggregate settled event count, USD volume and distinct customers per UTC day and payment type, newest first."""
    return (
        filter_recent_events(events, as_of, days)
        .filter(SETTLED)
        .groupBy(utc_date("event_timestamp").alias("event_date"), "payment_type")
        .agg(
            count("*").alias("event_count"),
            to_major_units(exact_sum("amount_usd_minor")).alias("gross_volume_usd"),
            count_distinct("customer_id").alias("distinct_customers"),
        )
        .orderBy(desc("event_date"), "payment_type")
    )


def failure_breakdown(
    events: DataFrame, as_of: date, days: int = FAILURE_DAYS, top: int = 50
) -> DataFrame:
    """Return the (squad, reason) pairs with the highest recent failure counts. Rates are per pair, not per squad."""
    return (
        filter_recent_events(events, as_of, days)
        .groupBy(
            "source_squad",
            coalesce("status_reason", lit("(none)")).alias("status_reason"),
        )
        .agg(count_if(expr(FAILED)).alias("failures"), count("*").alias("total_events"))
        .filter("failures > 0")
        .withColumn("failure_rate_pct", rounded_percent("failures", "total_events"))
        .orderBy(desc("failures"), "source_squad", "status_reason")
        .limit(top)
    )


def capture_latency(events: DataFrame) -> DataFrame:
    """Return one row of exact authorization-to-capture latency statistics, in seconds to two decimals.

    A capture event carries its authorization timestamp, so no join is needed.
    """
    latencies_df = events.filter(CARD_CAPTURE).select(
        micros_between("initiated_at", "completed_at").alias("latency")
    )
    stat_cols = {
        "min": "lowest",
        "p50": "p50",
        "p95": "p95",
        "p99": "p99",
        "max": "highest",
    }
    return exact_percentiles(latencies_df, (), "latency", (50, 95, 99)).select(
        col("n").alias("captured_events"),
        *(
            micros_to_seconds(F.round(micros_col, -4)).alias(f"{name}_seconds")
            for name, micros_col in stat_cols.items()
        ),
    )


def aggregate_settled_by_product(events: DataFrame, *group_keys: str) -> DataFrame:
    """Count settled events and sum their USD minor units, grouped by ``group_keys`` and payment type."""
    return (
        events.filter(SETTLED)
        .groupBy(*group_keys, "payment_type")
        .agg(
            count("*").alias("events"), exact_sum("amount_usd_minor").alias("usd_minor")
        )
    )


def sum_for_product(column: str, payment_type: str) -> Column:
    """Return an aggregate that sums ``column`` for one payment type in ``PRODUCTS``, defaulting to 0."""
    return zero_if_null(
        expr(f"sum({column}) FILTER (WHERE payment_type = '{payment_type}')")
    )


def customer_aggregates() -> list[Column]:
    """Build the customer view's aggregates. Requires ``payment_type``, ``events`` and ``usd_minor`` columns."""
    agg_exprs = []
    for payment_type, prefix in PRODUCTS.items():
        agg_exprs.append(
            sum_for_product("events", payment_type).alias(f"{prefix}_events")
        )
        agg_exprs.append(
            to_major_units(sum_for_product("usd_minor", payment_type)).alias(
                f"{prefix}_volume_usd"
            )
        )
    agg_exprs.append(F.sum("events").alias("total_events"))
    agg_exprs.append(to_major_units(F.sum("usd_minor")).alias("total_volume_usd"))
    return agg_exprs


def top_customers(events: DataFrame, top: int = 20) -> DataFrame:
    """Return the top customers by settled USD volume, with counts and amounts per product."""
    return (
        aggregate_settled_by_product(events, "customer_id")
        .groupBy("customer_id")
        .agg(
            *customer_aggregates(),
            count("*").alias("products_used"),
            F.sum("usd_minor").alias("ranked_by"),
        )
        .orderBy(desc_nulls_last("ranked_by"), "customer_id")
        .limit(top)
        .drop("ranked_by")
    )


def destination_country() -> Column:
    """Extract a transfer's destination country code from the prefix of its masked account number."""
    return upper(substring("counterparty_id", 1, 2))


def corridor() -> Column:
    """Map a transfer's destination country to its remittance corridor name."""
    return coalesce(lookup(CORRIDORS, destination_country()), lit("Other"))


def remittance_corridors(
    events: DataFrame, aed_per_usd: Decimal = AED_PER_USD
) -> DataFrame:
    """Aggregate settled transfers in USD and AED per UTC week and corridor, newest week then highest volume first."""
    aed_minor = when(col("currency") == "AED", col("amount_minor")).otherwise(
        col("amount_usd_minor") * lit(aed_per_usd)
    )
    return (
        events.filter(SETTLED_TRANSFER)
        .groupBy(
            utc_week("event_timestamp").alias("week_start"),
            corridor().alias("destination"),
        )
        .agg(
            count("*").alias("transfer_count"),
            to_major_units(exact_sum("amount_usd_minor")).alias("volume_usd"),
            to_major_units(F.round(F.sum(aed_minor))).alias("volume_aed_equiv"),
        )
        .orderBy(desc("week_start"), desc_nulls_last("volume_usd"), "destination")
    )
