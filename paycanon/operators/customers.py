"""Customer analytics: product usage, spending categories and top counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    sequence,
    try_element_at,
    xxhash64,
)

from paycanon.functions.json_text import decode_object
from paycanon.functions.money import exact_sum, to_major_units
from paycanon.functions.numbers import zero_if_null, percent
from paycanon.functions.text import lookup
from paycanon.functions.times import utc_date, utc_month
from paycanon.operators.marts import PRODUCTS
from paycanon.operators.selection import SETTLED

# Maps each payment type to the ``counterparty_metadata`` key that holds its spending category.
CATEGORY_KEYS = {"card": "mcc", "bill_payment": "biller_category"}

ACTIVITY_WINDOWS = (1, 7, 30)

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

# This many counters keeps the frequent-items sketch's error below 0.05% of the row count.
_SKETCH_COUNTERS = 10_000
# Shares of 1% or more must be included and shares under 0.5% excluded, so use the midpoint as the threshold.
_HEAVY_SHARE = 0.0075


def halal_spend(events: DataFrame, spend_classes: DataFrame) -> DataFrame:
    """Aggregate settled card and bill spending by customer, UTC month and spend class.

    Spending whose category is unknown or not listed in ``spend_classes`` is ``unclassified``.
    """
    categorized_events = (
        events.filter(expr(SETTLED) & col("payment_type").isin(*CATEGORY_KEYS))
        .withColumn("code_kind", lookup(CATEGORY_KEYS, col("payment_type")))
        .withColumn(
            "category_code",
            try_element_at(decode_object("counterparty_metadata"), "code_kind"),
        )
    )
    spending = (
        categorized_events.join(spend_classes, ["code_kind", "category_code"], "left")
        .fillna("unclassified", "spend_class")
        .groupBy(
            "customer_id", utc_month("event_timestamp").alias("month"), "spend_class"
        )
        .agg(
            count("*").alias("events"),
            zero_if_null(F.sum("amount_usd_minor")).alias("spend_usd_minor"),
        )
    )
    month_total = exact_sum("spend_usd_minor").over(
        Window.partitionBy("customer_id", "month")
    )
    return spending.withColumn("share_pct", percent("spend_usd_minor", month_total))


def product_overlap(events: DataFrame) -> DataFrame:
    """Return customer counts and settled volume for each of the seven product combinations."""
    product_flags = {
        f"uses_{prefix}": col("payment_type") == name
        for name, prefix in PRODUCTS.items()
    }
    customers = (
        events.filter(expr(SETTLED) & col("payment_type").isin(*PRODUCTS))
        .groupBy("customer_id")
        .agg(
            *(
                bool_or(is_product).alias(name)
                for name, is_product in product_flags.items()
            ),
            count("*").alias("events"),
            exact_sum("amount_usd_minor").alias("usd_minor"),
        )
    )
    combinations = customers.groupBy(*product_flags).agg(
        count("*").alias("customers"),
        F.sum("events").alias("events"),
        to_major_units(zero_if_null(F.sum("usd_minor"))).alias("volume_usd"),
    )
    share = percent("customers", F.sum("customers").over(Window.partitionBy()))
    return combinations.select(
        *product_flags,
        "customers",
        share.alias("customer_share_pct"),
        "events",
        "volume_usd",
    )


def estimated_active_customers(events: DataFrame) -> DataFrame:
    """Estimate distinct paying customers per payment type and UTC day over trailing 1, 7 and 30 day windows.

    Events are scanned once to build daily HyperLogLog sketches, which are then merged for each window.
    """
    daily_sketches = (
        events.filter(SETTLED)
        .groupBy(utc_date("event_timestamp").alias("day"), "payment_type")
        .agg(
            count("*").alias("events"),
            # Hash the ids because the sketch ignores empty strings, which are valid customer ids.
            hll_sketch_agg(xxhash64("customer_id"), _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {days}, sketch, NULL))) AS customers_{days}d"
        )
        for days in ACTIVITY_WINDOWS
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVITY_WINDOWS) - 1)))
        )
        .groupBy(date_add("day", "age").alias("event_day"), "payment_type")
        .agg(expr("sum(events) FILTER (WHERE age = 0) AS events"), *estimates)
        .filter("events IS NOT NULL")
    )


def estimated_heavy_counterparties(events: DataFrame) -> DataFrame:
    """Find heavy hitters: counterparties with at least 1% of a payment type's settled events, and none under 0.5%.

    Each task shuffles one fixed-size sketch per payment type, regardless of counterparty cardinality.
    """
    max_heavy_hitters = int(1 / _HEAVY_SHARE) + 1
    top_k_by_type = (
        events.filter(SETTLED)
        .groupBy("payment_type")
        .agg(
            count("*").alias("type_events"),
            expr(
                f"approx_top_k(counterparty_id, {max_heavy_hitters}, {_SKETCH_COUNTERS}) AS leaders"
            ),
        )
    )
    candidates = top_k_by_type.select(
        "payment_type",
        inline("leaders").alias("counterparty_id", "estimated_events"),
        "type_events",
    )
    return candidates.filter(
        col("estimated_events") >= col("type_events") * _HEAVY_SHARE
    )
