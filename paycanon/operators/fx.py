"""Foreign exchange: point-in-time revaluation of events and exposure per currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    lead,
    try_subtract,
    unix_date,
    unix_seconds,
)

from paycanon.functions.money import convert_currency
from paycanon.functions.times import SECONDS_PER_DAY, utc_date
from paycanon.operators.relational import deduplicate_by_key
from paycanon.operators.selection import SETTLED
from paycanon.sources.scratch import materialize


def revalue(
    events: DataFrame, quotes: DataFrame, slot_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Revalue each event in USD at the latest valid quote as of its timestamp, keeping the quote for auditing.

    Quotes have no staleness limit. The as-of join is an equi-join on currency and time slot: an event
    is matched against the quotes in its slot and the quote in effect at the start of the slot. This
    avoids sorting events by currency, which is heavily skewed toward one value. Reduce ``slot_seconds``
    if a currency has more than a few dozen quotes per day.
    """

    def to_slot(timestamp_column: str) -> Column:
        return floor(unix_seconds(timestamp_column) / slot_seconds)

    slotted_events = events.withColumn("slot", to_slot("event_timestamp"))
    valid_quotes = deduplicate_by_key(
        quotes.filter("usd_rate > 0"), ["currency", "quoted_at"], greatest=["quote_id"]
    )
    intervals = materialize(
        _quote_validity_intervals(
            valid_quotes.withColumn("slot", to_slot("quoted_at")), slotted_events
        )
    )
    join_condition = expr(
        """currency = quote_currency AND slot = quote_slot AND quoted_at <= event_timestamp
           AND (superseded_at IS NULL OR event_timestamp < superseded_at)"""
    )
    revalued_amount = convert_currency("amount_minor", "usd_rate")
    return slotted_events.join(intervals, join_condition, "left").select(
        "event_id",
        "currency",
        "event_timestamp",
        "amount_minor",
        "quote_id",
        "quoted_at",
        "usd_rate",
        revalued_amount.alias("revalued_usd_minor"),
        try_subtract(revalued_amount, "amount_usd_minor").alias("difference_minor"),
    )


def _quote_validity_intervals(quotes: DataFrame, events: DataFrame) -> DataFrame:
    """Return the quotes in effect during each slot, per currency, with the time each is superseded."""
    slot_quotes = quotes.selectExpr(
        "currency", "slot", "struct(quoted_at, quote_id, usd_rate) AS quote"
    )
    closing_quotes = (
        slot_quotes.unionByName(
            events.select("currency", "slot").distinct(), allowMissingColumns=True
        )
        .groupBy("currency", "slot")
        .agg(F.max("quote").alias("quote"))
    )
    prior_slots_window = (
        Window.partitionBy("currency")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = closing_quotes.withColumn(
        "quote", F.max("quote").over(prior_slots_window)
    ).filter("quote IS NOT NULL")
    slot_window = Window.partitionBy("currency", "slot").orderBy("quote.quoted_at")
    return (
        slot_quotes.unionByName(forward_filled)
        .withColumn("superseded_at", lead("quote.quoted_at").over(slot_window))
        .selectExpr(
            "currency AS quote_currency",
            "slot AS quote_slot",
            "quote.*",
            "superseded_at",
        )
    )


def currency_exposure(events: DataFrame) -> DataFrame:
    """Aggregate settled volume by currency and UTC day in native minor units, with 7-day and running totals."""
    daily_totals = (
        events.filter(SETTLED)
        .groupBy("currency", utc_date("event_timestamp").alias("business_day"))
        .agg(count("*").alias("events"), F.sum("amount_minor").alias("day_minor"))
    )
    currency_window = Window.partitionBy("currency").orderBy("day_number")
    window_totals = {
        "trailing_7d_minor": F.sum("day_minor").over(
            currency_window.rangeBetween(-6, 0)
        ),
        "running_minor": F.sum("day_minor").over(currency_window),
    }
    return (
        daily_totals.withColumn("day_number", unix_date("business_day"))
        .withColumns(window_totals)
        .drop("day_number")
    )
