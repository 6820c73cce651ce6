"""Schema and value drift checks that detect unannounced changes to a squad's export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_keys,
    when,
)

from paycanon.functions.json_text import decode_object
from paycanon.functions.times import day_start, utc_date
from paycanon.operators.relational import grand_total
from paycanon.operators.selection import FAILED, events_per_row

VOCABULARY_COLUMNS = ("status", "currency", "event_type")

# Keys of ``payment_method_details`` that hold categorical values rather than free text.
VOCABULARY_DETAILS = ("transfer_type", "funding_source")

_NONE = "(none)"


def vocabulary_mix(events: DataFrame) -> DataFrame:
    """Count events by squad and value for each vocabulary column. Also accepts a monitoring rollup."""
    # Pre-aggregate the low-cardinality combinations to avoid unpivoting every event.
    combinations = events.groupBy("source_squad", *VOCABULARY_COLUMNS).agg(
        F.sum(events_per_row(events)).alias("events")
    )
    unpivoted = combinations.unpivot(
        ["source_squad", "events"], VOCABULARY_COLUMNS, "field", "field_value"
    )
    return unpivoted.groupBy("source_squad", "field", "field_value").agg(
        F.sum("events").alias("events")
    )


def new_vocabulary(events: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return each squad's categorical values first seen no earlier than ``days`` days before ``as_of``."""
    combinations = (
        events.withColumn("details", decode_object("payment_method_details"))
        .withColumns({key: col("details")[key] for key in VOCABULARY_DETAILS})
        .groupBy("source_squad", *VOCABULARY_COLUMNS, *VOCABULARY_DETAILS)
        .agg(
            F.min("event_timestamp").alias("first_seen_at"), count("*").alias("events")
        )
    )
    return (
        combinations.unpivot(
            ["source_squad", "first_seen_at", "events"], None, "field", "field_value"
        )
        .filter("field_value IS NOT NULL")
        .groupBy("source_squad", "field", "field_value")
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.sum("events").alias("events"),
        )
        .filter(col("first_seen_at") >= day_start(as_of, -days))
    )


def profile_payload_keys(events: DataFrame) -> DataFrame:
    """Count each squad's parseable raw payloads with and without each key, with first and last seen dates."""
    payload_keys = array_distinct(map_keys(decode_object("raw_payload")))
    schema_stats = events.groupBy("source_squad", payload_keys.alias("header")).agg(
        count("*").alias("payloads"),
        utc_date(F.min("event_timestamp")).alias("first_day"),
        utc_date(F.max("event_timestamp")).alias("last_day"),
    )
    # Append a null sentinel to every key list; its count is the squad's total number of parseable payloads.
    key_stats = (
        schema_stats.withColumn(
            "payload_key", explode(expr("array_append(header, string(NULL))"))
        )
        .groupBy("source_squad", "payload_key")
        .agg(
            F.sum("payloads").alias("rows_with_key"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    return (
        key_stats.withColumn(
            "payloads", F.max("rows_with_key").over(Window.partitionBy("source_squad"))
        )
        .filter("payload_key IS NOT NULL")
        .selectExpr(
            "source_squad",
            "payload_key",
            "rows_with_key",
            "payloads - rows_with_key AS rows_without_key",
            "first_day",
            "last_day",
            "payloads > rows_with_key AS drifted",
        )
    )


def status_mapping(events: DataFrame) -> DataFrame:
    """Count events by raw status, decline code and canonical mapping, flagging failures without a reason."""

    def fill_missing(column: Column) -> Column:
        return when(column != "", column).otherwise(_NONE)

    status_key = when(col("source_squad") == "transfers", "state").otherwise("status")
    return (
        events.withColumn("payload", decode_object("raw_payload"))
        .groupBy(
            "source_squad",
            fill_missing(col("payload")[status_key]).alias("raw_status"),
            fill_missing(col("payload")["decline_code"]).alias("decline_code"),
            "event_type",
            "status",
            coalesce("status_reason", lit(_NONE)).alias("status_reason"),
        )
        .agg(count("*").alias("events"), F.max("ingested_at").alias("last_seen_at"))
        .withColumn("unexplained", expr(FAILED) & (col("status_reason") == _NONE))
    )


def fx_gaps(events: DataFrame) -> DataFrame:
    """Count events with no USD amount, which USD reports exclude. Also accepts a monitoring rollup."""
    gaps = (
        events.filter("amount_usd_minor IS NULL")
        .groupBy("source_squad", "currency")
        .agg(F.sum(events_per_row(events)).alias("missing_rows"))
    )
    return gaps.withColumn("total_missing_rows", grand_total(gaps, "missing_rows"))
