"""Duplicate id handling. Ingestion keeps every valid row, so replays and corrections accumulate until deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from paycanon.operators.relational import deduplicate_by_key

_TIE_BREAKERS = ("source_squad", "event_type", "status", "currency", "customer_id")

# Rows that share an event id but differ in any of these columns count as an id collision.
_EVENT_CONTENT_COLUMNS = (
    "customer_id",
    "status",
    "amount_minor",
    "currency",
    "event_timestamp",
)


def latest_per_event(events: DataFrame) -> DataFrame:
    """Keep one full row per event id, preferring latest ingestion, then latest event time, then largest amount."""
    order_columns = ("ingested_at", "event_timestamp", "amount_minor")
    return deduplicate_by_key(
        events, ["event_id"], greatest=order_columns, least=_TIE_BREAKERS
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return duplicated event ids with their row count in ``copies``."""
    return (
        events.groupBy("event_id").agg(count("*").alias("copies")).filter("copies > 1")
    )


def id_collisions(events: DataFrame) -> DataFrame:
    """Find correlation ids shared across squads and event ids reused with different content."""
    cross_squad_collisions = _find_collisions(
        events, "correlation_id", ["source_squad"]
    )
    return cross_squad_collisions.unionByName(
        _find_collisions(events, "event_id", _EVENT_CONTENT_COLUMNS)
    )


def _find_collisions(
    events: DataFrame, id_column: str, compare_columns: Sequence[str]
) -> DataFrame:
    variants = events.groupBy(id_column, *compare_columns).count()
    return (
        variants.groupBy(
            lit(id_column).alias("id_kind"), col(id_column).alias("id_value")
        )
        .agg(count("*").alias("variants"), F.sum("count").alias("stored_rows"))
        .filter("variants > 1")
    )
