"""Extract source columns from stored JSON, and audit or repair events using their raw payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, struct

from paycanon.adapters import SQUADS, Registry
from paycanon.functions.json_text import decode_object
from paycanon.operators.intake import validate_json
from paycanon.schema import JSON_COLUMNS, STORED_EVENT

AUDITED_FIELDS = (
    "event_id",
    "event_type",
    "status",
    "amount_minor",
    "currency",
    "amount_usd_minor",
    "customer_id",
    "counterparty_id",
    "initiated_at",
    "completed_at",
)


def explode_json_columns(events: DataFrame) -> DataFrame:
    """Explode the JSON columns into one row per event, column and key."""
    id_cols = ["source_squad", "source_event_id", "event_type"]
    unpivoted_df = events.unpivot(id_cols, JSON_COLUMNS, "bag", "json")
    return unpivoted_df.select(
        *id_cols, "bag", explode(decode_object("json")).alias("field", "field_value")
    )


def extract_source_columns(
    events: DataFrame, squad: str, columns: Sequence[str]
) -> DataFrame:
    """Extract ``columns`` from a squad's raw payloads. All are null where ``readable`` is false."""
    parsed_df = events.filter(col("source_squad") == squad).withColumn(
        "row", decode_object("raw_payload")
    )
    payload = col("row")
    return parsed_df.select(
        "event_id",
        payload.isNotNull().alias("readable"),
        *(payload[name].alias(name) for name in columns),
    )


def audit_events(events: DataFrame, registry: Registry = SQUADS) -> DataFrame:
    """Return stored events that the current adapters cannot reproduce from their raw payload, with the reason.

    Stored values pass through validation in a struct, so the comparison needs one scan and no join.
    """
    payloads_df = events.select(
        "source_squad",
        "raw_payload",
        struct("ingested_at", *AUDITED_FIELDS).alias("stored"),
    )
    diff_sql = ", ".join(
        f"if({name} <=> stored.{name}, NULL, '{name}')" for name in AUDITED_FIELDS
    )
    comparison_df = validate_json(payloads_df, None, registry).selectExpr(
        "stored.event_id",
        "source_squad",
        "stored.ingested_at",
        "if(error_kind IN ('parse', 'rule'), 'rejected', coalesce(error_kind, 'differs')) AS finding",
        f"if(error_kind IS NULL, concat_ws(',', {diff_sql}), NULL) AS differing_fields",
    )
    return comparison_df.filter("NOT differing_fields <=> ''")


def repair_events(events: DataFrame, registry: Registry = SQUADS) -> DataFrame:
    """Return all events, rebuilding those that :func:`audit_events` flags as ``differs`` from their raw payload.

    Repaired events keep their original ``ingested_at``. Events with an invalid payload are left unchanged.
    """
    payloads_df = events.selectExpr(
        "source_squad", "raw_payload", "struct(*) AS stored"
    )
    match_condition = " AND ".join(
        f"{name} <=> stored.{name}" for name in AUDITED_FIELDS
    )
    rebuilt_df = validate_json(payloads_df, None, registry).withColumns(
        {
            "differs": expr(f"error_kind IS NULL AND NOT ({match_condition})"),
            "ingested_at": col("stored.ingested_at"),
            "fx_timestamp": expr("if(fx_rate IS NULL, NULL, stored.ingested_at)"),
        }
    )
    return rebuilt_df.selectExpr(
        *(
            f"if(differs, {name}, stored.{name}) AS {name}"
            for name in STORED_EVENT.names
        )
    )
