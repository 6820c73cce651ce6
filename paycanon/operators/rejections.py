"""Quarantine reports: error breakdowns by squad and quarantine rates against alert thresholds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    substring,
    substring_index,
    when,
)

from paycanon.adapters import SQUADS, Registry
from paycanon.functions.json_text import decode_object
from paycanon.functions.numbers import percent
from paycanon.functions.text import as_column, lookup
from paycanon.functions.times import utc_date
from paycanon.operators.intake import validate_json
from paycanon.operators.relational import row_count, top_rows
from paycanon.operators.selection import events_per_row

# Quarantine rate thresholds, in percent: a squad misses its target at the first, and on-call must act at the second.
TARGET_RATE_PCT = 2
CRITICAL_RATE_PCT = 5

ERROR_CLASS_LENGTH = 90
PREVIEW_LENGTH = 180

# The payment ID column in each squad's export.
PAYMENT_ID_COLUMNS = {
    "cards": "txn_id",
    "transfers": "transfer_uuid",
    "bill_payments": "id",
}


def error_class(length: int = ERROR_CLASS_LENGTH) -> Column:
    """Return the error message's first line as a grouping label. Single-rule validation errors share one label."""
    first_line = substring_index("error_text", "\n", 1)
    is_single_rule_error = col("error_text").startswith("1 validation error")
    return when(is_single_rule_error, "ValidationError").otherwise(
        substring(first_line, 1, length)
    )


def quarantine_level(rejected_count: Column | str, total_count: Column | str) -> Column:
    """Classify the quarantine rate as ``ok``, ``warn`` or ``crit`` using integer arithmetic."""
    scaled_rejected = as_column(rejected_count) * 100
    total_count = as_column(total_count)
    return (
        when(total_count == 0, "ok")
        .when(scaled_rejected >= total_count * CRITICAL_RATE_PCT, "crit")
        .when(scaled_rejected >= total_count * TARGET_RATE_PCT, "warn")
        .otherwise("ok")
    )


def with_quarantine_rate(metrics: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``quarantined_rows`` and ``quarantine_rate_pct`` to a single row of metrics with an ``events`` count."""
    with_counts = metrics.withColumn("quarantined_rows", row_count(records))
    return with_counts.withColumn(
        "quarantine_rate_pct", percent("quarantined_rows", _input_rows())
    )


def _input_rows() -> Column:
    return expr("events + quarantined_rows")


def latest_run(records: DataFrame) -> DataFrame:
    """Return the records with the latest ``run_ts``. A later run that rejected no rows is not detected.

    Quarantine directories do record empty runs; for those, use ``read_quarantine`` with ``latest_only``.
    """
    return records.filter(col("run_ts") == records.select(F.max("run_ts")).scalar())


def with_error_details(records: DataFrame) -> DataFrame:
    """Add ``error_class`` and a ``raw_preview`` truncated to fit a table cell."""
    return records.withColumns(
        {
            "error_class": error_class(),
            "raw_preview": substring("raw_json", 1, PREVIEW_LENGTH),
        }
    )


def count_by_error_class(
    records: DataFrame, class_length: int = ERROR_CLASS_LENGTH
) -> DataFrame:
    """Count records per squad and error class."""
    return records.groupBy("squad", error_class(class_length).alias("error_class")).agg(
        count("*").alias("quarantined_rows")
    )


def get_latest_records(records: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent quarantine records for debugging."""
    previews = with_error_details(records).select(
        "run_ts", "squad", "error_class", "raw_preview"
    )
    return top_rows(previews, desc("run_ts"), limit)


def compute_rate_by_squad(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compute each squad's quarantine rate against the target, share of all records and error class count.

    ``events`` may also be a monitoring rollup.
    """
    squad_counts = (
        _union_outcomes(events, records)
        .groupBy("squad")
        .agg(*_outcome_counts(), count_distinct("error_class").alias("error_classes"))
    )
    return squad_counts.select(
        "squad",
        "events",
        "quarantined_rows",
        percent("quarantined_rows", _input_rows()).alias("quarantine_rate_pct"),
        percent("quarantined_rows", row_count(records)).alias("share_pct"),
        "error_classes",
        (quarantine_level("quarantined_rows", _input_rows()) == "ok").alias(
            "meets_target"
        ),
    )


def compute_daily_levels(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the quarantine rate and alert level per squad and UTC ingestion date."""
    by_day = _union_outcomes(events, records).groupBy(
        "squad", utc_date("ingested_at").alias("load_day")
    )
    return by_day.agg(*_outcome_counts()).withColumns(
        {
            "quarantine_rate_pct": percent("quarantined_rows", _input_rows()),
            "level": quarantine_level("quarantined_rows", _input_rows()),
        }
    )


def _union_outcomes(events: DataFrame, records: DataFrame) -> DataFrame:
    """Union stored and rejected rows so that a single aggregation can replace an outer join."""
    stored = events.withColumns(
        {"squad": col("source_squad"), "stored": events_per_row(events)}
    )
    rejected = with_error_details(records).withColumns(
        {"ingested_at": col("run_ts"), "stored": lit(0)}
    )
    return stored.unionByName(
        rejected.select("squad", "ingested_at", "stored", "error_class"),
        allowMissingColumns=True,
    )


def _outcome_counts() -> list[Column]:
    return [
        expr("sum(stored) AS events"),
        expr("count_if(stored = 0) AS quarantined_rows"),
    ]


def summarize_by_run(records: DataFrame) -> DataFrame:
    """Count records, error classes, payments and payments rejected for the first time, per run and squad."""
    payment_id = decode_object("raw_json")[lookup(PAYMENT_ID_COLUMNS, col("squad"))]
    # Pre-aggregate duplicates so each payment has one row per run and error class, however often it was rejected.
    counts = records.groupBy(
        "run_ts",
        "squad",
        error_class().alias("error_class"),
        payment_id.alias("payment"),
    ).count()
    has_payment = col("payment") != ""
    # Partition records without a payment ID by error class to avoid a single skewed window partition.
    window = Window.partitionBy(
        "squad", "payment", when(has_payment, None).otherwise(col("error_class"))
    )
    return (
        counts.withColumn("is_new", col("run_ts") == F.min("run_ts").over(window))
        .groupBy("run_ts", "squad")
        .agg(
            F.sum("count").alias("quarantined_rows"),
            count_distinct("error_class").alias("error_classes"),
            count_distinct(when(has_payment, col("payment"))).alias("payments"),
            count_distinct(when(has_payment & col("is_new"), col("payment"))).alias(
                "new_payments"
            ),
        )
    )


def revalidate_records(
    records: DataFrame, run_time: datetime, registry: Registry = SQUADS
) -> DataFrame:
    """Revalidate each distinct quarantined row once with the current adapters.

    Returns the validation results with ``times_quarantined`` and ``last_run_ts``.
    """
    rows = records.groupBy(
        col("squad").alias("source_squad"), col("raw_json").alias("raw_payload")
    ).agg(count("*").alias("times_quarantined"), F.max("run_ts").alias("last_run_ts"))
    return validate_json(rows, run_time, registry)
