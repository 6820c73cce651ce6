"""Table schemas and allowed values for canonical event fields."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SCHEMA_VERSION = "v2"
PIPELINE_VERSION = "0.2.0"

# Canonical statuses in payment lifecycle order: a later status supersedes an earlier one.
OPEN_STATUSES = ("initiated", "pending", "authorized")
CLOSED_STATUSES = ("failed", "settled", "reversed", "refunded")
STATUSES = OPEN_STATUSES + CLOSED_STATUSES

# Event fields that hold a serialized JSON object.
JSON_COLUMNS = ("counterparty_metadata", "payment_method_details", "raw_payload")

# Event fields that may be null.
OPTIONAL_FIELDS = (
    "amount_usd_minor",
    "fx_rate",
    "fx_timestamp",
    "counterparty_name",
    "status_reason",
    "completed_at",
)

# Columns of a parsed CSV feed: a map of column name to value, and the error if the row could not be parsed.
CSV_CELLS = "_csv_cells"
CSV_ERROR = "_csv_fault"

# Error kind assigned to every row of a CSV file with an invalid header.
BAD_HEADER = "header"

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string: ``name TYPE, name TYPE``."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


# A payment lifecycle event. Amounts are in minor units (hundredths of a currency unit).
EVENT = _build_schema(
    event_id=_STRING,
    schema_version=_STRING,
    source_squad=_STRING,
    source_event_id=_STRING,
    correlation_id=_STRING,
    idempotency_key=_STRING,
    payment_type=_STRING,
    event_type=_STRING,
    amount_minor=_LONG,
    currency=_STRING,
    amount_usd_minor=_LONG,
    fx_rate=DoubleType(),
    fx_timestamp=_TIMESTAMP,
    customer_id=_STRING,
    counterparty_type=_STRING,
    counterparty_id=_STRING,
    counterparty_name=_STRING,
    counterparty_metadata=_STRING,
    status=_STRING,
    status_reason=_STRING,
    initiated_at=_TIMESTAMP,
    completed_at=_TIMESTAMP,
    event_timestamp=_TIMESTAMP,
    payment_method_details=_STRING,
    raw_payload=_STRING,
    ingested_at=_TIMESTAMP,
    pipeline_version=_STRING,
)

REQUIRED_FIELDS = tuple(name for name in EVENT.names if name not in OPTIONAL_FIELDS)

# The event schema plus its date partition column.
STORED_EVENT = StructType([*EVENT, StructField("event_date", DateType())])

# Schema v1 had a single floating-point USD amount instead of these five fields.
_V2_MONEY_FIELDS = (
    "amount_minor",
    "currency",
    "amount_usd_minor",
    "fx_rate",
    "fx_timestamp",
)
LEGACY_EVENT = StructType(
    [
        *(field for field in EVENT if field.name not in _V2_MONEY_FIELDS),
        StructField("amount", DoubleType()),
    ]
)

QUARANTINE_RECORD = _build_schema(
    run_ts=_TIMESTAMP, squad=_STRING, raw_json=_STRING, error_text=_STRING
)

LEDGER_ENTRY = _build_schema(
    entry_id=_LONG,
    squad=_STRING,
    source_event_id=_STRING,
    event_type=_STRING,
    customer_id=_STRING,
    amount=DecimalType(18, 2),
    currency=_STRING,
    booked_at=_TIMESTAMP,
)

CHANGE_MESSAGE = _build_schema(
    change_id=_LONG,
    squad=_STRING,
    source_key=_STRING,
    op=_STRING,
    changed_at=_TIMESTAMP,
    row_json=_STRING,
)

CUSTOMER_PROFILE = _build_schema(
    profile_id=_LONG,
    squad=_STRING,
    customer_id=_STRING,
    phone=_STRING,
    email=_STRING,
    national_id=_STRING,
    updated_at=_TIMESTAMP,
)

FX_QUOTE = _build_schema(
    quote_id=_LONG, currency=_STRING, quoted_at=_TIMESTAMP, usd_rate=DecimalType(10, 6)
)

SPEND_CLASS = _build_schema(
    category_code=_STRING, code_kind=_STRING, spend_class=_STRING
)
