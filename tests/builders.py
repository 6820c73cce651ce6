"""Builders for valid test rows with per-field overrides. All names and numbers are synthetic."""

from __future__ import annotations

import csv
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from paycanon import schema


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOW = utc("2026-04-27 12:00")
TODAY = NOW.date()


def card(**changes) -> dict:
    return {
        "txn_id": "TXN-0001",
        "card_last4": "0042",
        "merchant_name": "Corner Bakery",
        "mcc": "5462",
        "auth_amount_usd": "20.50",
        "auth_ts": "2026-04-20T08:00:00Z",
        "captured_ts": "2026-04-20T08:00:30Z",
        "status": "APPROVED",
        "decline_code": None,
        "customer_ref": "CUST-1",
        "currency_code": "AED",
    } | changes


def transfer(**changes) -> dict:
    return {
        "transfer_uuid": "TR-0001",
        "from_account": "AE11-***-0001",
        "to_account": "PH22-***-0002",
        "amount": "AED 3,400.00",
        "initiated_at": "2026-04-20 09:00:00",
        "settled_at": "2026-04-20 10:00:00",
        "transfer_type": "WIRE",
        "state": "COMPLETED",
        "customer_id": "CUST-1",
        "memo": "school fees",
    } | changes


def bill(**changes) -> dict:
    return {
        "id": "501",
        "biller_code": "WATR-7",
        "biller_name": "Town Water",
        "biller_category": "UTILITIES",
        "amount": "75.25",
        "currency": "AED",
        "scheduled_for": "2026-04-20",
        "executed_at": "2026-04-20T06:00:00Z",
        "status": "paid",
        "customer_id": "CUST-1",
        "account_at_biller_last4": "N/A",
        "funding_source": "wallet",
    } | changes


def event(at: str = "2026-04-20 08:00", **changes) -> dict:
    """Build a stored card capture event at the given UTC timestamp."""
    return {
        "event_id": "E1",
        "schema_version": "v2",
        "source_squad": "cards",
        "source_event_id": "TXN-0001",
        "correlation_id": "C1",
        "idempotency_key": "K1",
        "payment_type": "card",
        "event_type": "card_capture",
        "amount_minor": 1000,
        "currency": "USD",
        "amount_usd_minor": 1000,
        "fx_rate": 1.0,
        "fx_timestamp": utc(at),
        "customer_id": "CUST-1",
        "counterparty_type": "merchant",
        "counterparty_id": "corner_bakery",
        "counterparty_name": "Corner Bakery",
        "counterparty_metadata": '{"mcc": "5462"}',
        "status": "settled",
        "status_reason": None,
        "initiated_at": utc(at),
        "completed_at": utc(at),
        "event_timestamp": utc(at),
        "payment_method_details": '{"card_last4": "0042"}',
        "raw_payload": "{}",
        "ingested_at": utc(at),
        "pipeline_version": "0.2.0",
        "event_date": utc(at).date(),
    } | changes


def legacy_event(at: str = "2026-01-10 08:00", **changes) -> dict:
    row = event(at, schema_version="v1", pipeline_version="0.1.0", amount=10.0)
    return {name: row[name] for name in schema.LEGACY_EVENT.names} | changes


def record(**changes) -> dict:
    return {
        "run_ts": NOW,
        "squad": "cards",
        "raw_json": "{}",
        "error_text": "unknown cards status: ''",
    } | changes


def change(change_id: int, row_json: str | None, **changes) -> dict:
    message = {"squad": "cards", "source_key": "TXN-0001", "op": "u", "changed_at": NOW}
    return {"change_id": change_id, "row_json": row_json} | message | changes


def profile(profile_id: int, **changes) -> dict:
    return {
        "profile_id": profile_id,
        "squad": "cards",
        "customer_id": f"C{profile_id}",
        "updated_at": NOW,
    } | changes


def string_schema(column_names) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def make_df(spark, table_schema: StructType | str, rows):
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema)), table_schema
    )


def make_feed_df(spark, *rows: dict):
    return make_df(spark, string_schema(rows[0]), rows)


def events(spark, *rows: dict):
    return make_df(spark, schema.STORED_EVENT, rows)


def make_quarantine_df(spark, *rows: dict):
    return make_df(spark, schema.QUARANTINE_RECORD, rows)


def write_parquet(path: Path, table_schema: StructType, rows) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema)), path
    )
    return str(path)


def write_csv(
    path: Path, *rows: dict, header=None, line_end: str = "\n", encoding: str = "utf-8"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, list(header or rows[0]), lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)


def write_exports(
    folder: Path, cards=(), transfers=(), bills=(), name: str = "export.csv"
) -> None:
    write_csv(folder / "cards" / name, *cards, header=card())
    write_csv(folder / "transfers" / name, *transfers, header=transfer())
    write_csv(folder / "bill_payments" / name, *bills, header=bill())


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps converted to UTC."""
    return [
        {
            name: (
                value.astimezone(timezone.utc) if isinstance(value, datetime) else value
            )
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def collect_sorted_values(df, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or a single column as sorted values. Nulls sort last."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return (
        rows if len(columns) > 1 or columns == ("*",) else [value for (value,) in rows]
    )


def snapshot_files(folder: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
