"""Transfers adapter. Amounts are formatted like ``AED 1,250.00`` and timestamps are in Dubai local time."""

from __future__ import annotations

from pyspark.sql.functions import lit, regexp_extract, replace

from paycanon.adapters.base import Adapter, Draft, cell
from paycanon.functions.money import minor_units
from paycanon.functions.text import SPACE, lookup, upper
from paycanon.functions.times import parse_local_time

_ZONE = "Asia/Dubai"

# Matches a currency code, whitespace, and a number with commas anywhere before the decimal point.
_AMOUNT = rf"\A{SPACE}*([A-Z]{{3}}){SPACE}+([0-9,]+(?:\.[0-9]+)?){SPACE}*\z"

# Map source states to event types and canonical statuses.
_EVENT_TYPE = {
    "COMPLETED": "transfer_settled",
    "PENDING": "transfer_initiated",
    "FAILED": "transfer_failed",
    "RETURNED": "transfer_returned",
}
_STATUS = {
    "COMPLETED": "settled",
    "PENDING": "pending",
    "FAILED": "failed",
    "RETURNED": "reversed",
}


def _read() -> Draft:
    source_status = upper(cell("state"))
    amount = cell("amount")
    return Draft(
        source_event_id=cell("transfer_uuid"),
        step=source_status,
        event_type=lookup(_EVENT_TYPE, source_status),
        status=lookup(_STATUS, source_status),
        amount_minor=minor_units(replace(regexp_extract(amount, _AMOUNT, 2), lit(","))),
        currency=regexp_extract(amount, _AMOUNT, 1),
        customer_id=cell("customer_id"),
        counterparty_id=cell("to_account"),
        initiated_at=parse_local_time(cell("initiated_at"), _ZONE),
        completed_at=parse_local_time(cell("settled_at"), _ZONE),
    )


TRANSFERS = Adapter(
    squad="transfers",
    payment_type="transfer",
    counterparty_type="account",
    required=(
        "transfer_uuid",
        "to_account",
        "amount",
        "initiated_at",
        "state",
        "customer_id",
    ),
    optional=("from_account", "settled_at", "transfer_type", "memo"),
    parsed={
        "status": "state",
        "amount_minor": "amount",
        "initiated_at": "initiated_at",
        "completed_at": "settled_at",
    },
    details=("transfer_type", "from_account", "memo"),
    read=_read,
)
