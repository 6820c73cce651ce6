"""Bill payments adapter. ``initiated_at`` is the scheduled date, though a bill may be executed earlier."""

from __future__ import annotations

from paycanon.adapters.base import Adapter, Draft, cell
from paycanon.functions.money import minor_units
from paycanon.functions.text import lookup, lower
from paycanon.functions.times import parse_day_start, parse_iso_time

# Map source statuses to event types and canonical statuses.
_EVENT_TYPE = {
    "paid": "bill_paid",
    "scheduled": "bill_scheduled",
    "failed": "bill_failed",
}
_STATUS = {"paid": "settled", "scheduled": "pending", "failed": "failed"}


def _read() -> Draft:
    source_status = lower(cell("status"))
    return Draft(
        source_event_id=cell("id"),
        step=source_status,
        event_type=lookup(_EVENT_TYPE, source_status),
        status=lookup(_STATUS, source_status),
        amount_minor=minor_units(cell("amount")),
        currency=cell("currency"),
        customer_id=cell("customer_id"),
        counterparty_id=cell("biller_code"),
        counterparty_name=cell("biller_name"),
        initiated_at=parse_day_start(cell("scheduled_for")),
        completed_at=parse_iso_time(cell("executed_at")),
    )


BILLS = Adapter(
    squad="bill_payments",
    payment_type="bill_payment",
    counterparty_type="biller",
    required=(
        "id",
        "biller_code",
        "amount",
        "currency",
        "scheduled_for",
        "status",
        "customer_id",
    ),
    optional=(
        "biller_name",
        "biller_category",
        "executed_at",
        "account_at_biller_last4",
        "funding_source",
    ),
    parsed={
        "status": "status",
        "initiated_at": "scheduled_for",
        "amount_minor": "amount",
        "completed_at": "executed_at",
    },
    metadata=("biller_category",),
    details=("funding_source", "account_at_biller_last4"),
    read=_read,
)
