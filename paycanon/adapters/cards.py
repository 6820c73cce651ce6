"""Cards adapter. The feed has one row per authorization, capture or reversal, sharing a transaction id."""

from __future__ import annotations

from pyspark.sql.functions import lit, replace, when

from paycanon.adapters.base import Adapter, Draft, cell
from paycanon.functions.money import minor_units
from paycanon.functions.text import lookup, lower, strip, upper
from paycanon.functions.times import parse_iso_time

# Map source statuses to canonical statuses. An approval with a capture timestamp is settled.
_STATUS = {"APPROVED": "authorized", "DECLINED": "failed", "REVERSED": "reversed"}
_CAPTURED_STATUS = {**_STATUS, "APPROVED": "settled"}

# Map canonical statuses to event types.
_EVENT_TYPE = {
    "authorized": "card_auth",
    "settled": "card_capture",
    "failed": "card_auth",
    "reversed": "card_reversal",
}

# Map card network response codes to human-readable decline reasons.
DECLINE_REASONS = {
    "51": "Insufficient funds",
    "05": "Do not honor",
    "14": "Invalid card",
}


def _read() -> Draft:
    source_status = upper(cell("status"))
    captured_ts = cell("captured_ts")
    merchant = cell("merchant_name")
    status = when(captured_ts.isNull(), lookup(_STATUS, source_status)).otherwise(
        lookup(_CAPTURED_STATUS, source_status)
    )
    event_type = lookup(_EVENT_TYPE, status)
    return Draft(
        source_event_id=cell("txn_id"),
        step=event_type,
        event_type=event_type,
        status=status,
        status_reason=lookup(DECLINE_REASONS, strip(cell("decline_code"))),
        # Despite the column name, the amount is in the row's own currency.
        amount_minor=minor_units(cell("auth_amount_usd")),
        currency=cell("currency_code"),
        customer_id=cell("customer_ref"),
        counterparty_id=replace(lower(merchant), lit(" "), lit("_")),
        counterparty_name=merchant,
        initiated_at=parse_iso_time(cell("auth_ts")),
        completed_at=parse_iso_time(captured_ts),
    )


CARDS = Adapter(
    squad="cards",
    payment_type="card",
    counterparty_type="merchant",
    required=(
        "txn_id",
        "merchant_name",
        "auth_amount_usd",
        "auth_ts",
        "status",
        "customer_ref",
        "currency_code",
    ),
    optional=("card_last4", "mcc", "captured_ts", "decline_code"),
    parsed={
        "status": "status",
        "amount_minor": "auth_amount_usd",
        "initiated_at": "auth_ts",
        "completed_at": "captured_ts",
    },
    metadata=("mcc",),
    details=("card_last4",),
    read=_read,
)
