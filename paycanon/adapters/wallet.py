"""Wallet adapter. The squad is not live yet: pass ``SQUADS.register(WALLET)`` to a job to enable it.

A module like this is all that is needed to onboard a squad. The export has amounts in integer minor
units and timestamps in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, timestamp_millis

from paycanon.adapters.base import Adapter, Draft, cell
from paycanon.functions.text import lookup

# Map source outcomes to canonical statuses.
_STATUS = {
    "started": "initiated",
    "done": "settled",
    "rejected": "failed",
    "refunded": "refunded",
}


def _parse_epoch_millis(millis: Column) -> Column:
    return timestamp_millis(
        regexp_extract(millis, r"\A\d{1,14}\z", 0).try_cast("bigint")
    )


def _read() -> Draft:
    source_status = cell("outcome")
    event_type = concat(lit("wallet_"), source_status)
    return Draft(
        source_event_id=cell("operation_id"),
        step=event_type,
        event_type=event_type,
        status=lookup(_STATUS, source_status),
        amount_minor=cell("value_minor").try_cast("bigint"),
        currency=cell("currency"),
        customer_id=cell("holder_id"),
        counterparty_id=cell("peer_wallet"),
        initiated_at=_parse_epoch_millis(cell("created_ms")),
        completed_at=_parse_epoch_millis(cell("finished_ms")),
    )


WALLET = Adapter(
    squad="wallet",
    payment_type="wallet",
    counterparty_type="account",
    required=(
        "operation_id",
        "holder_id",
        "peer_wallet",
        "value_minor",
        "currency",
        "outcome",
        "created_ms",
    ),
    optional=("finished_ms", "top_up_card_last4"),
    parsed={
        "status": "outcome",
        "amount_minor": "value_minor",
        "initiated_at": "created_ms",
        "completed_at": "finished_ms",
    },
    details=("top_up_card_last4",),
    read=_read,
)
