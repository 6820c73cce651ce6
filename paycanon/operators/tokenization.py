"""Deterministic tokenization of customer, account and card identifiers.

A token is an HMAC of the value. It needs no lookup, so the export is a single scan with no join,
and the 10,000 possible ``card_last4`` values cannot be brute-forced without the secret. Each kind of
identifier has its own key, derived from the secret. The secret itself is never sent to Spark, and
the derived keys are kept out of printed query plans.
"""

from __future__ import annotations

import hmac
import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    when,
)

from paycanon.errors import JobError
from paycanon.functions.ids import hmac_sha256
from paycanon.functions.json_text import decode_object

# Entry points read the secret from this environment variable, never from the command line.
SECRET_ENV_VAR = "PAYCANON_TOKEN_SECRET"

# Business identifiers are not PII. Every other counterparty type is treated as an account.
PUBLIC_COUNTERPARTY_TYPES = ("merchant", "biller")

_PASSTHROUGH_COLUMNS = (
    "event_id",
    "payment_type",
    "status",
    "event_timestamp",
    "amount_minor",
    "currency",
)


def get_secret_from_env() -> bytes:
    """Read the secret from ``SECRET_ENV_VAR``. There is no default because tokens must be stable across runs."""
    if not (secret := os.environ.get(SECRET_ENV_VAR)):
        raise JobError(f"set the environment variable {SECRET_ENV_VAR}")
    return secret.encode()


def tokenize(events: DataFrame, secret: bytes) -> DataFrame:
    """Replace all personal identifiers with tokens, and drop payloads and free text."""
    make_token = partial(_token, events.sparkSession, secret)
    return events.select(
        *_PASSTHROUGH_COLUMNS,
        when(_is_public(), col("counterparty_id")).alias("public_counterparty"),
        *(
            make_token(kind, value).alias(f"{kind}_token")
            for kind, value in _identifiers().items()
        ),
    )


def build_vault_entries(events: DataFrame, secret: bytes) -> DataFrame:
    """Return ``kind``, ``token`` and ``value`` for each distinct identifier that :func:`tokenize` replaces."""
    make_token = partial(_token, events.sparkSession, secret)
    identifiers = _identifiers()
    values = events.select(*(value.alias(kind) for kind, value in identifiers.items()))
    by_kind = map_from_arrays(lit(list(identifiers)), array(*identifiers))
    distinct_values = (
        values.select(explode(by_kind).alias("kind", "value"))
        .filter("value IS NOT NULL")
        .distinct()
    )
    tokens = (
        when(col("kind") == kind, make_token(kind, col("value")))
        for kind in identifiers
    )
    return distinct_values.select("kind", coalesce(*tokens).alias("token"), "value")


def _is_public() -> Column:
    return col("counterparty_type").isin(*PUBLIC_COUNTERPARTY_TYPES)


def _identifiers() -> dict[str, Column]:
    return {
        "customer": col("customer_id"),
        "account": when(~_is_public(), col("counterparty_id")),
        "card": decode_object("payment_method_details")["card_last4"],
    }


def _token(spark: SparkSession, secret: bytes, kind: str, value: Column) -> Column:
    if not secret:
        raise ValueError("tokens need a secret")
    return hmac_sha256(spark, hmac.digest(secret, kind.encode(), "sha256"), value)
