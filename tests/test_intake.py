"""Row-level tests for adapters, the event envelope and validation rules."""

from __future__ import annotations

import hashlib
import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, struct

from paycanon.adapters import CARDS, SQUADS
from paycanon.errors import FeedError
from paycanon.operators import intake, payloads, rejections, validation
from paycanon.queries import inputs
from paycanon.schema import REQUIRED_FIELDS, STORED_EVENT
from tests.builders import (
    NOW,
    bill,
    card,
    event,
    events,
    make_feed_df,
    make_df,
    collect_rows,
    transfer,
    utc,
    collect_sorted_values,
)


def validate_feed(spark, squad: str, *rows: dict):
    return intake.validate_feeds([(squad, make_feed_df(spark, *rows))], NOW)


def collect_validated_rows(spark, squad: str, *rows: dict) -> list[dict]:
    return collect_rows(validate_feed(spark, squad, *rows))


def short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).digest()[:8].hex()


def test_card_row_maps_to_canonical_event(spark):
    valid_df = intake.select_valid(
        validate_feed(spark, "cards", card(merchant_name="Café  ÉTÉ"))
    )
    assert valid_df.schema.simpleString() == STORED_EVENT.simpleString()
    (row,) = collect_rows(valid_df)
    assert len(row.pop("event_id")) == 26
    assert json.loads(row.pop("raw_payload")) == card(merchant_name="Café  ÉTÉ")
    assert row == {
        "schema_version": "v2",
        "source_squad": "cards",
        "source_event_id": "TXN-0001",
        "correlation_id": short_hash("TXN-0001"),
        "idempotency_key": short_hash("TXN-0001|card_capture"),
        "payment_type": "card",
        "event_type": "card_capture",
        "amount_minor": 2050,
        "currency": "AED",
        "amount_usd_minor": 557,
        "fx_rate": 0.272,
        "fx_timestamp": NOW,
        "customer_id": "CUST-1",
        "counterparty_type": "merchant",
        "counterparty_id": "café__été",
        "counterparty_name": "Café  ÉTÉ",
        "counterparty_metadata": '{"mcc":"5462"}',
        "status": "settled",
        "status_reason": None,
        "initiated_at": utc("2026-04-20 08:00"),
        "completed_at": utc("2026-04-20 08:00:30"),
        "event_timestamp": utc("2026-04-20 08:00:30"),
        "payment_method_details": '{"card_last4":"0042"}',
        "ingested_at": NOW,
        "pipeline_version": "0.2.0",
        "event_date": utc("2026-04-20").date(),
    }


def test_card_lifecycle_events_share_correlation_id(spark):
    rows = collect_validated_rows(
        spark,
        "cards",
        card(captured_ts=""),
        card(status="Approved"),
        card(status="DECLINED", captured_ts=None, decline_code=" 51 "),
        card(status="reversed", decline_code="99"),
    )
    assert [
        (row["event_type"], row["status"], row["status_reason"]) for row in rows
    ] == [
        ("card_auth", "authorized", None),
        ("card_capture", "settled", None),
        ("card_auth", "failed", "Insufficient funds"),
        ("card_reversal", "reversed", None),
    ]
    assert len({row["correlation_id"] for row in rows}) == 1
    assert len({row["event_id"] for row in rows}) == 3


def test_transfer_event_date_uses_utc(spark):
    (row,) = collect_validated_rows(
        spark,
        "transfers",
        transfer(state="pending", initiated_at="2026-04-20 03:00:00", settled_at=None),
    )
    assert (row["amount_minor"], row["currency"], row["status"]) == (
        340_000,
        "AED",
        "pending",
    )
    assert (row["event_timestamp"], str(row["event_date"])) == (
        utc("2026-04-19 23:00"),
        "2026-04-19",
    )
    assert (row["idempotency_key"], row["counterparty_metadata"]) == (
        short_hash("TR-0001|PENDING"),
        "{}",
    )


def test_scheduled_bill_timestamp_is_midnight_utc(spark):
    (row,) = collect_validated_rows(
        spark,
        "bill_payments",
        bill(status="Scheduled", scheduled_for="2026-5-9", executed_at=None),
    )
    assert (row["event_type"], row["status"], row["completed_at"]) == (
        "bill_scheduled",
        "pending",
        None,
    )
    assert (row["event_timestamp"], row["idempotency_key"]) == (
        utc("2026-05-09"),
        short_hash("501|scheduled"),
    )


def test_currency_without_fx_rate_is_valid_with_null_usd_amount(spark):
    for row in collect_validated_rows(
        spark, "cards", card(currency_code="EUR"), card(currency_code="aed")
    ):
        assert [
            row[name]
            for name in ("error_kind", "amount_usd_minor", "fx_rate", "fx_timestamp")
        ] == [None] * 4


@pytest.mark.parametrize(
    ("squad", "row", "kind", "fields"),
    [
        ("cards", card(auth_amount_usd="-0.004"), None, None),
        ("cards", card(auth_amount_usd="-0.01"), "rule", "amount_minor"),
        ("cards", card(currency_code=""), "rule", "currency"),
        ("cards", card(currency_code="AED "), "rule", "currency"),
        (
            "cards",
            card(txn_id=None, merchant_name=""),
            "rule",
            "source_event_id,counterparty_id",
        ),
        ("cards", card(status="APPROVED ", auth_amount_usd="x"), "parse", "status"),
        (
            "cards",
            card(auth_amount_usd="9" * 20, auth_ts=None, customer_ref=None),
            "parse",
            "amount_minor",
        ),
        ("cards", card(captured_ts="not yet"), "parse", "completed_at"),
        ("cards", dict.fromkeys(card()), "parse", "status"),
        ("transfers", transfer(amount="AED ,,,"), "parse", "amount_minor"),
        ("transfers", transfer(amount="AED -5.00"), "parse", "amount_minor"),
        ("transfers", transfer(customer_id=None), "rule", "customer_id"),
        (
            "bill_payments",
            bill(amount="waived", scheduled_for="soon"),
            "parse",
            "initiated_at",
        ),
        (
            "bill_payments",
            bill(amount="-1", currency="DH"),
            "rule",
            "amount_minor,currency",
        ),
    ],
)
def test_validation_reports_error_kind_and_bad_fields(spark, squad, row, kind, fields):
    (result,) = collect_validated_rows(spark, squad, row)
    assert (result["error_kind"], result["bad_fields"], bool(result["error_text"])) == (
        kind,
        fields,
        bool(kind),
    )


def test_error_messages_map_to_report_error_classes(spark):
    rows = (
        card(),
        card(status="VOID %s"),
        card(currency_code="D"),
        card(currency_code="D", customer_ref=None),
    )
    errors_df = rejections.with_error_details(
        intake.select_rejected(validate_feed(spark, "cards", *rows))
    )
    assert collect_sorted_values(errors_df, "error_class") == [
        "2 validation errors for Event",
        "ValidationError",
        "unknown cards status: 'VOID %s'",
    ]


def test_missing_optional_column_differs_from_empty_value(spark):
    source_row = {
        name: value
        for name, value in transfer(transfer_type="").items()
        if name != "memo"
    }
    source_row |= {"a.b `c`": "kept", "cells": "too"}
    (row,) = collect_validated_rows(spark, "transfers", source_row)
    details = {"transfer_type": None, "from_account": "AE11-***-0001", "memo": ""}
    assert json.loads(row["payment_method_details"]) == details
    assert json.loads(row["raw_payload"]) == source_row | {"transfer_type": None}


def test_missing_required_column_raises_feed_error(spark):
    with pytest.raises(FeedError, match="auth_ts"):
        intake.validate_feeds(
            [("cards", make_feed_df(spark, card()).drop("auth_ts"))], NOW
        )


def test_json_validation_matches_csv_validation(spark):
    csv_results = collect_validated_rows(
        spark, "bill_payments", bill(), bill(biller_name=""), bill(amount="?")
    )
    payloads_df = make_df(spark, "source_squad STRING, raw_payload STRING", csv_results)
    assert collect_rows(intake.validate_json(payloads_df, NOW)) == csv_results


def test_correct_events_pass_audit_and_misparsed_events_are_repaired(spark):
    (correct,) = collect_rows(
        intake.select_valid(validate_feed(spark, "transfers", transfer()))
    )
    misparsed = correct | {"amount_minor": 1, "initiated_at": NOW}
    unreadable = correct | {"raw_payload": correct["raw_payload"][:-1]}
    events_df = events(spark, correct, misparsed, unreadable)
    assert collect_sorted_values(
        payloads.audit_events(events_df), "finding", "differing_fields"
    ) == [
        ("differs", "amount_minor,initiated_at"),
        ("unreadable", None),
    ]
    assert collect_rows(payloads.repair_events(events_df)) == [
        correct,
        correct,
        unreadable,
    ]


def test_recomputed_ids_match_previously_stored_ids(spark, sample_dir):
    id_columns = ("event_id", "correlation_id", "idempotency_key")
    stored_df = inputs.events(spark, sample_dir).select(
        "source_squad", "raw_payload", struct(*id_columns).alias("stored")
    )
    rebuilt_df = intake.select_valid(intake.validate_json(stored_df, NOW), "stored")
    assert rebuilt_df.count() > 0.95 * stored_df.count()
    assert rebuilt_df.filter(struct(*id_columns) != col("stored")).count() == 0


def test_null_in_any_required_field_fails_validation(spark):
    events_df = events(
        spark, event(), *(event(**{field: None}) for field in REQUIRED_FIELDS)
    )
    assert validation.count_validity(events_df).first() == (1, len(REQUIRED_FIELDS))
    violations = collect_sorted_values(
        validation.find_rule_violations(events_df), "field", "rule"
    )
    assert violations == sorted((field, "missing") for field in REQUIRED_FIELDS)


def test_incompatible_schema_invalidates_all_rows(spark):
    events_df = events(spark, event())
    assert validation.count_validity(events_df.drop("currency")).first() == (0, 1)
    assert validation.count_validity(
        events_df.selectExpr("*", "1 AS surprise")
    ).first() == (0, 1)
    assert validation.count_validity(
        events_df.drop("status_reason", "event_date")
    ).first() == (1, 0)


def test_misconfigured_adapter_fails_at_declaration():
    with pytest.raises(ValueError, match="already registered"):
        SQUADS.register(CARDS)
    with pytest.raises(ValueError, match="neither required nor optional"):
        replace(CARDS, details=("pin",))
    with pytest.raises(ValueError, match="not among"):
        replace(CARDS, parsed={"currency": "currency_code"})


def test_merchant_ids_use_locale_independent_unicode_lowercasing(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        validated_df = intake.validate_feeds(
            [("cards", make_feed_df(spark, card(merchant_name="CAFÉ INDIA \u2c2f")))],
            NOW,
        )
        assert validated_df.first().counterparty_id == "café_india_\u2c5f"
    finally:
        locale.setDefault(original_locale)
