"""Test tables sampled from small pools of edge-case values to produce many ties, collisions and boundary cases.

All data is synthetic, including the malformed text and personal identifiers.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from paycanon import schema
from tests.builders import (
    bill,
    card,
    event,
    string_schema,
    transfer,
    utc,
    write_parquet,
)

_TIMESTAMPS = [
    utc(text)
    for text in (
        "2026-01-31 23:59:59.999999",
        "2026-02-02 00:00",
        "2026-03-27 23:59:59.999999",
        "2026-03-28 00:00",
        "2026-04-13 00:00",
        "2026-04-19 23:59:59.995",
        "2026-04-20 00:00",
        "2026-04-20 00:00:30",
        "2026-04-26 23:30",
        "2026-04-27 00:00",
        "2026-04-27 00:00:00.000001",
    )
]
_EVENT_KINDS = [
    ("cards", "card", "card_auth", "authorized"),
    ("cards", "card", "card_auth", "failed"),
    ("cards", "card", "card_capture", "settled"),
    ("cards", "card", "card_capture", "SETTLED"),
    ("cards", "card", "card_reversal", "reversed"),
    ("transfers", "transfer", "transfer_settled", "settled"),
    ("transfers", "transfer", "transfer_initiated", "pending"),
    ("bill_payments", "bill_payment", "bill_paid", "settled"),
    ("bill_payments", "bill_payment", "bill_scheduled", "pending"),
    ("Cards", "a/b=c%2F *", "card_auth", "settled"),
    ("", "", "", "settled"),
    ("wallet", "007", "top_up", "initiated"),
]
_NAMES = ["CUST-1", "cust-1", "CUST-1 ", "", "é", "\uffee", "🎁"]
_CURRENCIES = ["AED", "AED", "USD", "GBP", "EUR", "aed", "ED", "AED ", "🎁🎁🎁"]
_INVALID_JSON_OBJECTS = [
    "",
    "null",
    "[]",
    '[{"mcc": "5462"}]',
    '{"mcc": "5462"',
    '{"mcc": "5462"} x',
    "{'mcc': '5462'}",
]
_AMOUNTS = [
    "20.50",
    "20.50",
    "0.125",
    "\u00a0.135\t",
    "+7.",
    "-0.004",
    "-3",
    "1e3",
    "9" * 17,
    "9" * 16,
    ".",
    None,
]
_ISO_TIMES = [
    "2026-04-14T08:00:00Z",
    "2026-04-14T08:00:00Z",
    "2026-04-20 01:30+04:00",
    "2026-04-19T23:59:59.9999999-00:30",
    "2026-04-13T00:00",
    "2026-02-30T08:00:00Z",
    "2026-04-14",
    "",
    None,
]
_FREE_TEXT = [
    'a, "b"',
    "c:\\d\\",
    "one\r\ntwo\n",
    " padded ",
    "\\N",
    "null",
    "متجر",
    "",
    None,
]


def write_edge_case_tables(folder: Path, rows: int, seed: int = 0) -> str:
    """Write all test tables, with sizes scaled by ``rows``. If ``rows`` is 0, every table is empty."""
    generator = _RandomRowGenerator(seed)
    messages = [generator.change(index) for index in range(rows)]
    tables = {
        "card_feed": (string_schema(card()), [generator.card() for _ in range(rows)]),
        "transfer_feed": (
            string_schema(transfer()),
            [generator.transfer() for _ in range(rows)],
        ),
        "bill_feed": (string_schema(bill()), [generator.bill() for _ in range(rows)]),
        "payment_events": (
            schema.STORED_EVENT,
            generator.with_repeats([generator.event() for _ in range(2 * rows)]),
        ),
        "legacy_events": (
            schema.LEGACY_EVENT,
            generator.with_repeats([generator.legacy_event() for _ in range(rows)]),
        ),
        "quarantine_log": (
            schema.QUARANTINE_RECORD,
            generator.with_repeats([generator.record() for _ in range(rows // 4)]),
        ),
        "squad_ledger": (
            schema.LEDGER_ENTRY,
            [generator.ledger_entry(index) for index in range(rows)],
        ),
        "squad_changes": (schema.CHANGE_MESSAGE, generator.with_repeats(messages)),
        "customer_profiles": (
            schema.CUSTOMER_PROFILE,
            [generator.profile(index) for index in range(rows // 4)],
        ),
        "fx_rates": (
            schema.FX_QUOTE,
            [generator.quote(index) for index in range(rows // 8)],
        ),
        "spend_classes": (schema.SPEND_CLASS, _SPEND_CLASSES if rows else []),
    }
    for name, (table_schema, table_rows) in tables.items():
        write_parquet(folder / f"{name}.parquet", table_schema, table_rows)
    return str(folder)


def write_fuzzed_feeds(folder: Path, rows: int) -> str:
    """Write the three feeds, fuzzing one field per row by replacing, inserting or deleting a few characters."""
    generator = _RandomRowGenerator(0)
    for name, valid_row in (
        ("card_feed", card()),
        ("transfer_feed", transfer()),
        ("bill_feed", bill()),
    ):
        if "auth_ts" in valid_row:
            valid_row["auth_ts"] = "2026-04-20T08:00:00.25+04:00"
        fuzzed_rows = [
            valid_row | {column: generator.garble(valid_row[column])}
            for column in generator.choices(list(valid_row), k=rows)
        ]
        write_parquet(folder / f"{name}.parquet", string_schema(valid_row), fuzzed_rows)
    return str(folder)


_SPEND_CLASSES = [
    {"category_code": "0742", "code_kind": "mcc", "spend_class": "halal"},
    {"category_code": "5462", "code_kind": "biller_category", "spend_class": "review"},
]


class _RandomRowGenerator(random.Random):
    def mostly(self, default, edge_cases: list):
        return default if self.random() < 0.7 else self.choice(edge_cases)

    def key(self, cardinality: int = 40) -> str:
        return f"K{self.randrange(cardinality)}"

    def garble(self, text: str | None) -> str:
        text = text or ""
        for _ in range(self.randint(1, 3)):
            position = self.randint(0, len(text))
            noise = self.choice(
                [
                    *"0123456789" * 2,
                    *".,+-:TZe %\n\0\u00a0\u0085\u2003٣",
                    "",
                    "",
                    "",
                    "9" * 15,
                ]
            )
            text = text[:position] + noise + text[position + self.randint(0, 1) :]
        return text

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.sample(rows, len(rows) // 5)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def card(self) -> dict:
        return card(
            txn_id=self.mostly(self.key(), [None, "", " K1", "K1"]),
            merchant_name=self.mostly("Café  ÉTÉ", _FREE_TEXT),
            auth_amount_usd=self.mostly("20.50", _AMOUNTS),
            auth_ts=self.mostly(_ISO_TIMES[0], _ISO_TIMES),
            captured_ts=self.choice(_ISO_TIMES),
            status=self.mostly(
                "APPROVED", ["declined", "Reversed", "DECLINED", "APPROVED ", None]
            ),
            decline_code=self.choice([None, " 51\u00a0", "05", "5", "14"]),
            customer_ref=self.mostly(self.key(), _NAMES),
            currency_code=self.mostly("AED", [*_CURRENCIES, None]),
        )

    def transfer(self) -> dict:
        amounts = [
            "GBP\u00a01,2,3.005",
            " USD \t7 ",
            "AED ,",
            "AED ,.5",
            "AED 5.",
            "aed 5",
            "AED5",
            None,
        ]
        timestamps = [
            "2026-4-14 3:5:9",
            "2026-04-20 03:59:59",
            "2026-04-14 24:00:00",
            "2026-04-14T08:00:00",
            "",
            None,
        ]
        return transfer(
            transfer_uuid=self.mostly(self.key(), [None, "K1"]),
            to_account=self.mostly("in01-***", [None, "", "I", " IN"]),
            amount=self.mostly("AED 1,000.10", amounts),
            initiated_at=self.mostly(timestamps[0], timestamps),
            settled_at=self.mostly(timestamps[1], timestamps),
            state=self.mostly(
                "COMPLETED", ["pending", "FAILED", "Returned", "DONE", ""]
            ),
            customer_id=self.mostly(self.key(), _NAMES),
            memo=self.choice([*_FREE_TEXT, "long " * 6000]),
        )

    def bill(self) -> dict:
        return bill(
            id=self.mostly(self.key(), [None, "007"]),
            biller_name=self.choice(_FREE_TEXT),
            amount=self.mostly("75.25", _AMOUNTS),
            currency=self.mostly("AED", _CURRENCIES),
            scheduled_for=self.mostly(
                "2026-4-19",
                ["2026-04-27", "2026-02-29", "19/04/2026", " 2026-04-19", None],
            ),
            executed_at=self.mostly(None, _ISO_TIMES),
            status=self.choice(["paid", "PAID", "scheduled", "Failed", "queued"]),
            customer_id=self.mostly(self.key(), _NAMES),
        )

    def payload(self, squad: str) -> str:
        row = {"transfers": self.transfer, "bill_payments": self.bill}.get(
            squad, self.card
        )()
        sampled_fields = {
            name: value for name, value in row.items() if self.random() < 0.98
        }
        return self.mostly(
            json.dumps(sampled_fields),
            [
                json.dumps(sampled_fields | {"a.b": None}, ensure_ascii=False),
                *_INVALID_JSON_OBJECTS,
            ],
        )

    def bag(self, keys: list[str], values: list) -> str:
        return self.mostly(
            json.dumps({key: self.choice(values) for key in keys}),
            [" {} ", *_INVALID_JSON_OBJECTS],
        )

    def event(self) -> dict:
        squad, payment_type, event_type, status = self.choice(_EVENT_KINDS)
        event_time = self.choice(_TIMESTAMPS)
        return event(
            event_id=self.key(200),
            schema_version=self.mostly("v2", ["v2", "v1"]),
            source_squad=squad,
            source_event_id=self.key(),
            correlation_id=self.key(100),
            payment_type=payment_type,
            event_type=event_type,
            amount_minor=self.choice([0, 50, 50, 1001, -333, 10**15]),
            currency=self.choice(_CURRENCIES),
            amount_usd_minor=self.choice([None, 0, 50, 150, -250]),
            customer_id=self.mostly(self.key(), _NAMES),
            counterparty_type=self.choice(
                ["merchant", "biller", "account", "Merchant"]
            ),
            counterparty_id=self.choice(["IN01", "in02", "AE", " PH", "P", ""]),
            counterparty_name=self.choice([None, *_NAMES]),
            counterparty_metadata=self.bag(
                ["mcc", "biller_category"], ["0742", "742", "5462", None]
            ),
            status=status,
            status_reason=self.choice([None, "(none)", "", "Do not honor"]),
            initiated_at=self.choice(_TIMESTAMPS),
            completed_at=self.choice([None, *_TIMESTAMPS]),
            event_timestamp=event_time,
            payment_method_details=self.bag(
                ["transfer_type", "card_last4"], ["WIRE", "", None, self.key(100)]
            ),
            raw_payload=self.payload(squad),
            ingested_at=self.choice(_TIMESTAMPS),
            event_date=event_time.date() + timedelta(days=self.mostly(0, [0, -7])),
        )

    def legacy_event(self) -> dict:
        event_time = self.choice(_TIMESTAMPS)
        return event(
            event_id=self.key(400),
            schema_version="v1",
            amount=self.choice(
                [2.675, 0.025, 0.1 + 0.2, 1 / 3, 4e-5, -0.004, -0.0, 1e12, 21474836.485]
            ),
            status=self.choice(["settled", "failed"]),
            event_timestamp=event_time,
            counterparty_metadata=self.choice([None, "", " {} ", '{"a": [1]}']),
        )

    def record(self) -> dict:
        squad = self.choice(_EVENT_KINDS)[0]
        errors = [
            "1 validation error for Event\nx",
            "12 validation errors\nx",
            "🎁" * 95,
            "\nsecond",
            "a\r\nb",
            "",
        ]
        return {
            "run_ts": self.choice(_TIMESTAMPS[-4:]),
            "squad": squad,
            "raw_json": self.payload(squad),
            "error_text": self.choice(errors),
        }

    def ledger_entry(self, index: int) -> dict:
        squad, _, event_type, _ = self.choice(_EVENT_KINDS)
        return {
            "entry_id": index,
            "squad": squad,
            "source_event_id": self.key(),
            "event_type": event_type,
            "amount": self.choice([None, Decimal("0.50"), Decimal("-3.33")]),
            "currency": self.choice(_CURRENCIES),
            "booked_at": self.choice([*_TIMESTAMPS[1:], utc("2026-05-05 12:00")]),
        }

    def change(self, index: int) -> dict:
        squad = self.choice(_EVENT_KINDS)[0]
        return {
            "change_id": index - 50,
            "squad": squad,
            "source_key": self.key(20),
            "op": self.choice("cuudD"),
            "changed_at": self.choice(_TIMESTAMPS),
            "row_json": self.mostly(self.payload(squad), [None, self.payload(squad)]),
        }

    def profile(self, index: int) -> dict:
        blanks = [None, "", " ", "--", "n/a"]
        return {
            "profile_id": 20 - index,
            "squad": self.choice(_EVENT_KINDS)[0],
            "customer_id": self.key(15),
            "phone": self.choice(
                [
                    f"+{self.randrange(99)}",
                    f"({self.randrange(99)}) ٣",
                    self.choice(blanks),
                ]
            ),
            "email": self.choice(
                [f" {self.key(99)}@A.example", f"{self.key(99)}@a.example\t", *blanks]
            ),
            "national_id": self.choice(
                [
                    str(self.randrange(99)),
                    f"k-{self.randrange(99)}é",
                    self.choice(blanks),
                ]
            ),
            "updated_at": self.choice(_TIMESTAMPS[:2]),
        }

    def quote(self, index: int) -> dict:
        return {
            "quote_id": index,
            "currency": self.choice(_CURRENCIES[:4]),
            "quoted_at": self.choice(_TIMESTAMPS[1:]),
            "usd_rate": self.choice(
                [
                    None,
                    Decimal(0),
                    Decimal(-1),
                    Decimal("0.272294"),
                    Decimal("1.999999"),
                ]
            ),
        }
