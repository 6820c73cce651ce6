"""Test column functions against Python's standard decimal, datetime, hashing and JSON libraries."""

from __future__ import annotations

import hashlib
import hmac
import json
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from paycanon.functions import ids, json_text, money, numbers, times
from tests.builders import make_df, collect_rows, utc


def evaluate(spark, column_fn, inputs, data_type: str = "STRING") -> list:
    df = make_df(spark, f"value {data_type}", [{"value": value} for value in inputs])
    return [
        row["result"]
        for row in collect_rows(df.select(column_fn(col("value")).alias("result")))
    ]


def assert_evaluates_to(
    spark, column_fn, cases: dict, data_type: str = "STRING"
) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def parse_minor_units(text: str) -> int | None:
    rounded = round(Fraction(Decimal(text)) * 100)
    return rounded if -(2**63) <= rounded < 2**63 else None


def test_decimal_strings_of_any_length_round_half_even(spark):
    rng = random.Random(1)
    texts = [
        rng.choice(["", "+", "-"])
        + "".join(rng.choices("0019", k=rng.choice([0, 1, 3, 17, 45])))
        + "."
        + "".join(rng.choices("0145599", k=rng.randint(1, 3)))
        + rng.choice(["", "0" * 50, "0" * 50 + "1", "9" * 50])
        for _ in range(3000)
    ]
    texts += [
        "92233720368547758.07",
        "92233720368547758.075",
        "-92233720368547758.085",
        "0" * 60 + "7",
        "5.",
    ]
    assert_evaluates_to(
        spark, money.minor_units, {text: parse_minor_units(text) for text in texts}
    )


def test_minor_units_accepts_only_plain_decimals(spark):
    invalid = [
        "",
        ".",
        "+",
        "1e3",
        "47d",
        "NaN",
        "1,000",
        "1_000",
        "1 2",
        "٣",
        "--1",
        "1.2.3",
        "\u200b5",
        None,
    ]
    assert_evaluates_to(
        spark, money.minor_units, dict.fromkeys(invalid) | {"\u00a0 12.5\t\n": 1250}
    )


def test_doubles_round_half_even_as_decimal_literals(spark):
    cases = {
        2.675: 268,
        0.025: 2,
        12.345: 1234,
        12.355: 1236,
        0.005: 0,
        0.015: 2,
        5e-324: 0,
        -0.004: 0,
    }
    assert_evaluates_to(
        spark,
        money.float_minor_units,
        cases | dict.fromkeys([math.inf, math.nan, 1e17, 1e300]),
        "DOUBLE",
    )


def test_doubles_of_any_magnitude_use_shortest_decimal_repr(spark):
    rng = random.Random(2)
    amounts = [
        round(10 ** rng.uniform(-3, 17), rng.choice([2, 3, 3, 20]))
        for _ in range(20_000)
    ]
    amounts += [2.0**power for power in range(-20, 58)]
    assert_evaluates_to(
        spark,
        money.float_minor_units,
        {value: parse_minor_units(repr(value)) for value in amounts},
        "DOUBLE",
    )


def test_currency_conversion_truncates_toward_zero_and_returns_null_on_overflow(spark):
    cases = {99: 125, -99: -125, 7 * 10**18 + 1: 889 * 10**16 + 1, 2**63 - 1: None}
    assert_evaluates_to(
        spark,
        lambda amount: money.convert_currency(amount, lit(Decimal("1.27"))),
        cases,
        "BIGINT",
    )


def test_exact_sum_can_exceed_bigint_range(spark):
    assert evaluate(spark, money.exact_sum, [2**63 - 1] * 3, "BIGINT") == [
        3 * (2**63 - 1)
    ]


def test_percentages_are_rounded_half_up_exactly(spark):
    cases = {0: 0.0, 1: 0.01, 201: 1.01, 20_000: 100.0}
    assert_evaluates_to(
        spark,
        lambda numerator: numbers.rounded_percent(numerator, lit(20_000)),
        cases,
        "BIGINT",
    )


def test_parse_iso_time(spark):
    valid = {
        "2026-04-20T08:00:30Z": utc("2026-04-20 08:00:30"),
        "2026-04-20 08:00": utc("2026-04-20 08:00"),
        "2026-04-20T01:15+05:30": utc("2026-04-19 19:45"),
        "2026-04-20T08:00-00:30": utc("2026-04-20 08:30"),
        "2026-04-20T08:00:00-23:00": utc("2026-04-21 07:00"),
        "2026-04-20T08:00:00.1234569999Z": utc("2026-04-20 08:00:00.123456"),
        "2026-03-08T02:30:00": utc("2026-03-08 02:30"),
        "2024-02-29T00:00:00.5": utc("2024-02-29 00:00:00.500"),
    }
    invalid = [
        "2026-04",
        "2026-04-20",
        "T09:41:00",
        "2026-4-20T08:00:00Z",
        "2026-02-29T08:00:00Z",
        "2026-04-20T24:00:00Z",
        "2026-04-20T08:00:60Z",
        "2026-04-20T08:00.5Z",
        "2026-04-20T08:00:00+24:00",
        "2026-04-20T08:00:00z",
        "2026-04-20T08:00:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    assert_evaluates_to(spark, times.parse_iso_time, valid | dict.fromkeys(invalid))


def test_parse_local_time(spark):
    valid = {
        "2026-04-02 01:30:00": utc("2026-04-01 21:30"),
        "2026-4-2 5:6:7": utc("2026-04-02 01:06:07"),
    }
    invalid = [
        "2026-04-02T01:30:00",
        "2026-04-02 01:30",
        "2026-04-31 01:30:00",
        " 2026-04-02 01:30:00",
        "",
    ]
    assert_evaluates_to(
        spark,
        lambda text: times.parse_local_time(text, "Asia/Dubai"),
        valid | dict.fromkeys(invalid),
    )


def test_parse_day_start(spark):
    invalid = [
        "2026-02-29",
        "26-05-01",
        "2026-05",
        "2026-05-01 00:00:00",
        "01/05/2026",
        "",
    ]
    assert_evaluates_to(
        spark,
        times.parse_day_start,
        {"2026-5-1": utc("2026-05-01")} | dict.fromkeys(invalid),
    )


def test_date_week_and_hour_truncation_use_utc(spark):
    timestamps = [
        utc("2026-03-01 00:00"),
        utc("2026-03-01 23:59:59.999999"),
        utc("1969-12-31 23:59:59.500"),
    ]
    assert evaluate(spark, times.utc_date, timestamps, "TIMESTAMP") == [
        ts.date() for ts in timestamps
    ]
    assert [
        day.isoweekday()
        for day in evaluate(spark, times.utc_week, timestamps, "TIMESTAMP")
    ] == [1, 1, 1]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(spark, times.utc_hour, timestamps, "TIMESTAMP") == hours


def test_ulid_encodes_digest_as_crockford_base32(spark):
    digests = [hashlib.sha256(bytes([byte])).hexdigest() for byte in range(256)] + [
        "0" * 64,
        "f" * 64,
    ]
    alphabet = "0123456789ABCDEFGHJKMNPQRSTVWXYZ"
    expected = {
        digest: "".join(
            alphabet[int(digest[:32], 16) >> shift & 31] for shift in range(125, -1, -5)
        )
        for digest in digests
    }
    assert_evaluates_to(spark, ids.ulid, expected)


# Dummy keys for testing only.
@pytest.mark.parametrize("key", [b"short", b"k" * 64, b"long" * 40], ids=len)
def test_hmac(spark, key):
    expected = {
        text: hmac.new(key, text.encode(), "sha256").hexdigest()
        for text in ("", "0042", "متجر")
    }
    assert_evaluates_to(
        spark, lambda text: ids.hmac_sha256(spark, key, text), expected | {None: None}
    )


def test_json_object_check_validates_entire_string(spark):
    # Synthetic input that deliberately includes malformed JSON.
    rng = random.Random(3)
    fragments = [
        "{}",
        '{"a":"b"}',
        '{"a":{"b":[1]}}',
        "{",
        "}",
        "[",
        "]",
        ",",
        " ",
        '"',
        '""',
        ":",
        "1",
        "null",
        "\\",
    ]
    texts = {"".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(6000)}
    texts |= {
        "{'a':1}",
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":01}',
        '{},{"end":"0"}]',
        '{"a":1,"a":2}',
        "{} /* note */",
    }

    def is_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    expected = {text: is_object(text) for text in texts}
    assert_evaluates_to(
        spark, lambda _: json_text.decode_object("value").isNotNull(), expected
    )
    assert_evaluates_to(spark, lambda _: json_text.is_object("value"), expected)


def test_decode_object_unescapes_values_and_preserves_null_entries(spark):
    text = r'{"a.b": " \u00e9\n\ud83c\udf81", "none": null, "word": "null"}'
    (entries,) = evaluate(spark, lambda _: json_text.decode_object("value"), [text])
    assert dict(entries) == json.loads(text)
