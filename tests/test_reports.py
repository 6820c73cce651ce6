"""Test report thresholds, parameters and published tables."""

from __future__ import annotations

import random
import re
import statistics
from datetime import date, timedelta
from fractions import Fraction
from functools import partial

import pytest

from paycanon.errors import JobError
from paycanon.operators import drift, fx, marts, monitoring, shadow, tokenization
from paycanon.operators.percentiles import exact_percentiles
from paycanon.operators.selection import DashboardFilter
from paycanon.plans import publish
from paycanon.plans.editions import publish_edition
from paycanon.queries import inputs
from paycanon.schema import LEDGER_ENTRY
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    NOW,
    TODAY,
    event,
    events,
    snapshot_files,
    make_df,
    record,
    make_quarantine_df,
    collect_rows,
    utc,
    collect_sorted_values,
)
from tests.comparison import assert_same_rows

# Dummy secret for testing only.
SECRET = b"not-a-real-secret"


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), rows=300, seed=1)


@pytest.mark.parametrize(
    ("rejected", "overdue", "verdict", "mentions"),
    [
        (1, 30, "ok", []),
        (2, 0, "warn", ["2.00%"]),
        (0, 31, "warn", ["31 scheduled bills"]),
        (5, 31, "crit", ["5.00%", "31 scheduled bills"]),
    ],
)
def test_health_status_at_threshold_boundaries(
    spark, rejected, overdue, verdict, mentions
):
    make_scheduled_bill = partial(event, payment_type="bill_payment", status="pending")
    bills = [make_scheduled_bill("2026-04-26 23:59")] * overdue + [
        make_scheduled_bill("2026-04-27")
    ] * (100 - rejected - overdue)
    (row,) = collect_rows(
        monitoring.compute_health_status(
            events(spark, *bills),
            make_quarantine_df(spark, *[record()] * rejected),
            TODAY,
        )
    )
    assert row["health"] == verdict
    assert row["message"] and all(text in row["message"] for text in mentions)


def test_daily_volume_lookback_window_is_configurable(spark):
    events_df = events(
        spark, event("2026-03-09 23:59:59"), event("2026-03-10"), event("2030-01-01")
    )
    days = collect_sorted_values(
        marts.daily_volume(events_df, date(2026, 3, 12), days=2), "event_date"
    )
    assert days == [date(2026, 3, 10), date(2030, 1, 1)]


def test_capture_latency_rounds_half_away_from_zero(spark):
    completion_times = ("2026-04-20 07:59:58.995", "2026-04-20 08:00:01.005")
    latency_df = marts.capture_latency(
        events(spark, *(event(completed_at=utc(ts)) for ts in completion_times))
    )
    assert latency_df.first() == (2, -1.01, 0.0, 0.9, 0.98, 1.01)


def test_exact_percentiles_match_statistics_quantiles(spark):
    rng = random.Random(4)
    groups = {
        "pair": [-7, 10**12],
        "one value holds most": [30] * 900 + [rng.randrange(60) for _ in range(100)],
        "dense": [10**9 + rng.randrange(5000) for _ in range(2000)],
        "any size": [
            rng.randrange(-(2**63), 2**63) >> rng.randrange(64) for _ in range(2001)
        ],
    }
    rows = [
        {"name": name, "v": value}
        for name, values in groups.items()
        for value in [*values, None]
    ]
    result_df = exact_percentiles(
        make_df(spark, "name STRING, v BIGINT", rows),
        ["name"],
        "v",
        (1, 50, 99),
        count_above=30,
    )
    assert collect_sorted_values(result_df, "name") == sorted(groups)
    for row in collect_rows(result_df):
        values = groups[row["name"]]
        quantiles = statistics.quantiles(
            map(Fraction, values), n=100, method="inclusive"
        )
        assert [Fraction(row[f"p{percentile}"]) for percentile in (1, 50, 99)] == [
            quantiles[0],
            quantiles[49],
            quantiles[98],
        ]
        assert (row["n"], row["lowest"], row["highest"]) == (
            len(values),
            min(values),
            max(values),
        )
        assert row["above"] == sum(value > 30 for value in values)


@pytest.mark.parametrize(
    "table",
    [
        monitoring.daily_events,
        monitoring.outcome_mix,
        monitoring.settled_share,
        partial(monitoring.week_over_week, as_of=TODAY),
        drift.vocabulary_mix,
        drift.fx_gaps,
    ],
)
def test_daily_rollup_matches_event_level_results(spark, awkward_dir, table):
    events_df = inputs.events(spark, awkward_dir)
    assert_same_rows(
        collect_rows(table(monitoring.build_daily_rollup(events_df))),
        collect_rows(table(events_df)),
    )


def test_revaluation_is_independent_of_time_bucket_size(spark, awkward_dir):
    revalue = partial(
        fx.revalue,
        inputs.events(spark, awkward_dir),
        inputs.fx_quotes(spark, awkward_dir),
    )
    assert_same_rows(
        collect_rows(revalue(slot_seconds=7)), collect_rows(revalue(slot_seconds=10**7))
    )


def test_capture_excluded_by_filter_still_closes_authorization(spark, tmp_path):
    make_authorization = partial(event, event_type="card_auth", status="authorized")
    events_df = events(
        spark, make_authorization(), event(), make_authorization(correlation_id="C2")
    )
    quarantine_df = make_quarantine_df(spark, record(), record(squad="transfers"))

    dashboard_filter = DashboardFilter(squads=["cards"], statuses=["authorized"])
    tables = publish.publish_snapshot(
        events_df, quarantine_df, str(tmp_path), dashboard_filter, NOW
    )
    assert collect_sorted_values(
        tables["open_authorizations"], "correlation_id", "open_total"
    ) == [("C2", 1)]
    assert collect_sorted_values(
        tables["key_figures"], "events", "quarantined_rows"
    ) == [(2, 1)]

    tables = publish.publish_snapshot(
        events_df, quarantine_df, str(tmp_path), DashboardFilter(squads=[]), NOW
    )
    assert collect_sorted_values(
        tables["key_figures"], "events", "latest_event_at", "quarantined_rows"
    ) == [(0, None, 2)]
    assert {path.name for path in tmp_path.iterdir()} == set(tables)
    assert tables["open_authorizations"].count() == 0


def test_report_truncates_error_classes_to_80_characters(spark, tmp_path):
    quarantine_df = make_quarantine_df(
        spark, record(error_text="x" * 80 + "a"), record(error_text="x" * 80 + "b")
    )
    tables = publish.publish_report(
        events(spark, event()), quarantine_df, str(tmp_path), TODAY
    )
    assert collect_sorted_values(
        tables["quarantine_by_error_class"], "error_class", "quarantined_rows"
    ) == [("x" * 80, 2)]
    assert collect_sorted_values(
        tables["customer_360"], "customer_id", "total_volume_usd"
    ) == [("CUST-1", 10.0)]


def test_alerts_are_written_once_per_squad_and_day(spark, tmp_path):
    for _ in range(2):
        publish.publish_quarantine_alerts(
            events(spark, event()),
            make_quarantine_df(spark, record(), record()),
            str(tmp_path),
        )
    alerts_df = spark.read.parquet(str(tmp_path / "quarantine_alerts"))
    assert collect_sorted_values(alerts_df, "squad", "load_day", "level") == [
        ("cards", TODAY, "crit")
    ]


def test_get_latest_events_validates_row_limit(spark):
    events_df = events(spark, *[event()] * 11)
    latest_df = monitoring.get_latest_events(events_df, rows=10)
    assert latest_df.count() == 10 and "raw_payload" not in latest_df.columns
    for limit in (9, 501):
        with pytest.raises(ValueError):
            monitoring.get_latest_events(events_df, limit)


def test_shadow_report_rerun_overwrites_only_affected_days(spark, tmp_path):
    ledger_entry = {
        "squad": "cards",
        "amount": 10,
        "currency": "USD",
        "booked_at": utc("2026-04-21"),
    }
    ledger_df = make_df(spark, LEDGER_ENTRY, [ledger_entry])
    publish.publish_shadow_report(
        events(spark, event("2026-04-20")), ledger_df, str(tmp_path)
    )
    report_df = publish.publish_shadow_report(
        events(spark, event("2026-04-21")), ledger_df, str(tmp_path)
    )
    assert collect_sorted_values(report_df, "business_day", "green") == [
        (date(2026, 4, 20), False),
        (date(2026, 4, 21), True),
    ]


def test_failed_or_missing_day_ends_green_streak(spark):
    daily_rows = [
        {
            "squad": "cards",
            "business_day": TODAY + timedelta(days=day),
            "store_rows": 1,
            "green": day != 14,
        }
        for day in range(30)
        if day != 28
    ]
    delta_df = make_df(
        spark,
        "squad STRING, business_day DATE, store_rows BIGINT, green BOOLEAN",
        daily_rows,
    )
    assert collect_sorted_values(
        shadow.find_green_streaks(delta_df), "green_days", "meets_exit"
    ) == [(1, False), (13, False), (14, True)]


def test_detokenization_requires_vault(spark, tmp_path):
    events_df = events(
        spark,
        event(event_id="E1", customer_id="0042"),
        event(
            event_id="E2",
            customer_id="",
            counterparty_type="account",
            payment_method_details="{}",
        ),
        event(
            event_id="E3",
            customer_id="0042",
            counterparty_type="shop",
            payment_method_details="[]",
        ),
    )
    export_df = publish.publish_tokenized(
        events_df, str(tmp_path / "export"), str(tmp_path / "vault"), SECRET
    )
    entries = collect_sorted_values(
        spark.read.parquet(str(tmp_path / "vault" / "token_vault")), "token", "value"
    )
    vault = dict(entries)
    assert len(vault) == len(entries) == 4

    token_rows = collect_sorted_values(
        export_df, "event_id", "customer_token", "account_token", "card_token"
    )
    assert [[token and vault[token] for token in row[1:]] for row in token_rows] == [
        ["0042", None, "0042"],
        ["", "corner_bakery", None],
        ["0042", "corner_bakery", None],
    ]
    assert collect_sorted_values(export_df, "public_counterparty") == [
        "corner_bakery",
        None,
        None,
    ]
    assert not {
        "raw_payload",
        "payment_method_details",
        "customer_id",
        "counterparty_id",
    } & set(export_df.columns)
    assert not any(SECRET in content for content in snapshot_files(tmp_path).values())


def test_query_plan_does_not_leak_tokenization_key(spark, capsys):
    tokenization.tokenize(events(spark, event()), SECRET).explain(extended=True)
    assert not re.search("[0-9A-Fa-f]{32}", capsys.readouterr().out)


def test_tokens_are_deterministic_per_secret(spark, tmp_path):
    events_df = events(spark, event())
    first_rows, same_key_rows, other_key_rows = (
        collect_rows(tokenization.tokenize(events_df, key))
        for key in (SECRET, SECRET, SECRET + b"!")
    )
    assert first_rows == same_key_rows != other_key_rows
    with pytest.raises(ValueError):
        tokenization.tokenize(events_df, b"")
    with pytest.raises(JobError):
        publish.publish_tokenized(
            events_df, str(tmp_path), str(tmp_path / "vault"), SECRET
        )


def test_publish_edition_overwrites_only_target_date(spark, tmp_path):
    events_df = events(spark, event())
    report_name = "week_over_week_delta"
    publish_edition(events_df, str(tmp_path), reports=[report_name])
    initial_files = snapshot_files(tmp_path)
    for input_df in (events_df, events_df.union(events_df)):
        tables = publish_edition(input_df, str(tmp_path), TODAY, [report_name])
    assert collect_sorted_values(tables[report_name], "events_last") == [2]
    assert initial_files.items() < snapshot_files(tmp_path).items()
