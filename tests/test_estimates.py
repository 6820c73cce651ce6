"""Compare sketch estimates with exact results, using enough rows to force approximation."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from paycanon.operators import customers, latency
from paycanon.schema import STORED_EVENT
from tests.builders import utc, write_parquet


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    rng = random.Random(6)
    start = utc("2026-03-01")

    def make_row(payment_type: str) -> dict:
        event_time = start + timedelta(
            days=rng.choice([0, 1, 6, 7, 8, 29, 30, 45]), hours=rng.randrange(24)
        )
        duration = timedelta(seconds=rng.lognormvariate(3, 2) - 5)
        frequent_id = rng.choices(
            ["", "one percent", "under half a percent", None], [33, 1.1, 0.4, 65.5]
        )[0]
        return {
            "payment_type": payment_type,
            "status": rng.choice(["settled"] * 9 + ["SETTLED"]),
            "customer_id": rng.choice(
                ["", f"c{rng.randrange(90_000)}", f"C{rng.randrange(90_000)}"]
            ),
            "counterparty_id": (
                f"account {rng.random()}" if frequent_id is None else frequent_id
            ),
            "event_timestamp": event_time,
            "initiated_at": event_time - duration,
            "completed_at": rng.choice([event_time] * 9 + [None]),
        }

    return [make_row("card") for _ in range(120_000)] + [
        make_row("") for _ in range(12)
    ]


@pytest.fixture(scope="module")
def stored(spark, rows, tmp_path_factory):
    path = write_parquet(
        tmp_path_factory.mktemp("estimates") / "events.parquet", STORED_EVENT, rows
    )
    return spark.read.parquet(path).repartition(4)


@pytest.fixture(scope="module")
def settled(rows) -> list[dict]:
    return [row for row in rows if row["status"] == "settled"]


def test_active_customer_estimates_are_within_five_percent(stored, settled):
    customer_ids = defaultdict(list)
    for row in settled:
        customer_ids[row["event_timestamp"].date(), row["payment_type"]].append(
            row["customer_id"]
        )
    estimates = customers.estimated_active_customers(stored).collect()
    assert {tuple(row[:2]): row.events for row in estimates} == {
        key: len(ids) for key, ids in customer_ids.items()
    }
    for row in estimates:
        for window_days in (1, 7, 30):
            window_keys = [
                (row.event_day - timedelta(days=offset), row.payment_type)
                for offset in range(window_days)
            ]
            exact_count = len(
                {
                    customer
                    for key in window_keys
                    for customer in customer_ids.get(key, ())
                }
            )
            assert row[f"customers_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05
            )


def test_heavy_hitters_include_all_frequent_counterparties_and_exclude_rare_ones(
    stored, settled
):
    counts = Counter((row["payment_type"], row["counterparty_id"]) for row in settled)
    totals = Counter(row["payment_type"] for row in settled)
    heavy_hitters = {
        tuple(row[:2]): row
        for row in customers.estimated_heavy_counterparties(stored).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert row.type_events == totals[key[0]]
        assert counts[key] >= 0.005 * row.type_events
        assert abs(row.estimated_events - counts[key]) <= math.ceil(
            0.0025 * row.type_events
        )


def test_completion_percentiles_are_within_rank_error_bound(stored, settled):
    weekly_durations = defaultdict(list)
    for row in settled:
        if row["completed_at"]:
            day = row["event_timestamp"].date()
            seconds = (row["completed_at"] - row["initiated_at"]).total_seconds()
            weekly_durations[
                day - timedelta(days=day.weekday()), row["payment_type"]
            ].append(seconds)
    estimates = {
        tuple(row[:2]): row
        for row in latency.estimate_completion_times(stored).collect()
    }
    assert set(estimates) == set(weekly_durations)
    for key, row in estimates.items():
        sorted_durations = sorted(weekly_durations[key])
        n = len(weekly_durations[key])
        assert (row.events, row.min_seconds, row.max_seconds) == (
            n,
            sorted_durations[0],
            sorted_durations[-1],
        )
        for percentile in (50, 95, 99):
            min_rank = max(math.floor((percentile / 100 - 0.002) * n), 1)
            max_rank = min(math.ceil((percentile / 100 + 0.002) * n) + 1, n)
            assert (
                sorted_durations[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= sorted_durations[max_rank - 1]
            )
