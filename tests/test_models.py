"""Validate the models against NumPy reference implementations and held-out payments."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from paycanon.models import declines, segments
from paycanon.models.forecast import forecast_corridors
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import build_customer_view_sql, json_field
from tests.builders import (
    TODAY,
    event,
    events,
    collect_rows,
    utc,
    collect_sorted_values,
)
from tests.comparison import run_duckdb_query

CUTOFF = utc("2026-03-28")


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(7), []
    for _ in range(100):
        centres = rng.choice(points, 5, replace=False)
        for _ in range(20):
            labels = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances(points, centres).min(axis=1).sum())
    return min(costs)


def test_segments_are_near_optimal_and_centres_are_saved(spark, sample_dir, tmp_path):
    events_df = inputs.events(spark, sample_dir)
    result = collect_rows(
        segments.segment_customers(events_df, str(tmp_path)).orderBy("customer_id")
    )
    totals = run_duckdb_query(
        sample_dir, f"{build_customer_view_sql('payment_events')} ORDER BY customer_id"
    )
    assert [row["total_events"] for row in result] == [
        row["total_events"] for row in totals
    ]

    points = np.log1p(np.maximum([list(row.values())[1:7] for row in totals], 0))
    labels = np.array([row["segment"] for row in result])
    sq_distances = squared_distances(
        points, np.array([points[labels == label].mean(axis=0) for label in range(5)])
    )
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert [row["distance"] for row in result] == pytest.approx(
        np.sqrt(assigned_sq_distances)
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 1.25 * best_kmeans_cost(points)

    assigned_df = segments.assign_segments(
        segments.build_customer_features(events_df),
        segments.load_centres(spark, str(tmp_path)),
    )
    assert [
        segment
        for _, segment in collect_sorted_values(assigned_df, "customer_id", "segment")
    ] == list(labels)


@pytest.mark.parametrize(
    "amounts", [[], [None, -5], [1, 2, 3], [10**6, 10**6 + 1, 10**6 + 2, 1, 10**12]]
)
def test_small_inputs_get_one_segment_per_distinct_point(spark, tmp_path, amounts):
    rows = [
        event(customer_id=f"{amount}/{i}", amount_usd_minor=amount)
        for amount in amounts
        for i in range(7)
    ]
    result = collect_rows(
        segments.segment_customers(events(spark, *rows), str(tmp_path))
    )
    assert len(result) == len(rows)
    assert {row["segment"] for row in result} == set(
        range(len({max(amount or 0, 0) for amount in amounts}))
    )
    assert all(row["distance"] < 1e-9 for row in result)


def test_forecast_matches_least_squares_fit(spark):
    rng = np.random.default_rng(8)
    daily_cents = {
        "IN": rng.integers(0, 10**6, 84) * (rng.random(84) < 0.8),
        "PK": np.arange(83, -1, -1) * 100,
    }
    transfers = [
        event(
            str(TODAY + timedelta(day - 84)),
            payment_type="transfer",
            counterparty_id=country,
            amount_usd_minor=amount,
        )
        for country, series in daily_cents.items()
        for day, amount in enumerate([*series, 10**9])
        if amount
    ]
    result = collect_rows(
        forecast_corridors(events(spark, *transfers), TODAY).orderBy(
            "destination", "forecast_day"
        )
    )

    design_matrix = np.column_stack([np.arange(91), np.tile(np.eye(7), (13, 1))])
    for rows, series in zip((result[:7], result[7:]), daily_cents.values()):
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:84], series / 100)[0]
        assert [row["forecast_day"] for row in rows] == [
            TODAY + timedelta(day) for day in range(7)
        ]
        assert [row["forecast_usd"] for row in rows] == pytest.approx(
            np.maximum(fitted[84:], 0)
        )
        assert rows[0]["training_rmse_usd"] == pytest.approx(
            np.std(fitted[:84] - series / 100), abs=1e-9
        )


def roc_area(scores: np.ndarray, declined: np.ndarray) -> float:
    return (np.sign(scores[declined][:, None] - scores[~declined]).mean() + 1) / 2


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("declines"))


@pytest.fixture(scope="module")
def scores(spark, sample_dir, model_folder) -> declines.DeclineScores:
    return declines.train_and_score(
        inputs.events(spark, sample_dir), CUTOFF, model_folder
    )


def test_decline_model_outperforms_mcc_baseline_on_holdout(scores, sample_dir):
    expected = run_duckdb_query(
        sample_dir,
        f"""WITH payments AS (
            SELECT correlation_id, min(initiated_at) < DATE '2026-03-28' AS trains,
                bool_or(status = 'failed') AS declined, min({json_field("counterparty_metadata", "mcc")}) AS mcc
            FROM payment_events WHERE payment_type = 'card' GROUP BY correlation_id
        )
        SELECT correlation_id, declined, coalesce(
            avg(declined::INT) FILTER (trains AND mcc IS NOT NULL) OVER (PARTITION BY mcc),
            avg(declined::INT) FILTER (trains) OVER ()) AS rate
        FROM payments QUALIFY NOT trains ORDER BY correlation_id""",
    )
    scored_rows = collect_sorted_values(
        scores.payments, "correlation_id", "declined", "decline_probability"
    )
    assert [row[:2] for row in scored_rows] == [
        (row["correlation_id"], row["declined"]) for row in expected
    ]

    declined = np.array([row["declined"] for row in expected])
    baseline_probs = np.array([row["rate"] for row in expected])
    model_probs = np.array([row[2] for row in scored_rows])
    assert roc_area(model_probs, declined) > roc_area(baseline_probs, declined)
    assert model_probs.mean() == pytest.approx(baseline_probs.mean(), abs=0.03)
    assert collect_sorted_values(
        scores.quality, "scorer", "roc_area", "mean_probability"
    ) == [
        (name, pytest.approx(roc_area(probs, declined)), pytest.approx(probs.mean()))
        for name, probs in (("baseline", baseline_probs), ("model", model_probs))
    ]


def collect_decline_probabilities(payments_df) -> dict[str, float]:
    return dict(
        collect_sorted_values(
            payments_df.filter(col("started_at") >= CUTOFF),
            "correlation_id",
            "decline_probability",
        )
    )


def test_saved_decline_model_reproduces_scores(spark, sample_dir, scores, model_folder):
    payments_df = declines.card_payments(inputs.events(spark, sample_dir))
    assert collect_decline_probabilities(
        declines.score(declines.load_model(model_folder), payments_df)
    ) == collect_decline_probabilities(scores.payments)


def test_decline_scores_have_no_target_leakage(spark, sample_dir, scores, tmp_path):
    events_df = inputs.events(spark, sample_dir)
    is_scored = col("correlation_id").isin(
        list(collect_decline_probabilities(scores.payments))
    )
    outcome_columns = (
        "status",
        "status_reason",
        "event_type",
        "completed_at",
        "event_timestamp",
        "raw_payload",
    )
    masked_df = events_df.withColumns(
        {name: when(~is_scored, col(name)) for name in outcome_columns}
    )
    masked_scores = declines.train_and_score(masked_df, CUTOFF, str(tmp_path))
    assert collect_decline_probabilities(masked_scores.payments) == pytest.approx(
        collect_decline_probabilities(scores.payments)
    )


@pytest.mark.parametrize("captured_minor", [1, 99_999])
def test_later_capture_does_not_change_features(spark, captured_minor):
    authorization = event(event_type="card_auth", status="authorized")
    capture = event(
        "2026-04-21 08:00",
        initiated_at=authorization["initiated_at"],
        amount_minor=captured_minor,
    )
    before_df = events(spark, authorization)
    after_df = events(spark, capture, authorization)
    assert collect_rows(declines.card_payments(before_df)) == collect_rows(
        declines.card_payments(after_df)
    )


@pytest.mark.parametrize("older_payments", [0, 20])
def test_decline_model_handles_training_data_without_declines(
    spark, tmp_path, older_payments
):
    training_rows = [
        event("2026-03-01", correlation_id=f"old {i}") for i in range(older_payments)
    ]
    events_df = events(
        spark, *training_rows, event(amount_minor=-1, counterparty_metadata="")
    )
    (probability,) = collect_decline_probabilities(
        declines.train_and_score(events_df, CUTOFF, str(tmp_path)).payments
    ).values()
    assert 0 < probability < 1
