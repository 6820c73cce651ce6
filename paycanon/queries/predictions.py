"""Queries that train and apply models on the event store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paycanon.models.declines import score_recent
from paycanon.models.forecast import forecast_corridors
from paycanon.models.segments import segment_customers
from paycanon.queries import inputs
from paycanon.queries.sql_fragments import CORRIDOR_SQL
from paycanon.sources.scratch import work_folder


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by card, transfer and bill usage, for VIP support and cross-selling."""
    return segment_customers(
        inputs.events(spark, data_dir), work_folder(spark, "segments")
    )


def corridor_volume_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Forecast next week's daily transfer volume per remittance corridor, for liquidity planning."""
    return forecast_corridors(inputs.events(spark, data_dir), run_time.date())


CORRIDOR_VOLUME_FORECAST_SQL = f"""
WITH observed AS (
    SELECT {CORRIDOR_SQL} AS destination, event_timestamp::DATE - DATE '2026-02-02' AS t,
        sum(amount_usd_minor) / 100 AS volume
    FROM payment_events WHERE (payment_type, status) = ('transfer', 'settled') AND t BETWEEN 0 AND 83 GROUP BY ALL
),
series AS (
    SELECT destination, t, t % 7 AS weekday, coalesce(volume, 0) AS y
    FROM (SELECT destination, unnest(range(84)) AS t FROM (SELECT DISTINCT destination FROM observed))
    LEFT JOIN observed USING (destination, t)
),
lines AS (
    SELECT destination, weekday, avg(regr_slope(y, t)) OVER (PARTITION BY destination) AS slope,
        avg(y) - slope * avg(t) AS level
    FROM series GROUP BY destination, weekday
)
SELECT destination, DATE '2026-04-27' + weekday::INT AS forecast_day,
    greatest(level + slope * (t + 7), 0) AS forecast_usd,
    sqrt(avg((y - level - slope * t) ** 2) OVER (PARTITION BY destination)) AS training_rmse_usd
FROM series JOIN lines USING (destination, weekday) QUALIFY t >= 77
"""


def card_decline_model(
    spark: SparkSession, data_dir: str, run_time: datetime = inputs.RUN_TIME
) -> DataFrame:
    """Train a decline classifier on older card payments and score those from the last 30 days."""
    return score_recent(
        inputs.events(spark, data_dir), run_time.date(), work_folder(spark, "declines")
    )


# Excludes the predicted probability because it depends on the trained model.
SCORED_PAYMENTS_SQL = """
SELECT correlation_id, min(initiated_at) AS started_at, bool_or(status = 'failed') AS declined
FROM payment_events WHERE payment_type = 'card' GROUP BY correlation_id HAVING started_at >= DATE '2026-03-28'
"""
