"""Forecast next week's transfer volume per corridor using a linear trend with day-of-week seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    regr_slope,
    sequence,
    sqrt,
)

from paycanon.functions.money import exact_sum, to_major_units
from paycanon.functions.times import day_start, utc_date
from paycanon.operators.marts import corridor
from paycanon.operators.selection import SETTLED_TRANSFER, filter_recent_events


def forecast_corridors(events: DataFrame, as_of: date, weeks: int = 12) -> DataFrame:
    """Forecast daily USD volume for the seven days starting at ``as_of``, fitting on the preceding ``weeks``.

    The least-squares fit has a closed form. With day indices centred within each weekday's series,
    the weekday's intercept is its mean volume and the shared slope is a ratio of two sums.
    """
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks")
    corridor_window = Window.partitionBy("destination")
    weekday_window = Window.partitionBy("destination", "weekday")
    day = col("day")
    volume = col("volume")
    offset = col("offset")
    slope = col("slope")
    fitted = col("level") + slope * offset
    return (
        _daily_volumes(events, as_of, 7 * weeks)
        .withColumn("weekday", day % 7)
        .withColumn("offset", day - avg(day).over(weekday_window))
        .withColumn("level", avg(volume).over(weekday_window))
        .withColumn(
            "slope", regr_slope(volume - col("level"), offset).over(corridor_window)
        )
        .withColumn(
            "training_rmse_usd",
            sqrt(avg(F.pow(volume - fitted, 2)).over(corridor_window)),
        )
        .filter(day >= -7)
        .select(
            "destination",
            date_add(lit(as_of), day + 7).alias("forecast_day"),
            greatest(fitted + 7 * slope, lit(0.0)).alias("forecast_usd"),
            "training_rmse_usd",
        )
    )


def _daily_volumes(events: DataFrame, as_of: date, days: int) -> DataFrame:
    """Return each corridor's ``volume`` for every ``day`` from ``-days`` to -1, filling gaps with zero."""
    observed = (
        filter_recent_events(events, as_of, days)
        .filter(expr(SETTLED_TRANSFER) & (col("event_timestamp") < day_start(as_of)))
        .withColumn("day", datediff(utc_date("event_timestamp"), lit(as_of)))
        .groupBy(corridor().alias("destination"), "day")
        .agg(to_major_units(exact_sum("amount_usd_minor")).alias("volume"))
    )
    series = observed.groupBy("destination").agg(
        expr("map_from_entries(collect_list(struct(day, volume))) AS by_day")
    )
    date_spine = series.withColumn("day", explode(sequence(lit(-days), lit(-1))))
    return date_spine.selectExpr(
        "destination", "day", "coalesce(by_day[day], 0) AS volume"
    )
