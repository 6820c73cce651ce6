"""K-means customer segmentation based on card, transfer and bill payment usage."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lit,
    log1p,
    posexplode,
    sqrt,
)

from paycanon.functions.money import to_major_units
from paycanon.operators.marts import (
    PRODUCTS,
    sum_for_product,
    aggregate_settled_by_product,
)
from paycanon.session import cached, run_concurrently
from paycanon.sources.scratch import materialize, temporary_folder
from paycanon.sources.tables import write_tables

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 50
_DIMENSIONS = 2 * len(PRODUCTS)
_CENTRES_TABLE = "segment_centres"
_CUSTOMERS_TABLE = "customer_segments"

Centres = list[list[float]]


def build_customer_features(events: DataFrame) -> DataFrame:
    """Build each paying customer's feature vector ``point``: log1p of settled count and USD volume per product."""
    features = []
    for payment_type in PRODUCTS:
        volume = to_major_units(sum_for_product("usd_minor", payment_type))
        features += [sum_for_product("events", payment_type), greatest(volume, lit(0))]
    return (
        aggregate_settled_by_product(events, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.sum("events").alias("total_events"),
            array(*map(log1p, features)).alias("point"),
        )
    )


def segment_customers(
    events: DataFrame, model_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Fit k-means, save the centres and assignments, and return each customer's segment and distance."""
    with temporary_folder(events.sparkSession, "segments") as scratch_dir:
        points = materialize(build_customer_features(events), f"{scratch_dir}/points")
        centres = (
            [[0.0] * _DIMENSIONS]
            if points.isEmpty()
            else _fit_best_centres(points, num_segments)
        )
        centres, means = _reseed_empty_segments(points, centres, num_segments)
        distance = get(_distances(means), "segment").alias("distance")
        tables = {
            _CENTRES_TABLE: events.sparkSession.range(1).select(
                posexplode(lit(means)).alias("segment", "centre")
            ),
            _CUSTOMERS_TABLE: assign_segments(points, centres).select(
                "customer_id", "total_events", "segment", distance
            ),
        }
        return write_tables(tables, model_dir)[_CUSTOMERS_TABLE]


def load_centres(spark: SparkSession, model_dir: str) -> Centres:
    """Load the saved cluster centres for use with :func:`assign_segments`."""
    return [
        row.centre
        for row in sorted(spark.read.parquet(f"{model_dir}/{_CENTRES_TABLE}").collect())
    ]


def assign_segments(points: DataFrame, centres: Centres) -> DataFrame:
    """Assign each point to its nearest centre, adding ``segment`` and ``distance`` columns."""
    with_distances = points.withColumn("distances", _distances(centres))
    return with_distances.selectExpr(
        *points.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
        "array_min(distances) AS distance",
    )


def _fit_best_centres(points: DataFrame, num_segments: int) -> Centres:
    with cached(
        points.select(array_to_vector(col("point")).alias("features"))
    ) as vectors:
        # Force the row solver: Spark may otherwise pick the block solver, which fails on fewer than k distinct points.
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, solver="row")
            for seed in _SEEDS
        ]
        models = run_concurrently(
            points.sparkSession,
            [partial(estimator.fit, vectors) for estimator in estimators],
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "k-means stopped after %d iterations, and its centres may still have been moving",
            _MAX_ITERATIONS,
        )
    return sorted(centre.tolist() for centre in best_model.clusterCenters())


def _reseed_empty_segments(
    points: DataFrame, centres: Centres, num_segments: int
) -> tuple[Centres, Centres]:
    """Reseed missing or empty clusters at the farthest points, and return the centres and segment means."""
    while summary := _summarise_segments(points, centres):
        centres = [centres[row.segment] for row in summary]
        farthest = max(row.worst for row in summary)
        if len(summary) == num_segments or farthest.distance == 0:
            return centres, [row.mean for row in summary]
        centres.append(farthest.point)
    return centres, centres


def _summarise_segments(points: DataFrame, centres: Centres) -> list[Row]:
    mean_sql = ", ".join(f"avg(point[{axis}])" for axis in range(_DIMENSIONS))
    summary = (
        assign_segments(points, centres)
        .groupBy("segment")
        .agg(
            F.expr(f"array({mean_sql}) AS mean"),
            F.expr("max(struct(distance, point)) AS worst"),
        )
    )
    return sorted(summary.collect())


def _distances(centres: Centres) -> Column:
    """Return an array column of Euclidean distances from ``point`` to each centre."""
    squared_distance_exprs = (
        " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centre)
        )
        for centre in centres
    )
    return array(*(sqrt(F.expr(expr)) for expr in squared_distance_exprs))
