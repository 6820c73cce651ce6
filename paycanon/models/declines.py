"""Predict card decline probability to help on-call distinguish expected failures from incidents.

The model is a logistic regression on features available at payment initiation: merchant category,
currency, amount and time of day. It is evaluated against a baseline of per-category decline rates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    struct,
)

from paycanon.functions.json_text import decode_object
from paycanon.functions.times import (
    MICROS_PER_SECOND,
    day_start,
    to_utc,
    micros_since_midnight,
)
from paycanon.session import run_concurrently
from paycanon.sources.scratch import materialize, temporary_folder
from paycanon.sources.tables import write_table

log = logging.getLogger(__name__)

FEATURES = ("mcc", "foreign", "at_night", "log_amount")

_HOME_CURRENCY = "AED"
# 20:00 to 24:00 UTC is 00:00 to 04:00 in Dubai.
_NIGHT_STARTS_UTC = 20
_AMOUNT_STEP = 0.25
_HASHED_FEATURES = 2**15

# L2 regularization corresponds to a Gaussian prior with this variance on each log-odds coefficient.
# It stabilizes estimates for rare categories on small datasets and has less effect as the data grows.
_PRIOR_VARIANCE = 1.0

SCORES_TABLE = "card_decline_model"
_SCORE_COLUMNS = ("correlation_id", "started_at", "declined", "decline_probability")
_MODEL_DIR = "decline_model"
_QUALITY_TABLE = "decline_model_quality"


@dataclass(frozen=True)
class DeclineScores:
    """Scored payments and evaluation metrics, with one metrics row each for the model and the baseline."""

    payments: DataFrame
    quality: DataFrame


def card_payments(events: DataFrame) -> DataFrame:
    """Return one row per card payment with ``started_at``, the ``declined`` label and ``FEATURES``.

    Amount and currency come from the first event. A capture's values may differ and would leak the approval.
    """
    first_event = F.min(
        struct("initiated_at", "ingested_at", "amount_minor", "currency")
    )
    payments = (
        events.filter("payment_type = 'card'")
        .withColumn("mcc", decode_object("counterparty_metadata")["mcc"])
        .groupBy("correlation_id")
        .agg(
            first_event["initiated_at"].alias("started_at"),
            bool_or(col("status") == "failed").alias("declined"),
            F.min("mcc").alias("mcc"),
            (first_event["currency"] != _HOME_CURRENCY).cast("double").alias("foreign"),
            first_event["amount_minor"].alias("amount_minor"),
        )
    )
    at_night = (
        micros_since_midnight("started_at")
        >= _NIGHT_STARTS_UTC * 3600 * MICROS_PER_SECOND
    )
    log_amount = log1p(greatest("amount_minor", lit(0)))
    return payments.withColumns(
        {
            "at_night": at_night.cast("double"),
            "log_amount": rint(log_amount / _AMOUNT_STEP) * _AMOUNT_STEP,
        }
    ).drop("amount_minor")


def score_recent(
    events: DataFrame, as_of: date, model_dir: str, days: int = 30
) -> DataFrame:
    """Score payments started since ``days`` days before ``as_of`` using a model trained on earlier payments."""
    return train_and_score(events, day_start(as_of, -days), model_dir).payments


def train_and_score(
    events: DataFrame, cutoff: datetime, model_dir: str
) -> DeclineScores:
    """Train on payments started before ``cutoff``, score the rest, and save the model, scores and metrics."""
    spark = events.sparkSession
    with temporary_folder(spark, "declines") as scratch_dir:
        is_recent = col("started_at") >= to_utc(cutoff)
        payments = materialize(
            card_payments(events).withColumn("recent", is_recent),
            f"{scratch_dir}/payments",
        )
        # Features have low cardinality, so payments aggregate into a small table of weighted samples.
        # This makes the cost of evaluation and of each training iteration independent of the store size.
        samples = payments.groupBy("recent", *FEATURES, "declined").agg(
            count("*").alias("payments")
        )
        samples = materialize(samples, f"{scratch_dir}/cases")
        train_df = samples.filter("NOT recent")
        test_df = samples.filter("recent")

        model = _fit(train_df)
        scored_df = score(model, payments.filter("recent")).select(*_SCORE_COLUMNS)
        _, scored_df, metrics_df = run_concurrently(
            spark,
            [
                lambda: model.write().overwrite().save(f"{model_dir}/{_MODEL_DIR}"),
                lambda: write_table(scored_df, model_dir, SCORES_TABLE),
                lambda: write_table(
                    _evaluate(score(model, test_df), train_df),
                    model_dir,
                    _QUALITY_TABLE,
                ),
            ],
        )
    for row in metrics_df.collect():
        log.info(
            "%s: ROC area %s, mean probability %s",
            row.scorer,
            row.roc_area,
            row.mean_probability,
        )
    return DeclineScores(scored_df, metrics_df)


def load_model(model_dir: str) -> PipelineModel:
    """Load the saved model for use with :func:`score`."""
    return PipelineModel.load(f"{model_dir}/{_MODEL_DIR}")


def score(model: PipelineModel, payments: DataFrame) -> DataFrame:
    """Add ``decline_probability`` to a DataFrame containing the ``FEATURES`` columns."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(payments).select(
        *payments.columns, probability.alias("decline_probability")
    )


def _fit(train_df: DataFrame) -> PipelineModel:
    # Add a pseudocount of 0.5 per class so the fit is defined even if one or both classes are absent.
    pseudocounts = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS declined", "0.5D AS payments"
    )
    samples = train_df.unionByName(pseudocounts, allowMissingColumns=True).fillna(0.0)
    total_weight = samples.agg(F.sum("payments")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=list(FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
        ),
        LogisticRegression(
            weightCol="payments",
            regParam=1 / (_PRIOR_VARIANCE * total_weight),
            standardization=False,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(
        samples.withColumn("label", col("declined").cast("double"))
    )


def _evaluate(scored_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and mean predicted probability for the model and the baseline."""
    decline_rate = expr("sum(if(declined, payments, 0)) / sum(payments)")
    category_rates = train_df.groupBy("mcc").agg(decline_rate.alias("category_rate"))
    score_columns = [
        col("decline_probability").alias("model"),
        coalesce("category_rate", train_df.select(decline_rate).scalar()).alias(
            "baseline"
        ),
    ]
    counts_by_score = (
        scored_df.join(category_rates, "mcc", "left")
        .select("declined", "payments", *score_columns)
        .unpivot(["declined", "payments"], None, "scorer", "probability")
        .groupBy("scorer", "probability")
        .agg(
            expr("sum(if(declined, payments, 0)) AS declines"),
            expr("sum(if(declined, 0, payments)) AS approvals"),
        )
    )
    cumulative_approvals = F.sum("approvals").over(
        Window.partitionBy("scorer").orderBy("probability")
    )
    return (
        counts_by_score.withColumn(
            "approvals_outranked", cumulative_approvals - col("approvals") / 2
        )
        .groupBy("scorer")
        .agg(
            expr("sum(declines + approvals) AS payments"),
            expr("sum(declines) AS declines"),
            expr(
                "try_divide(sum(declines * approvals_outranked), double(sum(declines)) * sum(approvals))"
            ).alias("roc_area"),
            expr(
                "sum(probability * (declines + approvals)) / sum(declines + approvals) AS mean_probability"
            ),
        )
    )
