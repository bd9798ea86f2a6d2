"""Customer lapse (churn) prediction using logistic regression on order recency and frequency."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.models.holdout import HOLDOUT_DAYS, cutoff_day
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def _build_lapse_features(
    order_days: DataFrame, as_of: Column, horizon: int
) -> DataFrame:
    """Build point-in-time features and a lapse label for customers who had ordered by ``as_of``."""
    days_ago = F.datediff(as_of, "date_key")
    is_observed = days_ago >= 0
    customers = order_days.groupBy("customer_key").agg(
        F.min(F.when(is_observed, days_ago)).alias("silent"),
        F.max(F.when(is_observed, days_ago)).alias("tenure"),
        F.count_if(is_observed).alias("visits"),
        F.count_if(is_observed & (days_ago < horizon)).alias("recent_visits"),
        (~F.some(days_ago.between(-horizon, -1))).alias("lapsed"),
    )
    order_interval = (F.col("tenure") + horizon) / F.col("visits")
    features = [
        "silent",
        "tenure",
        "visits",
        "recent_visits",
        F.col("silent") / order_interval,
    ]
    return customers.filter("visits > 0").select(
        "customer_key",
        "lapsed",
        F.array([F.log1p(feature) for feature in features]).alias("measures"),
        F.exp(-horizon / order_interval).alias("chance_at_steady_rate"),
    )


def score_lapse(
    facts: DataFrame, horizon: int = 180, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each customer's lapse probability and observed outcome.

    A lapse is no order in the ``horizon`` days after the cutoff. The model is trained on a snapshot
    taken one horizon earlier, so all labels are known by the cutoff. With ``holdout_days=0``,
    customers are scored as of the latest fact date. If the training data does not contain both
    classes, scoring falls back to assuming a constant (Poisson) order rate per customer.
    """
    cutoff = cutoff_day(facts, holdout_days)
    order_days = facts.select("customer_key", "date_key").dropna().distinct()
    training = _build_lapse_features(order_days, F.date_sub(cutoff, horizon), horizon)
    training = materialize(
        training.select("measures", F.col("lapsed").cast("int")), "examples"
    )
    customers = _build_lapse_features(order_days, cutoff, horizon)
    score = F.col("chance_at_steady_rate")
    if training.select("lapsed").distinct().count() == 2:
        estimator = LogisticRegression(
            labelCol="lapsed", regParam=0.001, maxIter=25, tol=1e-4
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector("measures"))
        )
        weights = model.coefficients.toArray().tolist()
        terms = [
            F.col("measures")[index] * weight for index, weight in enumerate(weights)
        ]
        score = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    else:
        log.warning(
            "History shows only one outcome; lapse scores assume a steady rate of orders"
        )
    return customers.select("customer_key", "lapsed", score.alias("lapse_score"))
