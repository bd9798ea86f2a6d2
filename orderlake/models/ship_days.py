"""Predict days from order to shipment with linear regression on features known at order time."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.models.holdout import HOLDOUT_DAYS, cutoff_day
from orderlake.sources.scratch import materialize

# Categorical features as non-empty strings, because the encoder rejects empty ones.
FACTORS = {
    "mode": "concat('by ', ship_mode)",
    "priority": "concat('as ', order_priority)",
    "weekday": "dayname(date_key)",
    "quantity_band": "string(floor(log2(abs(bigint(order_quantity)) + 1)))",
}

# A shipping time above this multiple of the median most likely comes from a mistyped date.
OUTLIER_FACTOR = 5


def _build_pipeline() -> Pipeline:
    index_cols, encoded_cols = (
        [f"{name}_{suffix}" for name in FACTORS] for suffix in ("index", "flags")
    )
    return Pipeline(
        stages=[
            # Unseen categories get the last index, which is encoded as zeros and has no effect.
            StringIndexer(
                inputCols=list(FACTORS), outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=encoded_cols),
            VectorAssembler(inputCols=encoded_cols, outputCol="features"),
            LinearRegression(labelCol="mean_days", weightCol="lines", regParam=0.01),
        ]
    )


def _aggregate_training_data(shipped: DataFrame) -> DataFrame:
    """Compute the line count and mean days to ship for each combination of features.

    All features are categorical, so least squares on these weighted means equals a fit on all
    lines. Outliers are capped rather than dropped, which bounds their influence like Huber loss.
    """
    days = F.col("actual_days")
    line_count = F.col("count")
    median_days = F.percentile(days, 0.5, line_count).over(
        Window.partitionBy("mode", "priority")
    )
    return (
        shipped.groupBy(*FACTORS, days)
        .count()
        .withColumn("actual_days", F.least(days, (median_days + 1) * OUTLIER_FACTOR))
        .groupBy(*FACTORS)
        .agg(
            (F.sum(days * line_count) / F.sum(line_count)).alias("mean_days"),
            F.sum(line_count).alias("lines"),
        )
    )


def predict_ship_days(facts: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return predicted and actual days to ship for the shipped lines in the holdout period."""
    is_training = F.col("date_key") <= cutoff_day(facts, holdout_days)
    shipped = (
        facts.filter("ship_date >= date_key")
        .withColumn("actual_days", F.datediff("ship_date", "date_key"))
        .withColumns({name: F.expr(expression) for name, expression in FACTORS.items()})
    )
    training_df = materialize(
        _aggregate_training_data(shipped.filter(is_training)), "ship-day-cells"
    )

    holdout_df = shipped.filter(~is_training)
    predicted_days = F.lit(None).cast("double")
    if not training_df.isEmpty():
        holdout_df = _build_pipeline().fit(training_df).transform(holdout_df)
        predicted_days = F.greatest("prediction", F.lit(0.0))
    output_cols = ("order_no", "date_key", "ship_mode", "order_priority", "actual_days")
    return holdout_df.select(*output_cols, predicted_days.alias("predicted_days"))
