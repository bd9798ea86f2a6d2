"""Queries that train and apply machine learning models on the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.models.anomalies import score_anomalies
from orderlake.models.categories import propose_categories
from orderlake.models.demand import forecast_demand
from orderlake.models.lapse import score_lapse
from orderlake.models.recommendations import recommend_products
from orderlake.models.segments import segment_customers
from orderlake.models.ship_days import predict_ship_days
from orderlake.operators.cleansing import clean_lines
from orderlake.sources.inputs import read_input, read_inputs
from orderlake.sources.scratch import materialize


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and revenue."""
    return segment_customers(read_input(spark, data_dir, "stored_facts"))


def customer_lapse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer churn probability (no order in the last 180 days) from earlier history."""
    return score_lapse(read_input(spark, data_dir, "stored_facts"))


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product in raw_orders, training on the stored product names."""
    lines = clean_lines(read_input(spark, data_dir, "raw_orders"))
    return propose_categories(lines, read_input(spark, data_dir, "stored_products"))


def ship_days_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to ship for order lines from the last 180 days."""
    return predict_ship_days(read_input(spark, data_dir, "stored_facts"))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category for the last three months."""
    return forecast_demand(
        *read_inputs(spark, data_dir, "stored_facts", "stored_products")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last 180 days from training."""
    return recommend_products(read_input(spark, data_dir, "stored_facts"))


def order_line_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean raw_orders line for anomalies, using the stored facts as the baseline."""
    lines = materialize(
        clean_lines(read_input(spark, data_dir, "raw_orders")), "clean-lines"
    )
    return score_anomalies(lines, read_input(spark, data_dir, "stored_facts"))
