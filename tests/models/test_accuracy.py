"""Test that each model outperforms a naive baseline on held-out sample data."""

from collections import Counter
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlake.models.anomalies import score_anomalies
from orderlake.operators.cleansing import clean_lines
from orderlake.queries import models
from orderlake.queries.marts import SALES_WIDE_SQL
from orderlake.sources.inputs import read_inputs
from tests.comparing import INPUTS, connect_duckdb
from tests.rows import parse_date


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def facts(data_dir) -> pd.DataFrame:
    facts_pdf = pd.read_parquet(f"{data_dir}/stored_facts.parquet")
    order_dates = pd.to_datetime(facts_pdf.date_key)
    return facts_pdf.assign(
        is_training=order_dates <= order_dates.max() - pd.Timedelta(days=180),
        ship_days=(pd.to_datetime(facts_pdf.ship_date) - order_dates).dt.days,
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, data_dir):
    result_pdf = models.customer_segments(spark, data_dir).toPandas()
    features = np.log1p(
        result_pdf[["recency_days", "order_count", "revenue"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[result_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == result_pdf.segment).mean() >= 0.95
    assert ((features - centroids[result_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


def test_lapse_scores_meet_auc_threshold(spark, data_dir, facts):
    result_pdf = models.customer_lapse_scores(spark, data_dir).toPandas()
    train_keys = set(facts[facts.is_training].customer_key.dropna())
    assert sorted(result_pdf.customer_key) == sorted(train_keys)
    lapsed_keys = train_keys - set(facts[~facts.is_training].customer_key)
    assert set(result_pdf[result_pdf.lapsed].customer_key) == lapsed_keys
    mean_rank = result_pdf.lapse_score.rank()[result_pdf.lapsed].mean()
    assert (mean_rank - (len(lapsed_keys) + 1) / 2) / len(
        train_keys - lapsed_keys
    ) >= 0.7


def test_new_product_categories_meet_accuracy_threshold(spark, data_dir):
    result_pdf = models.product_category_prediction(spark, data_dir).toPandas()
    new_products_pdf = result_pdf[
        result_pdf.is_new & result_pdf.stated_category.notna()
    ]
    assert len(new_products_pdf) >= 200
    assert (
        new_products_pdf.predicted_category == new_products_pdf.stated_category
    ).mean() >= 0.7


def test_ship_days_prediction_beats_training_mean_baseline(spark, data_dir, facts):
    result_pdf = models.ship_days_prediction(spark, data_dir).toPandas()
    shipped_pdf = facts[facts.ship_days >= 0]
    assert sorted(result_pdf.actual_days) == sorted(
        shipped_pdf[~shipped_pdf.is_training].ship_days
    )
    baseline = shipped_pdf[shipped_pdf.is_training].ship_days.mean()
    error = np.linalg.norm(result_pdf.actual_days - result_pdf.predicted_days)
    assert error <= 0.9 * np.linalg.norm(result_pdf.actual_days - baseline)


def copy_with_order_spike(
    source: Path, target: Path, fraction: float, date: str
) -> str:
    """Mirror ``source`` in ``target``, setting the order date of a sample of facts to ``date``."""
    for name in set(INPUTS) - {"stored_facts"}:
        (target / f"{name}.parquet").symlink_to(source / f"{name}.parquet")
    facts_pdf = pd.read_parquet(source / "stored_facts.parquet")
    facts_pdf.loc[facts_pdf.sample(frac=fraction, random_state=0).index, "date_key"] = (
        parse_date(date)
    )
    facts_pdf.to_parquet(target / "stored_facts.parquet")
    return str(target)


@pytest.mark.parametrize(
    "share, date",
    [
        (0, "2021-11-15"),
        (0.1, "2021-11-15"),
        (1 / 3, "2021-11-15"),
        (1 / 3, "2020-12-01"),
    ],
)
@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_category_mean_baseline(
    spark, data_root, tmp_path, size, share, date
):
    data_dir = copy_with_order_spike(data_root / size, tmp_path, share, date)
    result_pdf = models.category_demand_forecast(spark, data_dir).toPandas()
    holdout_start = f"DATE '{result_pdf.order_month.min()}'"
    train_months_sql = (
        f"SELECT date_diff('month', min(date_key), {holdout_start}) FROM stored_facts"
    )
    category_means = connect_duckdb(data_dir).sql(
        f"""SELECT product_category, sum(order_quantity) / ({train_months_sql}) FROM ({SALES_WIDE_SQL})
            WHERE date_key < {holdout_start} GROUP BY product_category"""
    )
    baseline = dict(category_means.fetchall())
    assert Counter(result_pdf.product_category) == dict.fromkeys(baseline, 3)
    error = (result_pdf.actual_units - result_pdf.forecast_units).abs().sum()
    assert (
        error
        <= 0.8
        * (result_pdf.actual_units - result_pdf.product_category.map(baseline))
        .abs()
        .sum()
    )


def test_recommendations_exclude_past_purchases_and_beat_best_sellers(
    spark, data_dir, facts
):
    result_pdf = models.product_recommendations(spark, data_dir).toPandas()
    valid_pdf = facts.dropna(subset=["customer_key", "product_key"])
    train_purchases, holdout_purchases, recommended = (
        pdf.groupby("customer_key").product_key.agg(set).to_dict()
        for pdf in (
            valid_pdf[valid_pdf.is_training],
            valid_pdf[~valid_pdf.is_training],
            result_pdf,
        )
    )
    buyer_counts = Counter(key for keys in train_purchases.values() for key in keys)
    ranked_products = sorted(buyer_counts, key=lambda key: (-buyer_counts[key], key))
    assert Counter(result_pdf.position) == dict.fromkeys(
        range(1, 11), len(train_purchases)
    )
    assert set(result_pdf.product_key) <= set(buyer_counts)
    assert all(
        len(recommended[customer] - purchased) == 10
        for customer, purchased in train_purchases.items()
    )

    def count_hits(recommendations: dict) -> int:
        return sum(
            not keys.isdisjoint(holdout_purchases.get(customer, ()))
            for customer, keys in recommendations.items()
        )

    best_sellers = {
        customer: set(
            islice((key for key in ranked_products if key not in purchased), 10)
        )
        for customer, purchased in train_purchases.items()
    }
    assert count_hits(recommended) > count_hits(best_sellers)


def test_anomaly_scoring_flags_decimal_errors_with_few_false_positives(
    spark, data_root
):
    bronze_df, facts_df = read_inputs(
        spark, str(data_root / "sf0.01"), "raw_orders", "stored_facts"
    )
    clean_df = clean_lines(bronze_df).where("retail_price > 0")
    corrupted_df = clean_df.withColumn("retail_price", F.col("retail_price") * 100)
    clean_pdf, corrupted_pdf = (
        score_anomalies(df, facts_df).toPandas() for df in (clean_df, corrupted_df)
    )
    assert clean_pdf.is_anomaly.mean() < 0.02
    assert (
        corrupted_pdf.is_anomaly & (corrupted_pdf.most_unusual == "retail_price")
    ).mean() > 0.75
