"""Test models on small datasets with known patterns, insufficient history and edge cases."""

import datetime
import math
import random

import pytest

from orderlake.models.anomalies import score_anomalies
from orderlake.models.categories import predict_categories
from orderlake.models.demand import forecast_demand
from orderlake.models.lapse import score_lapse
from orderlake.models.recommendations import recommend_products
from orderlake.models.segments import segment_customers
from orderlake.models.ship_days import predict_ship_days
from orderlake.queries import models
from tests.comparing import assert_same_rows, values
from tests.rows import (
    parse_date,
    make_fact,
    make_facts_df,
    make_df,
    key_of,
    make_line,
    make_clean_lines_df,
    make_product,
    make_products_df,
)

LATEST_DATE = parse_date("2022-12-31")

OUTPUT_RANGES = {
    models.customer_segments: ("segment", 4),
    models.customer_lapse_scores: ("lapse_score", 1),
    models.ship_days_prediction: ("predicted_days", math.inf),
    models.category_demand_forecast: ("forecast_units", math.inf),
    models.order_line_anomaly_scores: ("anomaly_score", math.inf),
}


def days_ago(days: int) -> datetime.date:
    return LATEST_DATE - datetime.timedelta(days=days)


@pytest.mark.parametrize("query", OUTPUT_RANGES, ids=lambda query: query.__name__)
def test_edge_case_outputs_are_finite_and_in_range(spark, odd_dir, query):
    column, upper_bound = OUTPUT_RANGES[query]
    outputs = values(query(spark, odd_dir), column)
    assert outputs and all(
        math.isfinite(value) and 0 <= value <= upper_bound for value in outputs
    )


def test_equal_features_share_a_segment_with_fewer_customers_than_clusters(spark):
    totals = [-5.0, 0.0, 900.0, 900.0]
    rows = [
        make_fact(customer_key=str(i), total=total) for i, total in enumerate(totals)
    ]
    segments = values(
        segment_customers(make_facts_df(spark, *rows)), "customer_key", "segment"
    )
    a, b, c, d = dict(segments).values()
    assert a == b != c == d
    assert values(segment_customers(make_facts_df(spark, *rows[:2])), "segment") == [
        0,
        0,
    ]


def test_orders_after_the_cutoff_do_not_change_lapse_scores(spark):
    rng = random.Random(0)
    history_rows = [
        make_fact(
            customer_key=str(rng.randrange(30)),
            date_key=days_ago(rng.randrange(180, 900)),
        )
        for _ in range(100)
    ]
    first_df, second_df = (
        score_lapse(
            make_facts_df(
                spark, *history_rows, make_fact(customer_key=key, date_key=LATEST_DATE)
            )
        )
        for key in "12"
    )
    assert values(first_df.filter("NOT lapsed"), "customer_key") == ["1"]
    assert_same_rows(
        first_df.drop("lapsed").collect(), second_df.drop("lapsed").collect()
    )


def test_lapse_scoring_handles_insufficient_training_history(spark):
    facts_df = make_facts_df(
        spark,
        make_fact(date_key=days_ago(200)),
        make_fact(customer_key=None, date_key=LATEST_DATE),
    )
    ((_, lapsed, score),) = values(score_lapse(facts_df))
    assert lapsed and 0 < score < 1


def test_predicts_category_from_product_name_tokens(spark):
    products_df = make_products_df(
        spark,
        make_product("Oak Desk AB-1", "2020-01-01", product_category="Furniture"),
        make_product("Red Pen AB-2", "2020-01-01"),
        make_product("Blue Pen CD-3", "2020-01-01"),
        make_product(
            "Pine Desk", "2020-01-01", "2021-01-01", product_category="no longer valid"
        ),
        make_product("Pine Desk", "2021-01-01", product_category="Unknown"),
    )
    expected = {
        " PINE DESK ": "Furniture",
        "Green Pen AB-1": "Stationery",
        "42": "Stationery",
    }
    names_df = make_df(spark, "product_name string", [[name] for name in expected])
    assert dict(values(predict_categories(names_df, products_df))) == expected
    assert dict(
        values(predict_categories(names_df, make_products_df(spark)))
    ) == dict.fromkeys(expected)


def test_predicts_ship_days_per_mode_and_handles_unseen_modes(spark):
    def make_shipment(mode: str, age_days: int, days: int) -> dict:
        return make_fact(
            ship_mode=mode,
            date_key=days_ago(age_days),
            ship_date=days_ago(age_days - days),
        )

    holdout_rows = [make_shipment(mode, 0, 99) for mode in ("Air", "Drone", "Sea")]
    typical_rows = [make_shipment("Air", 182, 1), make_shipment("Sea", 182, 9)]
    outlier = make_shipment("Air", 182, 3650)
    facts_df = make_facts_df(spark, *typical_rows * 29, outlier, *holdout_rows)
    predicted = dict(values(predict_ship_days(facts_df), "ship_mode", "predicted_days"))
    # The outlier, one of 30 Air training rows, is clipped to 10 days.
    assert predicted == pytest.approx({"Air": 1.3, "Drone": 5.15, "Sea": 9}, abs=0.1)
    assert (
        values(predict_ship_days(make_facts_df(spark, *holdout_rows)), "predicted_days")
        == [None] * 3
    )


@pytest.mark.parametrize("freak_month", [10, 14, 22])
def test_forecast_preserves_seasonality_and_trend_despite_outlier_month(
    spark, freak_month
):
    rows = [
        make_fact(
            date_key=datetime.date(2020 + year, month, 5),
            order_quantity=month * 2**year,
        )
        for year in range(3)
        for month in range(1, 13)
    ]
    rows[freak_month]["order_quantity"] = 5000
    holdout_rows = [row | {"order_quantity": 1} for row in rows[-3:]]
    backtest_df = forecast_demand(
        make_facts_df(spark, *rows[:-3], *holdout_rows), make_products_df(spark)
    )
    assert values(backtest_df, "forecast_units") == pytest.approx([40, 44, 48])
    assert values(backtest_df, "actual_units") == [1, 1, 1]

    forecast_df = forecast_demand(
        make_facts_df(spark, *rows), make_products_df(spark), 1, holdout_months=0
    )
    assert values(forecast_df) == [
        ("Unknown", parse_date("2023-01-01"), None, pytest.approx(8))
    ]


def test_recommendations_use_similar_customers_and_cover_unpurchased_products(
    spark, either_join
):
    purchases = {
        "a": "xy",
        "b": "xy",
        "c": "x",
        "d": "pq",
        "e": "pq",
        "everything": "pqxy",
    }
    rows = [
        make_fact(customer_key=customer, product_key=key, date_key=days_ago(180))
        for customer, keys in purchases.items()
        for key in keys
    ]
    holdout_row = make_fact(customer_key="c", product_key="z", date_key=LATEST_DATE)
    recommended = dict.fromkeys(purchases, "")
    for customer, _, key in values(
        recommend_products(make_facts_df(spark, *rows, holdout_row))
    ):
        recommended[customer] += key
    assert recommended["c"][0] == "y"
    assert all(
        sorted(recommended[customer] + keys) == list("pqxy")
        for customer, keys in purchases.items()
    )


def test_price_anomalies_are_scored_per_product(spark):
    history_rows = [
        make_fact(
            product_key=key_of(name), retail_price=price, date_key=days_ago(age_days)
        )
        for name, price in (("Pen", 5.0), ("Desk", 500.0))
        for age_days in range(20)
    ]
    lines_df = make_clean_lines_df(
        spark,
        make_line(order_no="usual"),
        make_line(order_no="dear desk", product_name="Desk", retail_price="500"),
        make_line(order_no="dear pen", retail_price="500"),
        make_line(order_no="no price", retail_price=None),
    )
    anomalies_df = score_anomalies(
        lines_df, make_facts_df(spark, *history_rows)
    ).filter("is_anomaly")
    assert values(anomalies_df, "order_no", "most_unusual") == [
        ("dear pen", "retail_price")
    ]
    assert (
        values(score_anomalies(lines_df, make_facts_df(spark)), "anomaly_score")
        == [0] * 4
    )
