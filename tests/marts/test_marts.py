"""Test mart boundary conditions against hand-calculated results."""

import pytest

from orderlake.marts import customers, fulfilment, products, sales
from tests.comparing import values
from tests.rows import parse_date, make_fact, make_facts_df, make_products_df


def january_date(day: int):
    return parse_date(f"2022-01-{day:02}")


def test_revenue_trend_fills_missing_days_and_resets_ytd_each_year(spark):
    rows = [
        make_fact(date_key=parse_date("2021-12-31"), total=6.0),
        make_fact(date_key=january_date(2), total=3.0),
    ]
    assert values(sales.daily_revenue_trend(make_facts_df(spark, *rows))) == [
        (parse_date("2021-12-31"), 6.0, 6.0, 6.0),
        (january_date(1), 0.0, 3.0, 0.0),
        (january_date(2), 3.0, 3.0, 3.0),
    ]


def test_backlog_age_is_measured_from_oldest_open_line(spark):
    intervals = [(1, 3), (2, 5), (2, 3), (7, 8), (6, 6), (9, 8)]
    rows = [
        make_fact(date_key=january_date(start), ship_date=january_date(end))
        for start, end in intervals
    ]
    backlog_df = fulfilment.open_order_backlog(
        make_facts_df(spark, *rows, make_fact(ship_date=None))
    )
    assert values(backlog_df, "snapshot_date", "open_lines", "oldest_days") == [
        (january_date(1), 1, 0),
        (january_date(2), 3, 1),
        (january_date(3), 1, 1),
        (january_date(4), 1, 2),
        (january_date(7), 1, 0),
    ]


def test_abc_classes_end_exactly_at_cumulative_share_thresholds(spark):
    revenue = {"a": 80.0, "b": 15.0, "c": 2.5, "d": 2.5, "returned": -9.0, None: 50.0}
    facts_df = make_facts_df(
        spark,
        *(make_fact(product_key=key, total=total) for key, total in revenue.items()),
    )
    classes = values(
        products.product_abc(facts_df), "position", "product_key", "abc_class"
    )
    assert classes == [(1, "a", "A"), (2, "b", "B"), (3, "c", "C"), (4, "d", "C")]


def test_tied_customers_get_equal_rfm_scores(spark):
    totals = [1.0, 2.0, 2.0, 2.0, 3.0]
    rows = [
        make_fact(customer_key=str(i), total=total) for i, total in enumerate(totals)
    ]
    scores_df = customers.customer_rfm(make_facts_df(spark, *rows))
    assert values(scores_df, "revenue_score") == [1, 2, 2, 2, 5]
    assert set(values(scores_df, "recency_score", "frequency_score")) == {(1, 1)}


def test_sales_bridge_reconciles_prior_year_to_current_year(spark):
    order_lines = [
        (2021, "pen", 10, 50),
        (2022, "pen", 12, 72),
        (2021, "ink", 1, 7),
        (2022, "pad", 1, 3),
    ]
    rows = [
        make_fact(
            date_key=parse_date(f"{year}-06-01"),
            product_key=key,
            order_quantity=quantity,
            order_total=net_sales,
        )
        for year, key, quantity, net_sales in order_lines
    ]
    (bridge,) = products.sales_bridge(
        make_facts_df(spark, *rows), make_products_df(spark)
    ).collect()
    assert bridge == (2022, "Unknown", 57, 10, 12, 3, -7, 75)
    assert sum(bridge[2:-1]) == pytest.approx(bridge.sales)
