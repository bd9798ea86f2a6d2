"""Test marts against hand-computed results for ties, nulls, version boundaries and empty input."""

import pytest

from orderlake.marts import customers, fulfilment, products, sales
from tests.comparing import values
from tests.rows import (
    make_customer,
    make_customers_df,
    parse_date,
    make_fact,
    make_facts_df,
    key_of,
    make_product,
    make_products_df,
)

ANN, BO, PEN = map(key_of, ("Ann", "Bo", "Pen"))
EVE = parse_date("2022-05-31")
CHANGE_DAY = parse_date("2022-06-01")


@pytest.fixture
def people(spark):
    """Customers: on CHANGE_DAY, Ann moves and changes type, and Bo's two tied versions expire."""
    return make_customers_df(
        spark,
        make_customer("Ann", "2020-01-01", "2022-06-01"),
        make_customer(
            "Ann", "2022-06-01", city="Sudby", state="SB", customer_type="Firm"
        ),
        make_customer("Bo", "2020-01-01", "2022-06-01", city=None),
        make_customer("Bo", "2020-01-01", "2022-06-01"),
    )


@pytest.fixture
def goods(spark):
    """Products: a newer version of Pen overlaps the open version on CHANGE_DAY only."""
    newer = make_product("Pen", "2022-06-01", "2022-06-02", product_category="Gifts")
    return make_products_df(spark, make_product("Pen", "2020-01-01"), newer, newer)


def test_sales_wide_joins_one_version_per_fact(spark, people, goods):
    rows = [make_fact(customer_key=ANN, product_key=PEN, date_key=CHANGE_DAY)] * 2 + [
        make_fact(customer_key=BO, product_key=None, date_key=EVE, cost_price=None),
        make_fact(
            customer_key=BO,
            product_key=PEN,
            date_key=parse_date("2022-06-02"),
            cost_price=4.506,
        ),
    ]
    wide_df = sales.sales_wide(make_facts_df(spark, *rows), people, goods)
    assert values(wide_df, "customer_name", "city", "product_category", "profit") == [
        ("Ann", "Sudby", "Gifts", 3.0),
        ("Ann", "Sudby", "Gifts", 3.0),
        ("Bo", "Unknown", "Unknown", None),
        ("Unknown", "Unknown", "Stationery", -0.01),
    ]


def test_region_rollup_counts_relocated_customer_once_in_grand_total(spark, people):
    rows = [
        make_fact(customer_key=ANN, date_key=date) for date in (EVE, EVE, CHANGE_DAY)
    ]
    assert values(
        sales.region_rollup(
            make_facts_df(spark, *rows, make_fact(customer_key=None)), people
        )
    ) == [
        ("all", None, None, None, 4, 1, 40.0),
        ("city", 2022, "NB", "Norby", 2, 1, 20.0),
        ("city", 2022, "SB", "Sudby", 1, 1, 10.0),
        ("city", 2022, "Unknown", "Unknown", 1, 0, 10.0),
        ("state", 2022, "NB", None, 2, 1, 20.0),
        ("state", 2022, "SB", None, 1, 1, 10.0),
        ("state", 2022, "Unknown", None, 1, 0, 10.0),
        ("year", 2022, None, None, 4, 1, 40.0),
    ]


def test_managers_with_equal_rounded_revenue_share_a_rank(spark):
    rows = [
        make_fact(account_manager="Kim", order_no="1-1", total=0.1),
        make_fact(
            account_manager="Kim", order_no="1-2-3", total=0.2, customer_key=None
        ),
        make_fact(account_manager="Lou", total=0.301, discount_amount=None),
        make_fact(account_manager="Unknown", total=-5.0, customer_key=None),
    ]
    assert values(sales.manager_scorecard(make_facts_df(spark, *rows))) == [
        (2022, 1, "Kim", 1, 1, 0.3, 2.0, 1),
        (2022, 1, "Lou", 1, 1, 0.3, 0.0, 1),
        (2022, 1, "Unknown", 1, 0, -5.0, 1.0, 3),
    ]


def test_lead_time_percentiles_are_discrete_and_exclude_invalid_dates(spark):
    ship_dates = [parse_date(f"2022-01-{10 + days:02}") for days in (-1, 0, 1, 4, 15)]
    rows = [make_fact(ship_date=date) for date in [*ship_dates, None]]
    rows.append(make_fact(ship_mode="Sea", ship_date=None))
    assert values(fulfilment.shipping_lead_times(make_facts_df(spark, *rows))) == [
        ("Post", "Normal", 6, 1, 1, 5.0, 1, 15),
        ("Sea", "Normal", 1, 1, 0, None, None, None),
    ]


def test_returns_match_latest_purchase_and_flag_excess_quantity(spark):
    rows = [
        make_fact(date_key=EVE, order_quantity=2),
        make_fact(date_key=EVE, order_quantity=-2, total=-10.0),
        make_fact(date_key=CHANGE_DAY, order_quantity=-1, total=-5.0),
        make_fact(date_key=EVE, order_quantity=-1, total=-5.0, customer_key="bo"),
        make_fact(order_quantity=-1, product_key=None),
    ]
    assert values(fulfilment.returns_with_purchases(make_facts_df(spark, *rows))) == [
        ("ann", "pen", EVE, 2, 10.0, EVE, False),
        ("ann", "pen", CHANGE_DAY, 1, 5.0, EVE, True),
        ("bo", "pen", EVE, 1, 5.0, None, True),
    ]


def test_top_customers_ranks_per_state_and_breaks_ties_by_key(spark, people):
    rows = [
        make_fact(customer_key=key) for key in [*"kjihgfedcba", "k", None, None, None]
    ]
    rows += [make_fact(customer_key=ANN, date_key=date) for date in (EVE, CHANGE_DAY)]
    top_rows = values(customers.top_customers(make_facts_df(spark, *rows), people))
    assert top_rows[:2] == [(2022, state, 1, ANN, 10.0, 1) for state in ("NB", "SB")]
    assert [row[2:4] for row in top_rows[2:]] == list(enumerate("kabcdefghi", start=1))


def test_revenue_is_restated_under_current_customer_type_or_unknown(spark, people):
    rows = [make_fact(customer_key=key, date_key=EVE) for key in (ANN, ANN, BO, None)]
    rows.append(make_fact(customer_key=ANN, date_key=CHANGE_DAY))
    assert values(
        customers.revenue_as_was_and_as_is(make_facts_df(spark, *rows), people)
    ) == [
        (2022, "Firm", "Firm", 1, 1, 10.0),
        (2022, "Household", "Firm", 2, 1, 20.0),
        (2022, "Household", "Unknown", 1, 1, 10.0),
        (2022, "Unknown", "Unknown", 1, 0, 10.0),
    ]


def test_cohort_retention_uses_calendar_months(spark):
    orders = [
        ("a", EVE),
        ("a", EVE),
        ("a", CHANGE_DAY),
        ("b", parse_date("2022-05-01")),
        (None, EVE),
    ]
    rows = [make_fact(customer_key=key, date_key=date) for key, date in orders]
    assert values(customers.cohort_retention(make_facts_df(spark, *rows))) == [
        (parse_date("2022-05-01"), 0, 2, 2, 1.0, 30.0),
        (parse_date("2022-05-01"), 1, 2, 1, 0.5, 10.0),
    ]


def test_yoy_growth_requires_positive_prior_year_revenue(spark, goods):
    totals = {2020: -4.0, 2021: 8.0, 2022: 10.0, 2024: 1.0}
    rows = [
        make_fact(
            product_key=PEN,
            date_key=parse_date(f"{year}-01-31"),
            total=total,
            cost_price=None,
        )
        for year, total in totals.items()
    ]
    monthly_df = products.monthly_category_revenue(make_facts_df(spark, *rows), goods)
    assert [row[4:] for row in values(monthly_df)] == [
        (-4.0, None, None, None),
        (8.0, None, -4.0, None),
        (10.0, None, 8.0, 0.25),
        (1.0, None, None, None),
    ]


def test_margin_requires_discount_cost_and_positive_sales(spark, goods):
    rows = [
        make_fact(discount_percent=0.07, order_total=6.0),
        make_fact(discount_percent=0.070004, order_total=4.0),
        make_fact(discount_percent=0.0, order_total=0.0),
        make_fact(discount_percent=None),
        make_fact(cost_price=None),
    ]
    assert values(products.discount_margin(make_facts_df(spark, *rows), goods)) == [
        ("Unknown", 0, 1, 1, 0.0, -6.0, None),
        ("Unknown", 700, 2, 1, 10.0, -2.0, -0.2),
    ]


def test_empty_facts_produce_empty_marts(spark, people, goods):
    empty_df = make_facts_df(spark)
    marts = [
        sales.sales_wide(empty_df, people, goods),
        sales.region_rollup(empty_df, people),
        sales.manager_scorecard(empty_df),
        fulfilment.shipping_lead_times(empty_df),
        fulfilment.returns_with_purchases(empty_df),
        customers.top_customers(empty_df, people),
        customers.revenue_as_was_and_as_is(empty_df, people),
        customers.cohort_retention(empty_df),
        products.monthly_category_revenue(empty_df, goods),
        products.discount_margin(empty_df, goods),
    ]
    assert [mart.collect() for mart in marts] == [[]] * len(marts)
