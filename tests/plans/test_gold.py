from orderlake.marts.sales import daily_sales
from orderlake.plans.gold import MART_NAMES, refresh_changed_partitions, run_gold
from tests.comparing import values
from tests.rows import (
    make_customers_df,
    parse_date,
    make_fact,
    make_facts_df,
    make_products_df,
)

JANUARY, FEBRUARY, MARCH = (parse_date(f"2022-0{month}-01") for month in (1, 2, 3))


def test_every_mart_can_be_published(spark, warehouse):
    rows = [
        make_fact(
            order_no=f"{year}-1", product_key=key, date_key=parse_date(f"{year}-01-10")
        )
        for year in range(2018, 2023)
        for key in ("ink", "pen")
    ]
    rows.append(make_fact(customer_key="bo", order_quantity=-1))
    warehouse.adopt_dimensions(make_customers_df(spark), make_products_df(spark))
    warehouse.fact_sales.overwrite(make_facts_df(spark, *rows), "processing_date")
    run_gold(warehouse)
    assert warehouse.marts() == {}

    run_gold(warehouse, MART_NAMES)
    populated_marts = [
        name for name, mart in warehouse.marts().items() if not mart.read().isEmpty()
    ]
    assert populated_marts == sorted(MART_NAMES)


def test_gold_is_skipped_without_facts(warehouse, caplog):
    run_gold(warehouse, MART_NAMES)
    assert warehouse.marts() == {} and "gold is skipped" in caplog.text


def test_refresh_rebuilds_only_partitions_with_changed_facts(spark, warehouse, table):
    fact_table = warehouse.fact_sales
    initial_facts = make_facts_df(
        spark, *(make_fact(date_key=month) for month in (JANUARY, FEBRUARY, MARCH))
    )
    fact_table.overwrite(initial_facts, "processing_date")
    assert refresh_changed_partitions(table, fact_table, daily_sales) == {
        JANUARY,
        FEBRUARY,
        MARCH,
    }
    assert refresh_changed_partitions(table, fact_table, daily_sales) == set()

    corrected_facts = make_facts_df(spark, make_fact(date_key=FEBRUARY, total=99.0))
    fact_table.replace_partitions(corrected_facts, "processing_date", including=[MARCH])
    assert refresh_changed_partitions(table, fact_table, daily_sales) == {
        FEBRUARY,
        MARCH,
    }
    assert values(table.read(), "date_key", "revenue") == [
        (JANUARY, 10.0),
        (FEBRUARY, 99.0),
    ]
