from orderlake.operators import history
from orderlake.operators.dates import date_dimension
from orderlake.quality.star import validity_faults
from orderlake.schema import CUSTOMERS, PRODUCTS
from orderlake.sources.inputs import read_versions
from tests.comparing import assert_df_rows_equal, values
from tests.rows import (
    make_customer,
    make_customers_df,
    parse_date,
    make_line,
    make_clean_lines_df,
    make_product,
    make_products_df,
)


def test_full_history_creates_new_version_when_values_revert(spark):
    observations = [("01", "a"), ("02", "a"), ("03", "c"), ("03", "b"), ("04", "a")]
    lines_df = make_clean_lines_df(
        spark,
        *(
            make_line(order_date=f"{day}-01-2024", city=city)
            for day, city in observations
        ),
    )
    assert_df_rows_equal(
        history.build_full_history(lines_df, CUSTOMERS),
        make_customer("Ann", "2024-01-01", "2024-01-03", city="a"),
        make_customer("Ann", "2024-01-03", "2024-01-04", city="b"),
        make_customer("Ann", "2024-01-04", city="a"),
    )


def test_backfill_inserts_late_arriving_change_at_effective_date(spark):
    stored_df = make_products_df(
        spark,
        make_product("Pen", "2020-01-01", "2022-01-01"),
        make_product("Pen", "2022-01-01", product_container="Crate"),
        make_product("Pen", "2021-06-01", "2021-06-01", product_container="never held"),
    )
    lines_df = make_clean_lines_df(
        spark, make_line(order_date="01-01-2021", product_container="Sleeve")
    )
    assert_df_rows_equal(
        history.backfill_history(stored_df, lines_df, PRODUCTS),
        make_product("Pen", "2020-01-01", "2021-01-01"),
        make_product("Pen", "2021-01-01", "2022-01-01", product_container="Sleeve"),
        make_product("Pen", "2022-01-01", product_container="Crate"),
    )


def test_repair_merges_redundant_versions_without_reopening_closed_member(spark):
    stored_df = make_customers_df(
        spark,
        make_customer("Ann", "2020-01-01", "2020-06-01", city="a"),
        make_customer("Ann", "2021-01-01", city=None),
        make_customer("Ann", "2022-01-01", "2023-01-01", city=None),
        make_customer("Ann", "2024-01-01", "2019-01-01", city="inverted"),
    )
    assert_df_rows_equal(
        history.repair_history(stored_df, CUSTOMERS),
        make_customer("Ann", "2020-01-01", "2021-01-01", city="a"),
        make_customer("Ann", "2021-01-01", "2023-01-01", city=None),
    )


def test_repair_passes_validity_audit_and_is_idempotent(spark, odd_dir):
    stored_df = read_versions(spark, odd_dir, CUSTOMERS)
    repaired_df = history.repair_history(stored_df, CUSTOMERS)
    is_invalid = (
        "inverted + zero_length + overlap_count + gap_count > 0 OR open_versions > 1"
    )
    assert not validity_faults(stored_df, CUSTOMERS).filter(is_invalid).isEmpty()
    assert validity_faults(repaired_df, CUSTOMERS).filter(is_invalid).isEmpty()
    assert values(history.repair_history(repaired_df, CUSTOMERS)) == values(repaired_df)


def test_price_history_uses_daily_max_price(spark):
    observations = [
        ("01", "5"),
        ("02", "4"),
        ("02", "5"),
        ("03", None),
        ("05", "6"),
        ("09", "5"),
    ]
    rows = [
        make_line(order_date=f"{day}-01-2024", retail_price=price)
        for day, price in observations
    ]
    assert values(
        history.build_price_history(
            make_clean_lines_df(spark, *rows, make_line(product_name="NA"))
        )
    ) == [
        ("Pen", parse_date("2024-01-01"), parse_date("2024-01-05"), 5.0, None, 2),
        ("Pen", parse_date("2024-01-05"), parse_date("2024-01-09"), 6.0, 5.0, 1),
        ("Pen", parse_date("2024-01-09"), None, 5.0, 6.0, 1),
    ]


def test_date_dimension_contains_only_observed_dates(spark):
    lines_df = make_clean_lines_df(
        spark, make_line(), make_line(order_no="2"), make_line(order_date="31-12-2100")
    )
    assert values(date_dimension(lines_df)) == [
        (parse_date("2024-01-10"), 2024, 1, 10, 1, "Wed", "January"),
        (parse_date("2100-12-31"), 2100, 12, 31, 4, "Fri", "December"),
    ]
