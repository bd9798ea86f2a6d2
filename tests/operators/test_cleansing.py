"""Test casting, deduplication, validation and missing-value filling on synthetic corrupted data."""

import pytest

from orderlake.functions.parsing import parse_money
from orderlake.operators import cleansing
from orderlake.operators.cleansing import (
    InstrumentedCleansing,
    RowCounts,
    CleansingRules,
)
from orderlake.operators.recovery import recover_rejected_lines
from tests.comparing import values
from tests.rows import (
    make_bronze_df,
    parse_date,
    make_df,
    make_line,
    make_clean_lines_df,
)


def test_deduplicates_across_loads_and_formats(spark):
    duplicates = [
        make_line(),
        make_line(load_id=2),
        make_line(total="10"),
        make_line(order_quantity="2.0"),
    ]
    assert make_clean_lines_df(spark, *duplicates).count() == 1


def test_deduplicates_zero_and_negative_zero(spark):
    assert (
        make_clean_lines_df(
            spark, make_line(shipping_cost="$0.00"), make_line(shipping_cost="-$0.00")
        ).count()
        == 1
    )


def test_deduplicates_before_filling_missing_values(spark):
    lines_df = make_clean_lines_df(
        spark,
        make_line(city=None),
        make_line(city="NA"),
        make_line(city="Unknown"),
        make_line(city=None),
    )
    assert values(lines_df, "city") == ["Unknown"] * 3


def test_rejection_reason_is_first_failing_check(spark):
    bronze_df = make_bronze_df(
        spark,
        make_line(city="a", order_no=None, total="x"),
        make_line(city="b", order_no=""),
        make_line(city="c", order_no="__HIVE_DEFAULT_PARTITION__"),
        make_line(city="d", total="($5.00)", order_total=None),
        make_line(city="e", order_total="", order_quantity="x"),
        make_line(city="f", order_quantity="1,000", order_date="soon"),
        make_line(city="g", order_date="2024-01-10"),
        make_line(city="passes", order_no=" ", ship_date="soon", cost_price="x"),
    )
    assert dict(values(cleansing.rejected_lines(bronze_df), "city", "reason")) == {
        **dict.fromkeys("abc", "order_no"),
        "d": "total",
        "e": "order_total",
        "f": "order_quantity",
        "g": "order_date",
    }
    assert values(cleansing.clean_lines(bronze_df), "city") == ["passes"]


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        (
            [
                make_line(),
                make_line(),
                make_line(total="x"),
                make_line(total="y"),
                make_line(city="NA"),
            ],
            (5, 2, 1, 2),
        ),
        ([make_line(total=None)], (1, 0, 1, 0)),
        ([make_line()], (1, 0, 0, 1)),
        ([], (0, 0, 0, 0)),
    ],
    ids=["mixed", "all rejected", "all kept", "no rows"],
)
def test_row_counts_reconcile(spark, caplog, rows, counts):
    instrumented = InstrumentedCleansing(make_bronze_df(spark, *rows))
    assert values(instrumented.clean) == values(make_clean_lines_df(spark, *rows))
    assert instrumented.report("Batch") == RowCounts(*counts)
    assert ("rejected" in caplog.text) == bool(counts[2])


def test_passing_lines_preserves_duplicates(spark):
    bronze_df = make_bronze_df(
        spark, make_line(), make_line(load_id=2), make_line(total=None, load_id=3)
    )
    assert values(cleansing.passing_lines(bronze_df), "load_id") == [1, 2]


def test_custom_rules_leave_unlisted_columns_unchanged(spark):
    rules = CleansingRules({"fee": parse_money}, "ticket", ("0",), ("fee",), ("desk",))
    rows = [
        ("1", "$2", "", ""),
        ("1", "2.0", "", ""),
        ("0", "$2", "a", ""),
        ("2", "?", "a", ""),
    ]
    bronze_df = make_df(
        spark, "ticket string, fee string, desk string, note string", rows
    )
    assert values(cleansing.clean_lines(bronze_df, rules)) == [
        ("1", 2.0, "Unknown", "")
    ]


def test_colliding_column_names_get_numeric_suffix(spark, caplog):
    df = spark.sql("SELECT 1, 2, 3").toDF(
        "Discount %", "Discount Percent", "Rep `Note` v1.2"
    )
    expected = ["discount_percent", "discount_percent_2", "rep_`note`_v1.2"]
    assert cleansing.standardize_columns(df).columns == expected
    assert "collides" in caplog.text


def test_recovers_rejected_lines_only_when_unambiguous(spark):
    bronze_df = make_bronze_df(
        spark,
        make_line(order_no="amounts", order_total="#VALUE!", total=None),
        make_line(order_no="date", order_date="10/1/2024"),
        make_line(order_no="units", order_quantity="two"),
        make_line(order_no="not rejected"),
        make_line(order_no="no century", order_date="10-01-24"),
        make_line(order_no="no whole units", order_quantity=None, sub_total="$11.00"),
        make_line(order_no=None, total=None),
    )
    recovered_df = recover_rejected_lines(bronze_df)
    assert values(recovered_df, "order_no", "repaired_columns") == [
        ("amounts", "total,order_total"),
        ("date", "order_date"),
        ("units", "order_quantity"),
    ]
    assert set(values(recovered_df, "order_date", "order_quantity", "total")) == {
        (parse_date("2024-01-10"), 2, 10.0)
    }
