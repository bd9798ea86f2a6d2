"""Test quality reports against hand-computed results. The malformed input is synthetic."""

import datetime

from orderlake.quality import exports, lines, loads, star
from orderlake.schema import EXPORT_HEADER
from tests.comparing import values
from tests.rows import (
    make_bronze_df,
    make_customer,
    make_customers_df,
    parse_date,
    make_df,
    make_line,
    make_clean_lines_df,
    make_product,
    make_products_df,
)

FILES_SCHEMA = "file_id long, file_name string, arrived_at date, header_line string"
LINES_SCHEMA = "line_id long, file_id long, line_text string"


def make_delivery_dfs(spark, files: dict[str, list[str | None]]):
    """Build the file catalog and lines DataFrames from files in arrival order, each header first."""
    file_rows = [
        (file_id, name, datetime.date(2025, 1, 1 + file_id), content[0])
        for file_id, (name, content) in enumerate(files.items())
    ]
    data_lines = [
        (file_id, text)
        for file_id, content in enumerate(files.values())
        for text in content[1:]
    ]
    line_rows = [(line_id, *row) for line_id, row in enumerate(data_lines)]
    return make_df(spark, FILES_SCHEMA, file_rows), make_df(
        spark, LINES_SCHEMA, line_rows
    )


def test_header_audit_assigns_first_matching_status(spark):
    files = {
        "a.CSV": [",".join(EXPORT_HEADER)],
        "b.csv": [None],
        "c.csv": [",".join(EXPORT_HEADER), "", "  ", "\t", "x", "x"],
        "d.csv": [",".join(reversed(EXPORT_HEADER))],
        "e.csv": [",".join([*EXPORT_HEADER, "Total"])],
        "f.csv": [",".join(["z", *EXPORT_HEADER[2:], "order no"])],
    }
    assert [
        row[2:]
        for row in values(exports.audit_headers(*make_delivery_dfs(spark, files)))
    ] == [
        ("ignored", 24, "", "", 0),
        ("empty", 0, ",".join(EXPORT_HEADER), "", 0),
        ("standard", 24, "", "", 3),
        ("reordered", 24, "", "", 0),
        ("different", 25, "", "", 0),
        ("different", 24, "Order No,Order Date", "z,order no", 0),
    ]


def test_only_unquoted_commas_count_as_delimiters(spark):
    data_lines = ["a,b", '"1,5",2', "1", "1", "1,2,", '"open,2', " "]
    files = {"a.csv": ["a,b", *data_lines], "b.txt": ["a,b", "1"]}
    assert values(exports.find_malformed_lines(*make_delivery_dfs(spark, files))) == [
        (0, "a.csv", "repeated_header", 2, 2, "a,b"),
        (2, "a.csv", "too_few_fields", 1, 2, "1"),
        (3, "a.csv", "too_few_fields", 1, 2, "1"),
        (4, "a.csv", "too_many_fields", 3, 2, "1,2,"),
        (5, "a.csv", "too_few_fields", 1, 2, '"open,2'),
    ]


def test_attributes_resent_lines_to_earliest_file(spark):
    files = {
        "z.csv": ["h", "1", "2"],
        "b.csv": ["h", "2", "2", "3", "4"],
        "c.csv": ["h", "1", ""],
    }
    actual = values(exports.count_resent_lines(*make_delivery_dfs(spark, files)))
    assert actual == [("b.csv", "z.csv", 2, 0.5), ("c.csv", "z.csv", 1, 1.0)]


def test_parse_failures_distinguish_missing_from_unparseable_values(spark):
    rows = [
        make_line(total=total) for total in (None, "", "  ", "n/a", "n/a", "\t", "$1")
    ]
    report_df = loads.parse_failures(make_bronze_df(spark, *rows, make_line(load_id=2)))
    assert report_df.count() == 2 * 12
    total_column_stats = values(report_df.filter("column_name = 'total'"))
    assert total_column_stats == [
        (1, "total", 7, 3, 3, "\t"),
        (2, "total", 1, 0, 0, None),
    ]


def test_column_profile_uses_code_points_and_counts_placeholders_as_values(spark):
    cities = [None, " NaN ", "", "\tNA", "ﬁ", "😀" * 6, "😀" * 6]
    profile_df = lines.profile_columns(
        make_bronze_df(spark, *(make_line(city=c, state=None) for c in cities))
    )
    assert values(profile_df.filter("column_name IN ('city', 'state')")) == [
        ("city", 7, 1, 2, 5, "", "😀" * 6, 6),
        ("state", 7, 7, 0, 0, None, None, None),
    ]


def test_rows_dated_before_load_start_date_are_late_arrivals(spark):
    later_timestamp = datetime.datetime(2024, 1, 20)
    dates = ["10-01-2024", "09-01-2024", "31-12-2023", "2023-12-31"]
    rows = [make_line(order_date=date) for date in dates]
    rows += [
        make_line(order_date="09-01-2024", received_at=later_timestamp, total=None),
        make_line(received_at=later_timestamp),
    ]
    assert values(loads.find_late_arrivals(make_bronze_df(spark, *rows))) == [
        (1, parse_date("2023-12-01"), 1, 10.0, 10),
        (1, parse_date("2024-01-01"), 2, 6.0, 11),
    ]


def test_fanout_multiplies_when_both_dimensions_change_on_same_day(spark):
    validity_periods = [("2020-01-01", "2024-01-10"), ("2024-01-10", None)]
    customers_df = make_customers_df(
        spark, *(make_customer("Ann", *period) for period in validity_periods)
    )
    products_df = make_products_df(
        spark, *(make_product("Pen", *period) for period in validity_periods)
    )
    rows = [
        make_line(),
        make_line(customer_name="Nobody", total="1"),
        make_line(customer_name="Nobody", product_name="Nothing"),
        make_line(order_date="11-01-2024"),
    ]
    fanout_df = star.measure_version_fanout(
        make_clean_lines_df(spark, *rows), customers_df, products_df
    )
    assert values(fanout_df) == [(parse_date("2024-01-10"), 3, 2, 4, 31.0)]


def test_empty_input_produces_no_findings(spark):
    delivery_dfs = make_delivery_dfs(spark, {})
    bronze_df = make_bronze_df(spark)
    report_dfs = [
        exports.audit_headers(*delivery_dfs),
        exports.find_malformed_lines(*delivery_dfs),
        exports.count_resent_lines(*delivery_dfs),
        loads.parse_failures(bronze_df),
        loads.find_late_arrivals(bronze_df),
        star.measure_version_fanout(
            make_clean_lines_df(spark),
            make_customers_df(spark),
            make_products_df(spark),
        ),
    ]
    assert [report_df.collect() for report_df in report_dfs] == [[]] * len(report_dfs)
    assert values(lines.profile_columns(bronze_df), "row_count") == [0] * 24
