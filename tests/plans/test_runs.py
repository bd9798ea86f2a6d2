from functools import partial

import pytest

from orderlake.plans.runs import extend_warehouse, refresh_warehouse
from orderlake.quality.tables import count_table_changes
from orderlake.schema import EXPORT_HEADER
from tests.comparing import assert_df_rows_equal, values
from tests.rows import (
    format_csv_line,
    make_customer,
    parse_date,
    list_file_names,
    make_line,
    write_export,
)
from tests.stopping import stopped_before

OTHER_LINE = make_line(order_no="200-1", customer_name="Bo", order_date="10-03-2024")


@pytest.fixture
def refresh(spark, drop, archive, warehouse):
    return partial(refresh_warehouse, spark, str(drop), str(archive), warehouse.folder)


@pytest.fixture
def extend(spark, drop, archive, warehouse):
    return partial(extend_warehouse, spark, str(drop), str(archive), warehouse.folder)


def test_skips_all_stages_without_input(refresh, extend, warehouse, caplog):
    refresh()
    extend()
    assert not any(table.exists() for table in warehouse.star.values())
    assert (
        caplog.text.count("bronze is skipped")
        == caplog.text.count("silver is skipped")
        == 2
    )


def test_refresh_without_new_files_rewrites_dates_and_facts_with_same_rows(
    refresh, drop, warehouse
):
    write_export(drop / "a.csv", make_line(), make_line(), OTHER_LINE)
    refresh()
    files_before = {name: table.files() for name, table in warehouse.star.items()}
    changes = count_table_changes(
        refresh, {"bronze": warehouse.bronze} | warehouse.star
    )
    row_counts = {
        "bronze": 3,
        "dim_customers": 2,
        "dim_date": 2,
        "dim_products": 1,
        "fact_sales": 2,
    }
    assert values(changes) == [
        (name, count, count, 0) for name, count in row_counts.items()
    ]
    rewritten_tables = [
        name
        for name, table in warehouse.star.items()
        if table.files() != files_before[name]
    ]
    assert rewritten_tables == ["dim_date", "fact_sales"]


def test_any_layout_refresh_uses_run_date_for_files_without_date_column(
    refresh, drop, warehouse
):
    write_export(drop / "a.csv", make_line(), header=EXPORT_HEADER[::-1])
    write_export(drop / "b.csv", make_line(), header=("Order No", "Total"))
    extra_column_lines = [
        f"{format_csv_line(make_line())},{load_id},7" for load_id in "xyy"
    ]
    write_export(
        drop / "c.csv", *extra_column_lines, header=(*EXPORT_HEADER, "Load Id", "TOTAL")
    )
    refresh(any_layout=True, run_date=parse_date("2025-07-01"))

    assert values(warehouse.bronze.read(), "processing_date") == [None] * 4 + [
        parse_date("2025-07-01")
    ]
    assert (
        values(warehouse.fact_sales.read(), "total") == [10.0] * 3
        and list_file_names(drop) == []
    )


def test_refresh_with_new_files_replaces_all_data_after_repeated_failures(
    refresh, drop, archive, warehouse
):
    write_export(drop / "a.csv", make_line())
    refresh(marts=["order_headers"])
    write_export(drop / "b.csv", OTHER_LINE)
    failure_paths = (
        warehouse.dim_products.replaced_path,
        str(archive),
        warehouse.fact_sales.next_path,
    )
    for path in failure_paths:
        with stopped_before(path):
            refresh()
    refresh()

    assert_df_rows_equal(
        warehouse.dim_customers.read(), make_customer("Bo", "2024-03-10")
    )
    assert values(warehouse.fact_sales.read(), "order_no") == ["200-1"]
    assert not warehouse.mart("order_headers").exists()
    assert list_file_names(archive) == ["a.csv", "b.csv"]


def test_incremental_run_preserves_existing_orders_and_evolves_schema(
    extend, drop, warehouse
):
    write_export(drop / "a.csv", make_line())
    extend(marts=["daily_sales"])
    header = (*EXPORT_HEADER, "Loyalty Tier", "Rep `Note` v1.2")
    write_export(
        drop / "b.csv",
        make_line(),
        OTHER_LINE | {"loyalty_tier": "Gold"},
        header=header,
    )
    extend(any_layout=True, marts=["daily_sales"])

    assert_df_rows_equal(
        warehouse.dim_customers.read(),
        make_customer("Ann", "2024-01-10", loyalty_tier=None),
        make_customer("Bo", "2024-03-10", loyalty_tier="Gold"),
    )
    assert values(warehouse.fact_sales.read(), "order_no") == ["100-1", "200-1"]
    assert values(warehouse.mart("daily_sales").read(), "lines") == [1, 1]
