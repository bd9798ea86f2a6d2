from pathlib import Path

import pytest

from orderlake.operators.cleansing import RowCounts
from orderlake.operators.facts import bind_single_version
from orderlake.plans.silver import check_bronze_sources, run_silver
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.table import SchemaMismatchError, Table
from tests.comparing import assert_df_rows_equal, values
from tests.reading import ScanCounter
from tests.rows import (
    make_bronze_df,
    make_customer,
    make_customers_df,
    parse_date,
    key_of,
    make_line,
    make_product,
    make_products_df,
)
from tests.shuffling import shuffles_of
from tests.stopping import stopped_before

BATCH = [
    make_line(order_no="change day"),
    make_line(order_no="change day", load_id=2),
    make_line(order_no="later", order_date="10-02-2024"),
    make_line(order_no="far off", order_date="01-01-2100"),
    make_line(order_no="rejected", total=None),
]


@pytest.fixture
def with_history(spark, warehouse):
    customers = make_customers_df(
        spark, make_customer("Ann", "2020-01-01", city="Sudby")
    )
    return warehouse.adopt_dimensions(
        customers, make_products_df(spark, make_product("Ink", "2020-01-01"))
    )


def assert_batch_is_applied(warehouse: Warehouse) -> None:
    assert_df_rows_equal(
        warehouse.dim_customers.read(),
        make_customer("Ann", "2020-01-01", "2024-01-10", city="Sudby"),
        make_customer("Ann", "2024-01-10"),
    )
    expected_products = (
        make_product("Ink", "2020-01-01"),
        make_product("Pen", "2024-01-10"),
    )
    assert_df_rows_equal(warehouse.dim_products.read(), *expected_products)
    assert values(warehouse.dim_date.read(), "year", "month") == [
        (2024, 1),
        (2024, 2),
        (2100, 1),
    ]
    assert values(
        warehouse.fact_sales.read(), "order_no", "customer_key", "processing_date"
    ) == [
        ("change day", key_of("Ann"), parse_date("2024-01-01")),
        ("change day", key_of("Ann"), parse_date("2024-01-01")),
        ("far off", None, parse_date("2100-01-01")),
        ("later", key_of("Ann"), parse_date("2024-02-01")),
    ]


def test_merges_dimensions_and_builds_facts_idempotently(spark, with_history, caplog):
    for _ in range(2):
        assert run_silver(make_bronze_df(spark, *BATCH), with_history) == RowCounts(
            5, 1, 1, 3
        )
        assert_batch_is_applied(with_history)
    assert "1 rows rejected" in caplog.text


@pytest.mark.parametrize(
    "stop_at", ["dim_customers", "dim_products", "dim_date", "fact_sales"]
)
def test_failed_run_completes_on_retry(spark, with_history, stop_at):
    files_before = with_history.star[stop_at].files()
    with stopped_before(with_history.star[stop_at].next_path):
        run_silver(make_bronze_df(spark, *BATCH), with_history)
    reopened_warehouse = Warehouse(spark, with_history.folder)
    assert reopened_warehouse.star[stop_at].files() == files_before

    run_silver(make_bronze_df(spark, *BATCH), reopened_warehouse)
    assert_batch_is_applied(reopened_warehouse)


def test_each_run_shuffles_full_rows_once(spark, with_history, no_broadcast):
    for _ in range(2):
        with shuffles_of() as shuffles:
            assert run_silver(make_bronze_df(spark, *BATCH), with_history) == RowCounts(
                5, 1, 1, 3
            )
        assert len(shuffles) == 1
        assert_batch_is_applied(with_history)


def test_bronze_scans_are_shared_across_dimensions_and_across_lookups(
    spark, with_history, no_broadcast
):
    scan_counter = ScanCounter(make_bronze_df(spark, *BATCH))
    assert run_silver(scan_counter.rows, with_history) == RowCounts(5, 1, 1, 3)
    assert scan_counter.passes() == 4
    assert_batch_is_applied(with_history)


def test_full_rows_are_not_shuffled_until_dimension_merges_succeed(
    spark, with_history, no_broadcast
):
    with shuffles_of() as shuffles:
        with stopped_before(with_history.dim_products.next_path):
            run_silver(make_bronze_df(spark, *BATCH), with_history)
        assert not shuffles
        reopened_warehouse = Warehouse(spark, with_history.folder)
        run_silver(make_bronze_df(spark, *BATCH), reopened_warehouse)
    assert len(shuffles) == 1
    assert_batch_is_applied(reopened_warehouse)


def test_writes_one_file_per_dimension_without_rebalance_across_retry(
    spark, with_history
):
    with shuffles_of("address") as shuffles:
        with stopped_before(with_history.dim_products.next_path):
            run_silver(make_bronze_df(spark, *BATCH), with_history)
        reopened_warehouse = Warehouse(spark, with_history.folder)
        run_silver(make_bronze_df(spark, *BATCH), reopened_warehouse)
    assert not [
        partitioning for partitioning in shuffles if "REBALANCE" in partitioning
    ]
    assert [
        len(table.files()[None])
        for table in reopened_warehouse.versioned_dimensions.values()
    ] == [1, 1]
    assert_batch_is_applied(reopened_warehouse)


def test_later_batch_overwrites_only_its_month_partitions(spark, warehouse):
    run_silver(make_bronze_df(spark, *BATCH), warehouse)
    run_silver(make_bronze_df(spark, make_line(order_no="new")), warehouse)
    assert values(warehouse.fact_sales.read(), "order_no") == [
        "far off",
        "later",
        "new",
    ]
    with pytest.raises(SchemaMismatchError):
        run_silver(make_bronze_df(spark, make_line()), warehouse, bind_single_version)


def test_fully_rejected_batch_preserves_dimension_history(spark, with_history):
    assert run_silver(
        make_bronze_df(spark, make_line(total=None)), with_history
    ) == RowCounts(1, 0, 1, 0)
    assert_df_rows_equal(
        with_history.dim_customers.read(),
        make_customer("Ann", "2020-01-01", city="Sudby"),
    )
    assert with_history.fact_sales.read().isEmpty()


def test_writes_nothing_without_bronze_rows(spark, warehouse, caplog):
    assert run_silver(None, warehouse) is None
    assert run_silver(make_bronze_df(spark), warehouse) is None
    assert caplog.text.count("silver is skipped") == 2
    assert not Path(warehouse.folder).exists()


def test_check_bronze_sources_skips_missing_invalid_and_empty_tables(spark, tmp_path):
    sources = {name: Table(spark, str(tmp_path / name)) for name in "abcd"}
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "notes.txt").write_text("not a table")
    sources["c"].overwrite(make_bronze_df(spark))
    sources["d"].overwrite(make_bronze_df(spark, make_line(), make_line()))
    expected = [
        ("a", "skip", None),
        ("b", "skip", None),
        ("c", "skip", 0),
        ("d", "run", 2),
    ]
    assert values(check_bronze_sources(sources)) == expected
