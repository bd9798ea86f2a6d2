import pytest

from orderlake.operators import placement
from orderlake.plans.dimensions import merge_with_late_quarantine
from orderlake.plans.loads import apply_loads
from orderlake.plans.warehouse import Warehouse
from orderlake.schema import CUSTOMERS
from tests.comparing import assert_df_rows_equal, values
from tests.reading import ScanCounter
from tests.rows import (
    make_bronze_df,
    make_customer,
    make_customers_df,
    parse_date,
    key_of,
    make_line,
    make_clean_lines_df,
)
from tests.shuffling import shuffles_of
from tests.stopping import stopped_before

FIRST_BATCH = [
    make_line(order_no="1"),
    make_line(order_no="2", order_date="20-02-2024"),
]
SECOND_BATCH = [
    make_line(order_no="2", order_date="20-02-2024", load_id=2),
    make_line(order_no="3", order_date="05-02-2024", city="Sudby", load_id=2),
]


def assert_both_loads_are_applied(warehouse: Warehouse) -> None:
    assert_df_rows_equal(
        warehouse.dim_customers.read(),
        make_customer("Ann", "2024-01-10", "2024-02-05"),
        make_customer("Ann", "2024-02-05", city="Sudby"),
    )
    assert values(warehouse.dim_date.read(), "day") == [5, 10, 20]
    assert values(warehouse.fact_sales.read(), "order_no", "customer_valid_from") == [
        ("1", parse_date("2024-01-10")),
        ("2", parse_date("2024-02-05")),
        ("3", parse_date("2024-02-05")),
    ]


def test_load_rebuilds_only_affected_months_from_all_loads(spark, warehouse):
    assert apply_loads(make_bronze_df(spark, *FIRST_BATCH), warehouse) == [1]
    january_file, february_file = sorted(warehouse.fact_sales.read().inputFiles())

    assert apply_loads(
        make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH), warehouse
    ) == [2]
    assert (
        apply_loads(make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH), warehouse) == []
    )
    assert_both_loads_are_applied(warehouse)
    assert {january_file, february_file} & set(
        warehouse.fact_sales.read().inputFiles()
    ) == {january_file}


@pytest.mark.parametrize("stop_at", ["dim_products", "fact_sales"])
def test_backlog_resumes_from_failed_load(spark, warehouse, stop_at):
    bronze = make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH)
    with stopped_before(warehouse.star[stop_at].next_path, moves_before=1):
        apply_loads(bronze, warehouse)
    assert apply_loads(bronze, Warehouse(spark, warehouse.folder)) == [2]
    assert_both_loads_are_applied(warehouse)


def test_full_rows_are_shuffled_once_for_cleansing_and_once_for_join(
    spark, warehouse, no_broadcast
):
    for bronze in (
        make_bronze_df(spark, *FIRST_BATCH),
        make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH),
    ):
        with shuffles_of() as shuffles:
            apply_loads(bronze, warehouse)
        assert len(shuffles) == 2
    assert_both_loads_are_applied(warehouse)


def test_backlog_is_scanned_once_each_for_counts_dimensions_and_lines(spark, warehouse):
    scan_counter = ScanCounter(make_bronze_df(spark, *FIRST_BATCH, *SECOND_BATCH))
    assert apply_loads(scan_counter.rows, warehouse) == [1, 2]
    assert scan_counter.passes() == 3
    assert_both_loads_are_applied(warehouse)


def test_partitions_are_sized_from_all_loads_of_month_with_dirty_data(
    spark, warehouse, monkeypatch
):
    # Synthetic data covering a duplicate, a reused order number, missing values and invalid rows.
    null_customer_line = make_line(
        order_no="2", order_date="21-02-2024", customer_name=None, load_id=2
    )
    invalid_lines = [
        make_line(order_no=None, load_id=2),
        make_line(order_date=None, load_id=2),
    ]
    apply_loads(make_bronze_df(spark, *FIRST_BATCH), warehouse)
    recorded_counts = []
    original_share_out = placement._share_out

    def share_out_spy(counts, cores):
        recorded_counts.append(counts)
        return original_share_out(counts, cores)

    monkeypatch.setattr(placement, "_share_out", share_out_spy)
    assert apply_loads(
        make_bronze_df(
            spark, *FIRST_BATCH, null_customer_line, null_customer_line, *invalid_lines
        ),
        warehouse,
    ) == [2]
    assert recorded_counts == [{parse_date("2024-02-01"): 3}] * 2
    assert values(warehouse.dim_date.read(), "day") == [10, 20, 21]
    expected = [("1", key_of("Ann")), ("2", key_of("Ann")), ("2", key_of("Unknown"))]
    assert values(warehouse.fact_sales.read(), "order_no", "customer_key") == sorted(
        expected
    )


def test_late_lines_are_quarantined_once_across_merge_retries(spark, warehouse, table):
    customers = warehouse.dim_customers
    customers.overwrite(
        make_customers_df(spark, make_customer("Ann", "2024-01-10", city="Sudby"))
    )
    lines = make_clean_lines_df(
        spark, make_line(order_no="late"), make_line(order_date="11-01-2024")
    )
    with stopped_before(customers.next_path):
        merge_with_late_quarantine(customers, table, lines, CUSTOMERS, batch_id=1)
    for _ in range(2):
        merge_with_late_quarantine(customers, table, lines, CUSTOMERS, batch_id=1)

    assert values(table.read(), "order_no") == ["late"]
    assert_df_rows_equal(
        customers.read(),
        make_customer("Ann", "2024-01-10", "2024-01-11", city="Sudby"),
        make_customer("Ann", "2024-01-11"),
    )


def test_fully_rejected_load_is_logged_and_writes_nothing(spark, warehouse, caplog):
    invalid_lines = [
        make_line(total=None, load_id=7),
        make_line(order_date="soon", load_id=7),
    ]
    assert apply_loads(make_bronze_df(spark, *invalid_lines), warehouse) == []
    assert "Load 7: 2 rows rejected" in caplog.text
    assert not any(table.exists() for table in warehouse.star.values())
