import pytest

from orderlake.quality import lines, loads, star, tables
from orderlake.schema import CUSTOMERS
from tests.comparing import values
from tests.rows import (
    make_bronze_df,
    make_customer,
    make_customers_df,
    make_facts_df,
    make_df,
    make_line,
    make_clean_lines_df,
)
from tests.shuffling import get_shuffle_partitionings


def test_row_reconciliation_attributes_line_to_its_earliest_load(spark, caplog):
    first_load_rows = [
        make_line(),
        make_line(),
        make_line(total=None),
        make_line(city="NA"),
    ]
    report_df = loads.reconcile_rows(
        make_bronze_df(spark, *first_load_rows, make_line(load_id=2, total="10"))
    )
    assert values(report_df) == [(1, 4, 1, 1, 2, 1), (2, 1, 1, 0, 0, 0)]
    assert "1 rows rejected" in caplog.text


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(spark):
    states_by_load = {1: "ab", 2: "aabb", 5: "ac", 9: "d"}
    rows = [
        make_line(load_id=load_id, state=state)
        for load_id, states in states_by_load.items()
        for state in states
    ]
    drift_df = loads.value_drift(make_bronze_df(spark, *rows), ["state"])
    assert values(drift_df.drop("column_name")) == [
        (2, 0.0, 0, 0),
        (5, 0.5, 1, 1),
        (9, 1.0, 1, 2),
    ]


def test_audit_sample_is_independent_of_row_order_and_other_loads(spark):
    first_load_rows = [make_line(order_no=str(i)) for i in range(40)] * 2
    second_load_rows = [make_line(order_no=str(i), load_id=2) for i in range(20, 90)]
    single_load_sample = values(
        loads.audit_sample(make_bronze_df(spark, *first_load_rows), 5)
    )
    multi_load_sample_df = loads.audit_sample(
        make_bronze_df(spark, *second_load_rows, *reversed(first_load_rows)), 5
    )
    assert (
        len(single_load_sample) == 10
        and values(multi_load_sample_df.filter("load_id = 1")) == single_load_sample
    )


def test_finds_dominant_values_in_high_cardinality_column(spark):
    names = ["early"] * 30 + [f"rare {i}" for i in range(2900)] + [None, "NA"] * 20
    bronze_df = make_bronze_df(
        spark, *(make_line(customer_name=name) for name in names)
    )
    dominant_df = lines.find_dominant_values(bronze_df, ["customer_name"])
    assert values(dominant_df, "value", "estimated_rows") == [
        ("Unknown", 40),
        ("early", 30),
    ]


def test_amount_check_has_one_cent_tolerance(spark):
    rows = [
        make_line(total="10.01"),
        make_line(total="9.98"),
        make_line(total="50", shipping_cost=None),
    ]
    violations_df = lines.inconsistent_amounts(make_bronze_df(spark, *rows, *rows))
    assert values(violations_df, "rule", "stated", "expected") == [
        ("total", 9.98, 10.0)
    ]


def test_classifies_orphan_lines_by_reason(spark):
    versions = [
        make_customer("Ann", "2020-01-01", "2021-01-01"),
        make_customer("Ann", "2023-01-01"),
    ]
    rows = [
        make_line(order_date=f"01-01-{year}") for year in (2019, 2021, 2022, 2024, 2100)
    ]
    orphans_df = star.find_orphan_lines(
        make_clean_lines_df(spark, *rows),
        make_customers_df(spark, *versions),
        CUSTOMERS,
    )
    year_by_reason = {
        reason: first_date.year
        for reason, first_date in values(orphans_df, "reason", "first_date")
    }
    assert year_by_reason == {
        "before_first_version": 2019,
        "in_gap": 2022,
        "far_future": 2100,
    }


@pytest.fixture
def two_states(spark):
    before, after = (
        [[n] for n in snapshot] for snapshot in ([1, 1, 2, None], [1, 3, 3, None])
    )
    return make_df(spark, "n int", before), make_df(spark, "n int", after)


def test_snapshot_diff_counts_duplicate_rows(two_states):
    change_feed_df = tables.build_change_feed(*two_states)
    assert values(change_feed_df) == [
        (1, "removed", 1),
        (2, "removed", 1),
        (3, "added", 2),
    ]
    assert values(tables.count_changes(*two_states)) == [(4, 4, 4)]


def test_revenue_reconciliation_keeps_order_lines_colocated(spark):
    bronze_df = make_bronze_df(
        spark, make_line(), make_line(), make_line(order_no=None, total="3")
    )
    report_df = loads.reconcile_revenue(bronze_df, make_facts_df(spark))
    (partitioning,) = get_shuffle_partitionings(report_df)
    assert "shipping_cost" not in partitioning
    totals = values(
        report_df, "delivered", "duplicate", "rejected", "clean", "overstated"
    )
    assert totals == [(23.0, 10.0, 3.0, 10.0, -10.0)]
