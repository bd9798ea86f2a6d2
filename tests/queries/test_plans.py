"""Check that query plans avoid unnecessary scans and shuffles."""

import re

import pytest

from orderlake.operators.cleansing import clean_lines
from orderlake.queries import dimensions, facts, marts, models
from orderlake.sources.inputs import read_input


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan in the plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall("ReadSchema: (.*)", plan)
    ]


def test_cleansing_parses_each_value_once_and_shuffles_once(spark, odd_dir, plan_of):
    plan = plan_of(clean_lines(read_input(spark, odd_dir, "raw_orders")))
    assert plan.count("Exchange") == 1
    assert len(re.findall(r"RLIKE\(total#", plan)) == 1
    assert "Python" not in plan


def test_merge_staging_scans_bronze_once_and_prunes_columns(spark, odd_dir, plan_of):
    scans = scanned_columns(
        plan_of(dimensions.dim_products_merge_staging(spark, odd_dir))
    )
    validated_columns = {
        "order_no",
        "order_date",
        "order_quantity",
        "order_total",
        "total",
    }
    product_columns = {"product_name", "product_category", "product_container"}
    assert [columns for columns in scans if "order_no" in columns] == [
        validated_columns | product_columns
    ]


def test_mart_prunes_unused_fact_columns(spark, odd_dir, plan_of):
    plan = plan_of(marts.gold_top_customers(spark, odd_dir))
    assert {"customer_key", "date_key", "total"} in scanned_columns(plan)
    assert "PushedFilters: [IsNotNull(customer_key)]" in plan


def test_version_lookup_uses_equi_join_instead_of_nested_loop(
    spark, odd_dir, plan_of, either_join
):
    plan = plan_of(facts.lines_with_customer_versions(spark, odd_dir))
    assert re.search(r"(BroadcastHash|SortMerge)Join \[customer_name", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    "query", [facts.lines_with_customer_versions, models.order_line_anomaly_scores]
)
def test_skew_aware_joins_do_not_recompute_cleansing(
    spark, odd_dir, plan_of, no_broadcast, query
):
    assert "raw_orders" not in plan_of(query(spark, odd_dir))
