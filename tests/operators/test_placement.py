import pytest
from pyspark.sql import functions as F

from orderlake.operators import placement
from orderlake.operators.cleansing import (
    InstrumentedCleansing,
    RowCounts,
    clean_lines,
    placement_of,
)
from orderlake.operators.facts import bind_all_versions, bind_single_version
from tests.comparing import values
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
from tests.shuffling import get_shuffle_partitionings


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(placement, "LINES_PER_TASK", 1000)


def generate_order_lines(spark, order_no_expr: str):
    """Generate 8,000 lines for one customer and date, numbered by a SQL expression over ``id``."""
    lines = spark.range(8000).crossJoin(F.broadcast(make_bronze_df(spark, make_line())))
    return lines.withColumn("order_no", F.expr(order_no_expr)).drop("id")


@pytest.mark.parametrize("bind", [bind_all_versions, bind_single_version])
def test_prepartitioned_lines_produce_same_facts_with_one_shuffle(
    spark, no_broadcast, monkeypatch, bind
):
    monkeypatch.setattr(placement, "LINES_PER_TASK", 5)
    days = [
        "31-01-2024",
        "01-02-2024",
        "29-02-2024",
        "01-03-2024",
        "01-01-2100",
        "05-05-0024",
        "?",
    ]
    names = ["Ann", "Bo", None, "n/a"]
    lines = [
        make_line(order_date=day, customer_name=name) for day in days for name in names
    ]
    signed_zero_lines = [make_line(total="0"), make_line(total="-0")]
    bronze = make_bronze_df(spark, *lines, *lines[::2], *signed_zero_lines)
    customers = make_customers_df(
        spark,
        make_customer("Ann", "2020-01-01", "2024-02-01"),
        make_customer("Ann", "2024-02-01"),
        make_customer("Ann", "2024-02-01"),
        make_customer("Unknown", "2024-01-31", "2024-03-02"),
    )
    products = make_products_df(spark, make_product("Pen", "2024-02-29"))

    partitioner = placement_of(bronze)
    facts = bind(
        InstrumentedCleansing(bronze, placement=partitioner).clean,
        customers,
        products,
        partitioner,
    )
    assert len(get_shuffle_partitionings(facts)) == 1
    assert values(facts) == values(bind(clean_lines(bronze), customers, products))


def test_lookups_contain_only_keys_not_derivable_from_name(
    spark, no_broadcast, monkeypatch
):
    lookups = {}
    original_join = placement.LinePartitioner.join

    def join_spy(partitioner, partitioned_lines, lookup, join_key, *args):
        lookups[join_key] = lookup
        return original_join(partitioner, partitioned_lines, lookup, join_key, *args)

    monkeypatch.setattr(placement.LinePartitioner, "join", join_spy)
    names = ["Ann", "Bo", "Cy", "Di", "Ed"]
    bronze = make_bronze_df(
        spark, *(make_line(order_no=name, customer_name=name) for name in names)
    )
    customers = make_customers_df(
        spark,
        make_customer("Ann", "2020-01-01"),
        make_customer("Bo", "2020-01-01", customer_key="adopted"),
        make_customer("Cy", "2020-01-01", customer_key=None),
        make_customer("Di", "2030-01-01"),
    )
    products = make_products_df(spark, make_product("Pen", "2020-01-01"))

    partitioner = placement_of(bronze)
    facts = bind_all_versions(
        clean_lines(bronze, placement=partitioner), customers, products, partitioner
    )
    keys = [key_of("Ann"), "adopted", None, None, None]
    expected = [
        (name, key, key_of("Pen")) for name, key in zip(names, keys, strict=True)
    ]
    assert values(facts, "order_no", "customer_key", "product_key") == expected
    assert values(lookups["customer_name"], "customer_key") == [
        None,
        None,
        None,
        "adopted",
    ]
    assert values(lookups["product_name"], "product_key") == [None]


def test_precounted_lines_are_scanned_once_for_lookups_and_once_for_join(
    spark, no_broadcast
):
    scan_counter = ScanCounter(
        clean_lines(
            make_bronze_df(spark, make_line(order_no="1"), make_line(order_no="2"))
        )
    )
    customers = make_customers_df(spark, make_customer("Ann", "2020-01-01"))
    products = make_products_df(spark, make_product("Pen", "2020-01-01"))

    partitioner = placement.LinePartitioner(
        scan_counter.rows, {parse_date("2024-01-01"): 2}
    )
    facts = bind_single_version(
        partitioner.place(scan_counter.rows), customers, products, partitioner
    )
    assert (
        values(facts, "customer_key", "product_key")
        == [(key_of("Ann"), key_of("Pen"))] * 2
    )
    assert scan_counter.passes() == 2


def test_name_shared_by_both_dimensions_matches_once_in_each(spark, no_broadcast):
    bronze = make_bronze_df(
        spark,
        make_line(order_no="1", customer_name="Pen"),
        make_line(order_no="2", customer_name=None, product_name=None),
    )
    names = ["Pen", "Unknown"]
    customers = make_customers_df(
        spark, *(make_customer(name, "2020-01-01") for name in names)
    )
    products = make_products_df(
        spark, *(make_product(name, "2020-01-01") for name in names)
    )

    partitioner = placement_of(bronze)
    facts = bind_all_versions(
        clean_lines(bronze, placement=partitioner), customers, products, partitioner
    )
    assert values(facts, "order_no", "customer_key", "product_key") == [
        ("1", key_of("Pen"), key_of("Pen")),
        ("2", key_of("Unknown"), key_of("Unknown")),
    ]


@pytest.mark.parametrize("order_no", ["id || '-1'", "'1-' || id"])
def test_skewed_customer_date_or_order_is_split_across_partitions(
    spark, small_tasks, order_no
):
    bronze = generate_order_lines(spark, order_no)
    lines = InstrumentedCleansing(bronze, placement=placement_of(bronze)).clean
    partition_sizes = values(lines.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 1500


def test_heavily_duplicated_lines_are_combined_before_shuffle(spark, small_tasks):
    bronze = generate_order_lines(spark, "'1-1'")
    cleansing = InstrumentedCleansing(bronze, placement=placement_of(bronze))
    assert get_shuffle_partitionings(cleansing.clean)[0].startswith("hashpartitioning")
    assert len(cleansing.clean.collect()) == 1
    assert cleansing.report("Copies") == RowCounts(8000, 7999, 0, 1)
