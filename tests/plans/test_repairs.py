from orderlake.cli import main
from orderlake.plans.repairs import FactRepairResult, backfill_fact_keys, repair_facts
from tests.comparing import assert_df_rows_equal, values
from tests.rows import (
    make_customer,
    make_customers_df,
    parse_date,
    make_fact,
    make_facts_df,
    make_df,
    key_of,
    make_products_df,
)

MARCH = parse_date("2022-03-01")


def test_repair_deduplicates_and_moves_rows_without_rewriting_other_partitions(
    spark, table
):
    expected = [
        make_fact(),
        make_fact(total=7.0, customer_key=None),
        make_fact(date_key=MARCH),
    ]
    null_partition_rows = [row | {"processing_date": None} for row in expected[:2]]
    table.overwrite(
        make_facts_df(
            spark, make_fact(), make_fact(), *null_partition_rows, expected[2]
        ),
        "processing_date",
    )
    march_files = table.files()[MARCH]

    assert repair_facts(table) == FactRepairResult(
        moved=2, copies=2, copied_revenue=20.0
    )
    assert_df_rows_equal(table.read(), *expected)
    repaired_files = table.files()
    assert repaired_files[MARCH] == march_files and None not in repaired_files
    assert (
        repair_facts(table) == FactRepairResult(0, 0, 0)
        and table.files() == repaired_files
    )


def test_backfills_null_keys_with_unambiguous_name_and_effective_version(
    spark, warehouse, tmp_path
):
    versions = [make_customer("Ann", "2022-02-01", "2022-06-01")]
    versions.append(make_customer("Bo", "2020-01-01", "2021-01-01"))
    warehouse.adopt_dimensions(
        make_customers_df(spark, *versions), make_products_df(spark)
    )
    rows = [make_fact(order_no="early", customer_key=None, processing_date=None)] * 2
    rows += [
        make_fact(order_no=order_no, customer_key=None)
        for order_no in ("ended", "two names", "unnamed")
    ]
    rows.append(make_fact(order_no="bound", date_key=parse_date("2019-01-01")))
    warehouse.fact_sales.overwrite(make_facts_df(spark, *rows), "processing_date")
    untouched_files = warehouse.fact_sales.files()[parse_date("2022-01-01")]
    order_names = {
        "early": ["Ann", "Ann", None],
        "ended": ["Bo"],
        "two names": ["Ann", "ann"],
    }
    order_names = [
        (order_no, name, "Pen")
        for order_no, customer_names in (order_names | {"bound": ["Ann"]}).items()
        for name in customer_names
    ]
    name_lookup = make_df(
        spark, "order_no string, customer_name string, product_name string", order_names
    )

    assert backfill_fact_keys(warehouse, name_lookup).counts == {
        "customer": (2, 3),
        "product": (0, 0),
    }
    backfilled_rows = [row | {"customer_key": key_of("Ann")} for row in rows[:2]]
    assert_df_rows_equal(warehouse.fact_sales.read(), *backfilled_rows, *rows[2:])
    valid_from_dates = values(warehouse.dim_customers.read(), "valid_from")
    assert valid_from_dates == [parse_date("2020-01-01"), parse_date("2022-01-10")]
    assert warehouse.fact_sales.files()[parse_date("2022-01-01")] == untouched_files

    files_before = [table.files() for table in warehouse.star.values()]
    assert backfill_fact_keys(warehouse, name_lookup).facts.isEmpty()
    assert [table.files() for table in warehouse.star.values()] == files_before

    name_lookup.write.parquet(str(tmp_path / "names"))
    main(["repair", warehouse.folder, "--names", str(tmp_path / "names")])
    assert warehouse.fact_sales.read().count() == len(rows) - 1
