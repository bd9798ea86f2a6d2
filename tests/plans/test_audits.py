from orderlake.plans.audits import AUDITS, LOAD_AUDITS, run_audits
from orderlake.plans.runs import extend_warehouse
from tests.comparing import values
from tests.rows import (
    make_customer,
    make_customers_df,
    parse_date,
    make_line,
    write_export,
)


def test_all_audits_run_on_warehouse_built_from_exports(
    spark, drop, archive, warehouse
):
    write_export(
        drop / "a.csv",
        make_line(),
        make_line(),
        make_line(order_no="100-3", order_quantity="two"),
    )
    extend_warehouse(spark, str(drop), str(archive), warehouse.folder)
    assert run_audits(warehouse) == [*AUDITS, *LOAD_AUDITS]

    def read_audit(name: str) -> list:
        return values(warehouse.mart(f"audit_{name}").read())

    assert read_audit("rows") == [(1, 3, 1, 1, 1, 0)]
    assert read_audit("revenue") == [
        (parse_date("2024-01-01"), 30.0, 10.0, 10.0, 10.0, 0.0)
    ]
    assert read_audit("incomplete_orders") == [("100", 3, 1, 1)]


def test_skips_audits_of_missing_tables(spark, warehouse, caplog):
    warehouse.dim_customers.overwrite(
        make_customers_df(spark, *[make_customer("Ann", "2020-01-01")] * 2)
    )
    assert run_audits(warehouse) == ["customer_history"]
    assert values(warehouse.mart("audit_customer_history").read(), "open_versions") == [
        2
    ]
    assert "There is no bronze" in caplog.text
