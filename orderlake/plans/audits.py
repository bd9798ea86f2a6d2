"""Data quality reports on the warehouse tables, published alongside the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from orderlake.operators.cleansing import rejected_lines
from orderlake.plans.silver import read_bronze
from orderlake.plans.warehouse import Warehouse
from orderlake.quality import lines, loads, star
from orderlake.schema import CUSTOMERS, PRODUCTS

log = logging.getLogger(__name__)

# Maps each report name to its builder function and input tables.
AUDITS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "column_profile": (lines.profile_columns, ("bronze",)),
    "rejected_lines": (rejected_lines, ("bronze",)),
    "inconsistent_amounts": (lines.inconsistent_amounts, ("bronze",)),
    "conflicting_order_numbers": (lines.conflicting_order_numbers, ("bronze",)),
    "incomplete_orders": (lines.incomplete_orders, ("bronze",)),
    "revenue": (loads.reconcile_revenue, ("bronze", "fact_sales")),
    "fact_keys": (star.audit_facts, ("fact_sales", "dim_customers", "dim_products")),
    "customer_history": (
        partial(star.validity_faults, dimension=CUSTOMERS),
        ("dim_customers",),
    ),
    "product_history": (
        partial(star.validity_faults, dimension=PRODUCTS),
        ("dim_products",),
    ),
}

# Reports that require an incrementally loaded bronze table.
LOAD_AUDITS = {
    "rows": (loads.reconcile_rows, ("bronze",)),
    "parse_failures": (loads.parse_failures, ("bronze",)),
    "duplicate_rows": (lines.duplicate_rows, ("bronze",)),
    "value_drift": (loads.value_drift, ("bronze",)),
    "sample": (loads.audit_sample, ("bronze",)),
}


def run_audits(warehouse: Warehouse) -> list[str]:
    """Write each report whose inputs exist to ``gold/audit_<name>`` and return their names."""
    tables = {
        name: table.read() for name, table in warehouse.star.items() if table.exists()
    }
    audits = dict(AUDITS)
    if (bronze := read_bronze(warehouse.bronze)) is not None:
        tables["bronze"] = bronze
        if "load_id" in bronze.columns:
            audits |= LOAD_AUDITS

    published = []
    for name, (build_report, sources) in audits.items():
        if missing := [source for source in sources if source not in tables]:
            log.warning("There is no %s; the audit %s is skipped", missing[0], name)
            continue
        warehouse.mart(f"audit_{name}").recreate(
            build_report(*(tables[source] for source in sources))
        )
        log.info("Published audit_%s", name)
        published.append(name)
    return published
