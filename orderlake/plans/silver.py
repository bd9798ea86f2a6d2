"""The silver stage: cleanse raw bronze rows into order lines and build the star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.operators.cleansing import (
    InstrumentedCleansing,
    RowCounts,
    passing_lines,
    placement_of,
    standardize_columns,
)
from orderlake.operators.dates import date_dimension
from orderlake.operators.facts import bind_all_versions
from orderlake.operators.grouping import labelled_union
from orderlake.operators.placement import LinePartitioner
from orderlake.operators.scd2 import build_incoming_versions
from orderlake.operators.summaries import days_and_states
from orderlake.plans.dimensions import merge_into
from orderlake.plans.maintenance import compact_tables
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.scratch import staging
from orderlake.sources.table import Table

log = logging.getLogger(__name__)

# Builds facts from (clean lines, customers, products, the lines' partitioner or None).
FactBuilder = Callable[
    [DataFrame, DataFrame, DataFrame, LinePartitioner | None], DataFrame
]


def read_bronze(bronze: Table) -> DataFrame | None:
    """Read a bronze table with standardized column names, or return None if it doesn't exist."""
    return standardize_columns(bronze.read()) if bronze.exists() else None


def has_input(bronze: DataFrame | None) -> bool:
    """Return whether silver has any input rows, logging a warning if not."""
    if bronze is None:
        log.warning("Bronze is missing or not a table; silver is skipped")
        return False
    if bronze.isEmpty():
        log.warning("Bronze has no rows; silver is skipped")
        return False
    return True


def check_bronze_sources(sources: Mapping[str, Table]) -> DataFrame:
    """Report each bronze source's row count and whether silver would run on it."""

    def check_source(table: Table) -> DataFrame:
        bronze = read_bronze(table)
        action = F.lit("run" if has_input(bronze) else "skip").alias("action")
        if bronze is None:
            unknown_count = F.lit(None).cast("long").alias("row_count")
            return table.spark.range(1, numPartitions=1).select(action, unknown_count)
        return bronze.select(action, F.count("*").alias("row_count"))

    return labelled_union(
        "source", {name: check_source(table) for name, table in sources.items()}
    )


def run_silver(
    bronze: DataFrame | None,
    warehouse: Warehouse,
    build_facts: FactBuilder = bind_all_versions,
) -> RowCounts | None:
    """Build or update the star schema from one bronze batch. Return None if there is no input.

    The batch is merged into both SCD2 dimensions, and dim_date is rebuilt from its order dates.
    Its facts are joined to the updated dimensions and overwrite the matching monthly partitions of
    fact_sales. Every write is atomic and idempotent, so an interrupted run can be completed by
    rerunning it.

    Duplicates don't affect the dimensions, so they share one scan of the bronze columns they need.
    Full rows are shuffled only once, to the tasks that deduplicate, join and write them.

    Pass ``bind_single_version`` as ``build_facts`` to get one fact per line even on dates when a
    dimension version changes.
    """
    if not has_input(bronze):
        return None
    update_dims = partial(_update_dimensions, warehouse, passing_lines(bronze))
    _, partitioner = run_concurrently(
        warehouse.spark, update_dims, partial(placement_of, bronze)
    )

    cleansing = InstrumentedCleansing(bronze, placement=partitioner)
    customers = warehouse.dim_customers.read()
    products = warehouse.dim_products.read()
    facts = build_facts(cleansing.clean, customers, products, partitioner)
    warehouse.fact_sales.as_arranged().replace_partitions(facts, "processing_date")
    counts = cleansing.report("Silver")
    compact_tables(warehouse.growing_tables)
    for name, table in warehouse.star.items():
        log.info("Silver: %s is the Parquet folder %s", name, table.path)
    return counts


def _update_dimensions(warehouse: Warehouse, lines: DataFrame) -> None:
    """Merge the lines into both SCD2 dimensions and rebuild dim_date from their order dates."""
    dimensions = warehouse.versioned_dimensions
    merge = partial(merge_into, compacted_later=True)
    with staging(warehouse.spark, "states") as stage:
        order_dates, states = days_and_states(lines, dimensions, stage)
        merges = [
            partial(
                merge,
                table,
                build_incoming_versions(states[dim], dim, are_distinct=True),
                dim,
            )
            for dim, table in dimensions.items()
        ]
        write_dim_date = partial(
            warehouse.dim_date.overwrite, date_dimension(order_dates)
        )
        run_concurrently(warehouse.spark, *merges, write_dim_date)
