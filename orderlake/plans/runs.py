"""Pipeline entry points that run bronze, silver and gold in order.

A stage with no input is skipped with a warning. A failing stage aborts the run with its exception;
rerunning with the same folders completes the remaining work.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderlake.operators.facts import bind_all_versions
from orderlake.plans.bronze import (
    append_bronze,
    archive_loaded,
    load_exports,
    discover_exports,
)
from orderlake.plans.file_log import logging_files
from orderlake.plans.gold import run_gold
from orderlake.plans.loads import apply_loads
from orderlake.plans.maintenance import compact_tables
from orderlake.plans.silver import FactBuilder, has_input, read_bronze, run_silver
from orderlake.plans.warehouse import Warehouse


def refresh_warehouse(
    spark: SparkSession,
    drop_folder: str,
    archive_folder: str,
    warehouse_folder: str,
    *,
    any_layout: bool = False,
    run_date: datetime.date | None = None,
    bind: FactBuilder = bind_all_versions,
    marts: Sequence[str] = (),
    log_files: bool = False,
) -> Warehouse:
    """Run a full refresh from snapshot exports of all orders. New files replace every table.

    If there are no new files, the tables are kept and silver reruns on the existing bronze data,
    which changes nothing unless the previous run was interrupted. With ``any_layout``, each file is
    read using its own header, and files without an order date column go to the partition for
    ``run_date`` (default: today). ``log_files`` records the run in the warehouse's file log.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    bronze = warehouse.bronze
    file_log = warehouse.file_log if log_files else None
    with logging_files(
        file_log, bronze, drop_folder, archive_folder
    ) as record_accepted:
        exports = record_accepted(
            discover_exports(spark, drop_folder, any_layout=any_layout)
        )
        if exports:
            load_exports(bronze, exports, replace_all=True, run_date=run_date)
            # Retire tables before archiving: unarchived files trigger the refresh again on restart.
            for table in (warehouse.star | warehouse.marts()).values():
                table.retire()
        archive_loaded(bronze, exports, archive_folder)
    run_silver(read_bronze(bronze), warehouse, bind)
    run_gold(warehouse, marts)
    return warehouse


def extend_warehouse(
    spark: SparkSession,
    drop_folder: str,
    archive_folder: str,
    warehouse_folder: str,
    *,
    any_layout: bool = False,
    marts: Sequence[str] = (),
    log_files: bool = False,
) -> Warehouse:
    """Ingest exports that contain only new orders as a single incremental load."""
    warehouse = Warehouse(spark, warehouse_folder)
    folders = (drop_folder, archive_folder)
    file_log = warehouse.file_log if log_files else None
    append_bronze(warehouse.bronze, *folders, any_layout=any_layout, file_log=file_log)
    bronze = read_bronze(warehouse.bronze)
    if has_input(bronze):
        apply_loads(bronze, warehouse)
        compact_tables(warehouse.growing_tables)
    run_gold(warehouse, marts)
    return warehouse
