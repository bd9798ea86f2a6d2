"""Apply incremental loads to the star schema, preserving the facts from earlier loads."""

from __future__ import annotations

import datetime
import logging
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.functions.parsing import parse_day_first_date
from orderlake.operators.cleansing import (
    clean_lines,
    parse_columns,
    passes_checks,
    passing_lines,
    placement_of,
)
from orderlake.operators.dates import date_dimension
from orderlake.operators.facts import bind_single_version
from orderlake.operators.placement import TASK_ID_COLUMN, LinePartitioner
from orderlake.operators.scd2 import build_incoming_versions
from orderlake.operators.summaries import days_and_states
from orderlake.plans.dimensions import merge_load_into
from orderlake.plans.maintenance import compact_tables
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.scratch import staging
from orderlake.sources.table import Table, partition_filter

log = logging.getLogger(__name__)


def apply_loads(bronze: DataFrame, warehouse: Warehouse) -> list[int]:
    """Apply pending loads to the star schema in ascending load_id order and return their IDs.

    ``bronze`` contains the rows of all loads to date. Each new load is merged into the dimensions,
    and the months in which it has clean lines are rebuilt from that load and all earlier ones, with
    one fact per clean line. Other months aren't rewritten. Every table commits its last load ID
    with its data, so an interrupted run resumes where it left off.

    Each month is cleansed and written once regardless of backlog size: its rebuild is deferred to
    the last pending load that affects it. The dimensions are compacted once, after the last load.
    Monthly row counts are computed once and reused for all task sizing, and the dimensions share
    a single scan of the new loads.
    """
    spark = warehouse.spark
    dimensions = warehouse.versioned_dimensions
    if "order_month" not in bronze.columns:
        order_date = parse_day_first_date("order_date")
        bronze = bronze.withColumn("order_month", F.trunc(order_date, "month"))
    watermark = warehouse.fact_sales.progress().get("load_id")
    pending = (
        bronze if watermark is None else bronze.filter(F.col("load_id") > watermark)
    )
    counts = _count_rows(pending)
    months_by_load = _get_months_by_load(counts)
    if not months_by_load:
        log.warning("No new load with clean rows; silver is skipped")
        return []

    last_load_by_month = {
        month: load for load, months in months_by_load.items() for month in months
    }
    affected = bronze.filter(partition_filter("order_month", last_load_by_month))
    processed = (
        None if watermark is None else affected.filter(F.col("load_id") <= watermark)
    )
    month_counts = _count_rows_by_month(counts, processed)
    partitioner = placement_of(
        affected, {month: month_counts[month] for month in last_load_by_month}
    )
    attributes = [name for dimension in dimensions for name in dimension.attributes]
    lines = clean_lines(affected, placement=partitioner).drop(
        TASK_ID_COLUMN, *attributes
    )
    lines = lines.withColumn("order_month", F.trunc("order_date", "month"))
    with staging(spark, "loads") as stage:
        stage_by = partial(stage, rebalance=False)
        lines, (order_dates, states) = run_concurrently(
            spark,
            partial(stage_by, lines, "order_month"),
            partial(
                days_and_states,
                passing_lines(pending),
                dimensions,
                stage,
                per=["load_id"],
            ),
        )
        incoming = [
            build_incoming_versions(df, dimension, per=["load_id"], are_distinct=True)
            for dimension, df in states.items()
        ]
        incoming = run_concurrently(
            spark, *(partial(stage_by, df, "load_id") for df in incoming)
        )
        # order_dates only covers pending loads, but lines from earlier loads are rebuilt too.
        _extend_date_dimension(
            warehouse.dim_date, order_dates if processed is None else lines
        )
        for load_id in months_by_load:
            merges = [
                partial(merge_load_into, table.as_arranged(), df, dim, load_id)
                for (dim, table), df in zip(dimensions.items(), incoming)
            ]
            run_concurrently(spark, *merges)
            months = [
                month
                for month, last_load in last_load_by_month.items()
                if last_load == load_id
            ]
            _rebuild_fact_partitions(
                warehouse,
                lines,
                {month: month_counts[month] for month in months},
                load_id,
            )
            log.info("Load %d applied; %d months rebuilt", load_id, len(months))
    compact_tables(list(dimensions.values()))
    return list(months_by_load)


def _count_rows(bronze: DataFrame) -> list[Row]:
    """Count rows by load, order month and quality check result."""
    grouped = parse_columns(bronze).groupBy("load_id", "order_month", passes_checks())
    return grouped.count().collect()


def _get_months_by_load(counts: list[Row]) -> dict[int, list[datetime.date]]:
    """Return each load's months with clean lines, in load order, and warn about rejected rows."""
    months_by_load = defaultdict(list)
    rejected_counts = Counter()
    for load_id, month, is_valid, row_count in sorted(
        counts, key=lambda row: row.load_id
    ):
        if is_valid and month:
            months_by_load[load_id].append(month)
        else:
            rejected_counts[load_id] += row_count
    for load_id, row_count in rejected_counts.items():
        log.warning(
            "Load %d: %d rows rejected by the quality checks", load_id, row_count
        )
    return months_by_load


def _count_rows_by_month(
    counts: list[Row], processed: DataFrame | None
) -> Counter[datetime.date]:
    """Count rows per month across pending loads (precomputed in ``counts``) and ``processed``."""
    month_counts = Counter()
    for row in counts:
        month_counts[row.order_month] += row["count"]
    if processed is not None:
        month_counts.update(dict(processed.groupBy("order_month").count().collect()))
    return month_counts


def _extend_date_dimension(dim_date: Table, lines: DataFrame) -> None:
    dates = lines.select("order_date")
    if dim_date.exists():
        dates = dates.union(dim_date.read().select("date_key"))
    dim_date.overwrite(date_dimension(dates))


def _rebuild_fact_partitions(
    warehouse: Warehouse,
    lines: DataFrame,
    month_counts: Mapping[datetime.date, int],
    load_id: int,
) -> None:
    """Rebuild monthly fact partitions, joining only the dimension members their lines reference.

    ``month_counts`` maps each month to rebuild to its bronze row count.
    """
    table = warehouse.fact_sales
    progress = {"load_id": load_id}
    if not month_counts and table.exists():
        table.record(progress)
        return
    lines = lines.filter(partition_filter("order_month", month_counts))
    dimension_dfs = [
        dim_table.read().join(
            lines.select(dimension.name).distinct(), dimension.name, "semi"
        )
        for dimension, dim_table in warehouse.versioned_dimensions.items()
    ]
    partitioner = LinePartitioner(lines, month_counts)
    facts = bind_single_version(partitioner.place(lines), *dimension_dfs, partitioner)
    table.as_arranged().replace_partitions(facts, "processing_date", progress=progress)
