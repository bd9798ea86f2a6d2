"""Repair an existing star schema, rewriting only the affected fact partitions."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import sum_money
from orderlake.functions.names import quoted
from orderlake.functions.text import hash_key
from orderlake.operators.joins import lookup_join
from orderlake.operators.point_in_time import join_periods, winning_periods
from orderlake.plans.warehouse import Warehouse
from orderlake.schema import Dimension
from orderlake.sources.scratch import materialize, staging
from orderlake.sources.table import Table, partition_filter

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactRepairResult:
    """Counts of misplaced rows moved and duplicates removed, plus the duplicates' revenue."""

    moved: int
    copies: int
    copied_revenue: float


def repair_facts(table: Table) -> FactRepairResult:
    """Move misplaced facts to the partition for their order month and remove exact duplicates."""
    existing = table.read()
    month = F.trunc("date_key", "month")
    wrong_partition = F.when(
        ~month.eqNullSafe(F.col("processing_date")), F.struct("processing_date")
    )
    source_counts = (
        existing.groupBy(wrong_partition.alias("place")).count().dropna().collect()
    )
    data_cols = [quoted(name) for name in existing.columns if name != "processing_date"]
    deduped = existing.groupBy(data_cols).agg(
        (F.count("*") - 1).alias("copies"), F.count(wrong_partition).alias("moved")
    )
    with staging(table.spark, "repair") as stage:
        deduped = stage(deduped.withColumn("processing_date", month))
        target_stats = (
            deduped.filter("copies + moved > 0")
            .groupBy("processing_date")
            .agg(
                F.sum("copies"),
                F.zeroifnull(sum_money(F.col("copies") * F.col("total"))),
            )
            .collect()
        )
        affected = {partition[0] for partition, _ in source_counts} | {
            row[0] for row in target_stats
        }
        if affected:
            df = deduped.filter(partition_filter("processing_date", affected)).drop(
                "copies", "moved"
            )
            table.replace_partitions(df, "processing_date", including=affected)
    duplicate_count, revenue = (sum(row[i] for row in target_stats) for i in (1, 2))
    result = FactRepairResult(
        sum(count for _, count in source_counts), duplicate_count, round(revenue, 2)
    )
    log.info(
        "Moved %d facts; removed %d copies worth %.2f",
        result.moved,
        duplicate_count,
        revenue,
    )
    return result


@dataclass(frozen=True)
class Rebinding:
    """Key backfill result: the updated facts and (filled, still null) key counts per dimension."""

    facts: DataFrame
    counts: dict[str, tuple[int, int]]


def backfill_fact_keys(warehouse: Warehouse, name_lookup: DataFrame) -> Rebinding:
    """Backfill null foreign keys from ``name_lookup`` (order_no, customer_name, product_name).

    If an order line maps to exactly one name, that name's key is proposed. The member's first
    version is backdated to the earliest such fact, and the key is assigned if a version is then
    valid on the fact's date. The backfill is idempotent.
    """
    facts = warehouse.fact_sales.read()
    dimensions = warehouse.versioned_dimensions
    has_null_key = F.array_contains(
        F.array(*(F.isnull(dim.key) for dim in dimensions)), True
    )
    with staging(warehouse.spark, "rebinding") as stage:
        unmatched = stage(facts.filter(has_null_key))
        proposed_keys = stage(_propose_keys(name_lookup, unmatched, list(dimensions)))
        unmatched = stage(
            lookup_join(unmatched, proposed_keys, "order_no", salt_by="date_key")
        )
        periods = {}
        for dimension, table in dimensions.items():
            null_key_facts = unmatched.filter(F.isnull(dimension.key))
            _backdate_first_versions(
                table,
                null_key_facts.select(_proposed_key_name(dimension), "date_key"),
                dimension,
            )
            versions = table.read().withColumn(
                _proposed_key_name(dimension), F.col(dimension.key)
            )
            matched_key = F.col(dimension.key).alias(f"found_{dimension.key}")
            periods[_proposed_key_name(dimension)] = winning_periods(
                versions, _proposed_key_name(dimension), [matched_key]
            )
        unmatched = stage(join_periods(unmatched, "date_key", **periods))

        filled_keys = {
            dim.key: F.coalesce(dim.key, f"found_{dim.key}") for dim in dimensions
        }
        metric_cols = [
            _backfill_metrics(dim, filled_keys[dim.key]) for dim in dimensions
        ]
        month_stats = unmatched.groupBy("processing_date").agg(*metric_cols).collect()
        affected = {
            month for month, *metrics in month_stats if any(m.filled for m in metrics)
        }
        if affected:
            df = facts.filter(~has_null_key).union(
                unmatched.withColumns(filled_keys).select(facts.columns)
            )
            df = df.filter(partition_filter("processing_date", affected))
            warehouse.fact_sales.replace_partitions(df, "processing_date")
        is_unchanged = F.array(*filled_keys).eqNullSafe(F.array(*filled_keys.values()))
        backfilled = (
            unmatched.filter(~is_unchanged)
            .withColumns(filled_keys)
            .select(facts.columns)
        )
        backfilled = materialize(backfilled, "rebound-facts")

    counts = {}
    for label in (dimension.label for dimension in dimensions):
        counts[label] = tuple(
            sum(row[label][field] for row in month_stats)
            for field in ("filled", "left")
        )
        log.info("Rebinding %ss: %d keys filled, %d stay null", label, *counts[label])
    return Rebinding(backfilled, counts)


def _proposed_key_name(dimension: Dimension) -> str:
    return f"proposed_{dimension.key}"


def _propose_keys(
    name_lookup: DataFrame, unmatched: DataFrame, dimensions: list[Dimension]
) -> DataFrame:
    """Derive dimension keys for each order number in ``unmatched`` from unambiguous names."""

    def get_unambiguous_key(dimension: Dimension) -> Column:
        key = F.when(F.isnotnull(dimension.name), hash_key(dimension.name))
        return F.when(F.min(key) == F.max(key), F.min(key)).alias(
            _proposed_key_name(dimension)
        )

    matched_names = lookup_join(
        name_lookup, unmatched.select("order_no").distinct(), "order_no", how="semi"
    )
    return matched_names.groupBy("order_no").agg(*map(get_unambiguous_key, dimensions))


def _backdate_first_versions(
    table: Table, orders: DataFrame, dimension: Dimension
) -> None:
    """Backdate each key's first version to cover any earlier ``orders``, given as (key, date)."""
    existing, key = table.read(), dimension.key
    updates = (
        orders.toDF(key, "day")
        .groupBy(key)
        .agg(F.min("day").alias("first_order"))
        .join(existing.groupBy(key).agg(F.min("valid_from").alias("first_start")), key)
        .filter("first_order < first_start")
    )
    with staging(table.spark, "backdating") as stage:
        updates = stage(updates)
        if not updates.isEmpty():
            is_first_version = F.col("valid_from") == F.col("first_start")
            versions = lookup_join(
                existing, updates, key, is_first_version, salt_by="valid_from"
            )
            versions = versions.withColumn(
                "valid_from", F.coalesce("first_order", "valid_from")
            )
            table.overwrite(versions.select(existing.columns))


def _backfill_metrics(dimension: Dimension, new_key: Column) -> Column:
    filled_count = F.count_if(F.isnull(dimension.key) & new_key.isNotNull()).alias(
        "filled"
    )
    return F.struct(filled_count, F.count_if(new_key.isNull()).alias("left")).alias(
        dimension.label
    )
