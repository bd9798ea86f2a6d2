"""Upsert new and corrected order lines into an existing fact table."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.operators.cleansing import clean_lines, passing_lines, placement_of
from orderlake.operators.facts import bind_by_name
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import staging
from orderlake.sources.table import Table, rebalance_by_partition, partition_filter


def upsert_facts(table: Table, bronze: DataFrame) -> set[datetime.date | None]:
    """Upsert the most recently received lines, replacing all stored facts with the same order_no.

    A correction may move a line to another month, so all partitions are scanned, reading only
    order_no. The latest records are identified from order_no and received_at alone, and full lines
    are shuffled once, to the tasks that write them. Only partitions that gain or lose rows are
    rewritten. Returns those partitions.
    """
    stored = table.read()
    month = F.trunc("order_date", "month").alias("processing_date")
    with staging(table.spark, "corrections") as stage:
        incoming_keys = stage(
            passing_lines(bronze).select("order_no", "received_at", month)
        )
        resent_keys, replaced_keys, partitioner = run_concurrently(
            table.spark,
            partial(stage, _find_resent_order_numbers(incoming_keys)),
            partial(stage, _find_replaced_order_numbers(stored, incoming_keys)),
            partial(placement_of, bronze),
        )
        is_outdated = F.col("received_at") < F.col("latest")
        filter_latest = partial(
            lookup_join,
            lookup=resent_keys,
            key="order_no",
            condition=is_outdated,
            how="anti",
        )
        last_received = F.max("received_at").alias("received_at")
        lines = clean_lines(bronze, summaries=[last_received], placement=partitioner)
        facts = bind_by_name(filter_latest(lines, placement=partitioner))

        incoming_months = filter_latest(incoming_keys).select("processing_date")
        months = replaced_keys.select("processing_date").union(incoming_months)
        affected_partitions = {
            row.processing_date for row in months.distinct().collect()
        }
        affected_facts = stored.filter(
            partition_filter("processing_date", affected_partitions)
        )
        retained_facts = lookup_join(
            affected_facts, replaced_keys.select("order_no"), "order_no", how="anti"
        )
        merged = rebalance_by_partition(retained_facts, "processing_date").unionByName(
            facts
        )
        table.as_arranged().replace_partitions(
            merged, "processing_date", including=affected_partitions
        )
    return affected_partitions


def _find_resent_order_numbers(lines: DataFrame) -> DataFrame:
    """Return the order numbers with multiple distinct received_at values, and the latest value."""
    received_ranges = lines.groupBy("order_no").agg(
        F.min("received_at").alias("earliest"), F.max("received_at").alias("latest")
    )
    return received_ranges.filter("earliest < latest").drop("earliest")


def _find_replaced_order_numbers(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the stored order numbers found in ``lines``, with each partition containing them."""
    incoming_keys = lines.select("order_no").distinct()
    stored_keys = stored.select("order_no", "processing_date")
    return lookup_join(stored_keys, incoming_keys, "order_no", how="semi").distinct()
