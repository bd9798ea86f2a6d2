"""Incrementally update dimension and fact tables from a bronze stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.cleansing import (
    fill_descriptions,
    parse_columns,
    passes_checks,
    passing_lines,
)
from orderlake.operators.facts import bind_to_periods, binding_periods
from orderlake.operators.joins import fits_broadcast
from orderlake.operators.metrics import get_observed_metric
from orderlake.operators.scd2 import build_incoming_versions
from orderlake.plans.dimensions import merge_load_into
from orderlake.schema import CUSTOMERS, PRODUCTS, Dimension
from orderlake.sources.scratch import staging
from orderlake.sources.table import Table
from orderlake.streaming.batches import Batch, start_micro_batch_query


def start_dimension_merge(
    loads: DataFrame,
    table: Table,
    dimension: Dimension,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of complete loads, arriving in load_id order, into an SCD Type 2 dimension.

    The dimension is committed after each load, even when a batch contains several. It records its
    last load, so replaying or resending a load is a no-op.
    """

    def merge_batch(batch: Batch) -> None:
        incoming_df = build_incoming_versions(batch.rows, dimension, per=["load_id"])
        observation = Observation()
        with staging(table.spark, "incoming") as stage:
            incoming_df = stage(
                incoming_df.observe(
                    observation, F.collect_set("load_id").alias("loads")
                )
            )
            for load_id in sorted(
                get_observed_metric(observation, "loads", if_empty=[])
            ):
                merge_load_into(table, incoming_df, dimension, load_id)

    columns = (
        "load_id",
        "order_date",
        dimension.name,
        *dimension.attributes,
        *dimension.carried,
    )
    lines = passing_lines(loads).select(
        [name for name in columns if name in loads.columns]
    )
    return start_micro_batch_query(lines, checkpoint, merge_batch, interval)


def start_fact_binding(
    bronze: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    facts: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one fact per valid row, joined to the dimensions as of the start of the query.

    Facts don't wait for the next dimension merge, so facts for new members have null keys. The
    query's progress reports each batch's row and reject counts as the observed metrics 'checks'.
    """
    periods = binding_periods(customers, products)
    # Non-broadcast joins scan for skewed keys first, which would parse a batch several times.
    can_broadcast = all(map(fits_broadcast, periods.values()))

    def append_batch(batch: Batch) -> None:
        if batch.is_new_to(facts):
            with staging(facts.spark, "batch-lines") as stage:
                facts_df = bind_to_periods(
                    batch.rows if can_broadcast else stage(batch.rows), periods
                )
                batch.append_to(facts, facts_df, "processing_date")

    is_valid = passes_checks()
    valid_df = (
        parse_columns(bronze)
        .observe(
            "checks",
            F.count("*").alias("rows"),
            F.count_if(~is_valid).alias("rejected"),
        )
        .filter(is_valid)
    )
    lines = fill_descriptions(valid_df).drop(
        *CUSTOMERS.attributes, *PRODUCTS.attributes
    )
    return start_micro_batch_query(lines, checkpoint, append_batch, interval)
