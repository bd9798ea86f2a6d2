"""Streaming data cleansing and the running totals that depend on it."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.money import sum_amount
from orderlake.operators.cleansing import (
    InstrumentedCleansing,
    fill_descriptions,
    parse_columns,
    passes_checks,
)
from orderlake.operators.grouping import union_all
from orderlake.operators.metrics import get_observed_metric
from orderlake.sources.scratch import staging
from orderlake.sources.table import Table, partition_filter
from orderlake.streaming.batches import Batch, start_micro_batch_query

log = logging.getLogger(__name__)

# Duplicates match on these columns, which are cheap to parse and unaffected by filling.
_LINE_KEY = ("order_no", "order_date", "total")

Stage = Callable[[DataFrame], DataFrame]


def _with_order_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_month", F.trunc("order_date", "month"))


def _fingerprint_lines(cleansing: InstrumentedCleansing) -> DataFrame:
    """Return clean lines with their month and a SHA-256 hash of their typed, unfilled values."""
    fingerprint = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    return fill_descriptions(
        _with_order_month(cleansing.kept.withColumn("fingerprint", fingerprint))
    )


def _stage_with_months(
    df: DataFrame, stage: Stage
) -> tuple[DataFrame, list[datetime.date]]:
    observation = Observation()
    staged_df = stage(
        df.observe(observation, F.collect_set("order_month").alias("months"))
    )
    return staged_df, get_observed_metric(observation, "months", if_empty=[])


def _filter_new_lines(
    lines: DataFrame, existing_df: DataFrame, keys_df: DataFrame, stage: Stage
) -> DataFrame:
    """Return the fingerprinted lines that are not already in ``existing_df``.

    Duplicates can arrive arbitrarily late, so no watermark could ever expire a state store entry.
    The table itself serves as the deduplication state instead. Duplicates share an order date, so
    ``existing_df`` only needs the batch's order_month partitions. ``keys_df`` holds the join keys
    of every possible duplicate: the keys select candidates, and fingerprints confirm the matches.
    """
    # Semi-join the table to the batch's keys first, so a small batch doesn't shuffle the table.
    candidates_df = stage(
        existing_df.join(keys_df, keys_df.columns, "semi").select("fingerprint")
    )
    return lines.join(candidates_df, "fingerprint", "anti")


def _append_new_lines(batch: Batch, table: Table, stage: Stage) -> None:
    """Deduplicate and append a batch. Only keys are staged; full rows go straight to the table."""
    cleansing = InstrumentedCleansing(batch.rows)
    observation = Observation()
    lines = _fingerprint_lines(cleansing)
    if table.exists():
        keys_df = _with_order_month(parse_columns(batch.rows).select(*_LINE_KEY))
        in_existing_partition = partition_filter("order_month", table.partitions())
        keys_df, months = _stage_with_months(
            keys_df.filter(in_existing_partition), stage
        )
        if months:
            keys_df = keys_df.select(*_LINE_KEY).distinct()
            lines = _filter_new_lines(
                lines, table.read_partitions(months), keys_df, stage
            )
    batch.append_to(
        table, lines.observe(observation, F.count("*").alias("rows")), "order_month"
    )
    if get_observed_metric(observation, "rows"):
        cleansing.report(batch.label)
    else:
        # Spark may discard the metrics of a plan that turns out to be empty.
        _report_batch_counts(batch)


def _report_batch_counts(batch: Batch) -> None:
    cleansing = InstrumentedCleansing(batch.rows)
    cleansing.kept.write.format("noop").mode("append").save()
    cleansing.report(batch.label)


def start_cleansing(
    bronze: DataFrame, lines: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Cleanse a bronze stream into ``lines``, dropping duplicates however late they arrive."""

    def append_batch(batch: Batch) -> None:
        if batch.is_new_to(lines):
            with staging(lines.spark, "batch-keys") as stage:
                _append_new_lines(batch, lines, stage)
        else:
            # This batch is a replay, and the previous run may have stopped before reporting it.
            _report_batch_counts(batch)

    return start_micro_batch_query(bronze, checkpoint, append_batch, interval)


def start_daily_revenue(
    bronze: DataFrame,
    counted: Table,
    totals: Table,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate lines, units and revenue by order date and state; late rows update earlier days.

    ``counted`` tracks the lines already included in the totals. It is written second, so a batch
    replayed after a restart finds the same new lines, and they are added to the totals only once.
    """

    def update_totals(batch: Batch) -> None:
        if not batch.is_new_to(counted):
            return
        with staging(counted.spark, "batch-lines") as stage:
            cleansing = InstrumentedCleansing(batch.rows)
            columns = ("order_date", "state", "order_quantity", "total")
            lines = _fingerprint_lines(cleansing).select(
                *columns, "fingerprint", "order_month"
            )
            new_df, months = _stage_with_months(lines, stage)
            cleansing.report(batch.label)
            if counted.exists():
                existing_df = counted.read_partitions(months)
                new_df = _filter_new_lines(
                    new_df, existing_df, new_df.select("fingerprint"), stage
                )
            if batch.is_new_to(totals):
                existing_totals = (
                    [totals.read_partitions(months)] if totals.exists() else []
                )
                daily_df = _aggregate_daily_totals(new_df, *existing_totals)
                totals.replace_partitions(
                    daily_df, "order_month", progress=batch.progress
                )
            batch.append_to(
                counted, new_df.select("fingerprint", "order_month"), "order_month"
            )

    return start_micro_batch_query(bronze, checkpoint, update_totals, interval)


def _aggregate_daily_totals(lines: DataFrame, *existing_totals: DataFrame) -> DataFrame:
    keys = ("order_date", "state", "order_month")
    new_df = lines.selectExpr(
        *keys, "1 AS lines", "order_quantity AS units", "total AS revenue"
    )
    return (
        union_all([new_df, *existing_totals])
        .groupBy(*keys)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            sum_amount("revenue").alias("revenue"),
        )
    )


def start_quality_alerts(
    bronze: DataFrame, days: Table, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Track the reject rate per delivery day, flagging days on which any row failed the checks.

    The counts are kept in Spark's state store. With one entry per day, no watermark is needed, so
    late rows are never dropped. A warning is logged for each batch that contains rejected rows.
    """
    counts_df = (
        parse_columns(bronze)
        .groupBy(F.to_date("received_at").alias("received_on"))
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(~passes_checks()).alias("rejected_rows"),
        )
        .withColumn("reject_rate", F.col("rejected_rows") / F.col("rows_read"))
        .withColumn("alert", F.col("rejected_rows") > 0)
    )

    def get_rejected_count() -> int:
        if not days.exists():
            return 0
        return days.read().agg(F.sum("rejected_rows")).first()[0] or 0

    def publish_counts(batch: Batch) -> None:
        previous_count = get_rejected_count()
        observation = Observation()
        days.overwrite(
            batch.rows.observe(observation, F.sum("rejected_rows").alias("rejected"))
        )
        if (
            newly_rejected := get_observed_metric(observation, "rejected")
            - previous_count
        ):
            log.warning(
                "%s: %d rows rejected by the quality checks",
                batch.label,
                newly_rejected,
            )

    return start_micro_batch_query(
        counts_df, checkpoint, publish_counts, interval, output_mode="complete"
    )
