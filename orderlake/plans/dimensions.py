"""Merge incoming records into persisted SCD Type 2 dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.operators.metrics import get_observed_metric
from orderlake.operators.scd2 import (
    filter_new_or_changed,
    flag_late_lines,
    build_incoming_versions,
    merge_versions,
)
from orderlake.schema import Dimension
from orderlake.sources.scratch import staging
from orderlake.sources.table import Progress, Table


def merge_into(
    table: Table,
    incoming: DataFrame,
    dimension: Dimension,
    progress: Progress | None = None,
    *,
    compacted_later: bool = False,
) -> Table:
    """Merge incoming versions into a dimension table, creating the table if it doesn't exist.

    Expired and inserted versions are committed atomically, and new columns are added to the schema.
    A no-op merge writes no data files. The merged output is rebalanced to avoid small files, unless
    the table's ``rebalance`` is disabled or ``compacted_later`` is set.
    """
    if not table.exists():
        return table.overwrite(
            incoming.hint("rebalance", dimension.key), progress=progress
        )
    existing = table.read()
    observation = Observation()
    changes = filter_new_or_changed(existing, incoming, dimension)
    with staging(table.spark, "changes") as stage:
        changes = stage(changes.observe(observation, F.count("*").alias("rows")))
        if set(changes.columns) <= set(existing.columns) and not get_observed_metric(
            observation, "rows"
        ):
            return table.record(progress) if progress else table
        versions = merge_versions(existing, changes, dimension)
        if table.rebalance and not compacted_later:
            versions = versions.hint("rebalance", dimension.key)
        return table.overwrite(versions, widen=True, progress=progress)


def merge_load_into(
    table: Table, incoming: DataFrame, dimension: Dimension, load_id: int
) -> None:
    """Merge the incoming versions for ``load_id``, unless it or a later load is already merged."""
    last_load_id = table.progress().get("load_id")
    if last_load_id is None or last_load_id < load_id:
        load_versions = incoming.filter(F.col("load_id") == load_id).drop("load_id")
        merge_into(table, load_versions, dimension, {"load_id": load_id})


def merge_with_late_quarantine(
    table: Table,
    quarantine: Table,
    lines: DataFrame,
    dimension: Dimension,
    batch_id: int,
) -> Table:
    """Merge clean lines into the dimension, routing late-arriving lines to ``quarantine``.

    A line is late if it would expire a version before its start date. Batches must arrive in
    ascending ``batch_id`` order. Both tables record their last committed batch, so replaying an
    interrupted or completed batch never quarantines a line twice.
    """
    progress_key = f"{dimension.label}_batch_id"

    def is_batch_committed(target: Table) -> bool:
        return target.progress().get(progress_key, batch_id - 1) >= batch_id

    if is_batch_committed(table):
        return table
    with staging(table.spark, "clean-lines") as stage:
        flagged = flag_late_lines(stage(lines), table.read(), dimension)
        if not is_batch_committed(quarantine):
            quarantine.append(
                flagged.filter("is_late").drop("is_late"),
                progress={progress_key: batch_id},
            )
        on_time_versions = build_incoming_versions(
            flagged.filter("NOT is_late"), dimension
        )
        return merge_into(table, on_time_versions, dimension, {progress_key: batch_id})
