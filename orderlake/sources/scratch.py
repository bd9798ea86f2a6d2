"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import FileStore, literal_path
from orderlake.sources.table import Table, rebalance_by_partition


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="orderlake-")).as_uri()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder under spark.checkpoint.dir that lasts as long as the application."""
    folder = f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    store = FileStore(spark, folder)
    store.make_folder(folder)
    store.remove_at_exit(folder)
    return folder


def _write_and_read(
    folder: str,
    rows: DataFrame,
    partition_by: str | None = None,
    *,
    rebalance: bool = True,
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    output_df = rebalance_by_partition(rows, partition_by) if rebalance else rows
    output_df.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    Unlike a checkpoint, Parquet allows column pruning in downstream reads and gives the optimizer
    accurate size statistics.
    """
    return _write_and_read(create_scratch_folder(rows.sparkSession, label), rows)


@contextmanager
def staging(spark: SparkSession, label: str) -> Iterator[Callable[..., DataFrame]]:
    """Yield a ``stage(rows, partition_by=None)`` function that materializes a DataFrame.

    The function also accepts ``rebalance``, with the same meaning as in ``Table``. Staged data is
    deleted when the context exits.
    """
    folder = create_scratch_folder(spark, label)
    try:
        yield partial(_write_and_read, folder)
    finally:
        FileStore(spark, folder).remove(folder)


def create_scratch_table(spark: SparkSession, label: str) -> Table:
    """Create a table in a new scratch folder."""
    return Table(spark, f"{create_scratch_folder(spark, label)}/{label}")
