"""Table maintenance: small-file compaction."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.functions.names import quoted
from orderlake.sources.table import Partition, Table, lookup_by_partition

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 16 * 2**20
TARGET_FILE_BYTES = 128 * 2**20


def count_files_by_partition(table: Table) -> Counter[Partition]:
    """Count the data files in each partition. An unpartitioned table uses the key None."""
    return Counter(
        {partition: len(files) for partition, files in table.files().items()}
    )


def compact(
    table: Table,
    small_bytes: int = SMALL_FILE_BYTES,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact partitions with mostly small files into fewer files of about ``target_bytes`` each.

    Rows, schema and partitioning don't change, and other partitions aren't read. An interrupted
    compaction leaves the table intact.
    """
    files_by_partition = table.files()
    target_counts = {}
    for partition, files in files_by_partition.items():
        target_count = math.ceil(sum(file.size for file in files) / target_bytes)
        small_file_count = sum(file.size < small_bytes for file in files)
        if target_count < len(files) < 2 * small_file_count:
            target_counts[partition] = target_count
    if not target_counts:
        return
    output_table = table.as_arranged()
    if partition_col := table.partition_column():
        df = _repartition_by_file_count(
            table.read_partitions(target_counts), partition_col, target_counts
        )
        output_table.replace_partitions(df, partition_col)
    else:
        output_table.overwrite(
            _repartition_by_file_count(table.read(), None, target_counts)
        )
    log.info(
        "Compacted %d files of %s",
        sum(len(files_by_partition[p]) for p in target_counts),
        table.path,
    )


def _repartition_by_file_count(
    df: DataFrame, partition_by: str | None, file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Repartition so that each table partition gets one dedicated task per output file."""
    task_offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    # Include the input partition ID in the hash so that heavily duplicated rows don't cause skew.
    row_hash = F.xxhash64(F.spark_partition_id(), *map(quoted, df.columns))
    bucket = F.pmod(row_hash, lookup_by_partition(partition_by, file_counts))
    task_id = lookup_by_partition(partition_by, task_offsets) + bucket
    return df.repartitionById(sum(file_counts.values()), task_id.cast("int"))


def compact_tables(tables: Sequence[Table]) -> None:
    """Compact one or more tables concurrently."""
    run_concurrently(tables[0].spark, *(partial(compact, table) for table in tables))
