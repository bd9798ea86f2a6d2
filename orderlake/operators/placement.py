"""Partition order lines once for deduplication, lookup joins and the month-partitioned write.

Full order lines are by far the widest rows in a load, and each of those steps would otherwise
shuffle them on a different key. Instead, each line is shuffled directly to a task that writes its
month. Duplicates are co-located, and lookup rows are replicated to the tasks that need them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import fill_unknown, order_of
from orderlake.sources.table import Partition, lookup_by_partition

TASK_ID_COLUMN = "_task"

# Large months are split into tasks of one to two times this many lines. Fewer would produce small
# files that need compaction, and many more could not be deduplicated in memory.
LINES_PER_TASK = 600_000
_SAMPLES_PER_TASK = 100


class LinePartitioner:
    """Assign each typed order line to a task, based only on the line's content.

    ``lines`` is a cheap-to-evaluate DataFrame of the null-filled lines to partition, and may
    include duplicates and rejects. A few of its columns are scanned several times and must not
    change between scans. Passing ``counts``, the line counts per order month, saves one scan;
    these may also include duplicates and rejects.
    """

    def __init__(self, lines: DataFrame, counts: Mapping[Partition, int] | None = None):
        if counts is None:
            counts = dict(lines.groupBy(_month()).count().collect())
        cores = lines.sparkSession.sparkContext.defaultParallelism
        self._first_tasks, self._splits, self._tasks = _share_out(counts, cores)
        # Lines of the same order share most of their text, so co-locating them aids compression.
        self._spread = F.xxhash64(
            order_of("order_no"), "order_date", fill_unknown("customer_name")
        )
        self._has_hot_order = bool(self._splits) and _is_skewed(lines, self._spread)
        if self._has_hot_order:
            salt_columns = ("order_no", fill_unknown("product_name"), "total")
            self._spread = F.xxhash64(self._spread, *salt_columns)
        self._lines = self._with_task(lines)
        self._requests: dict[str, DataFrame] = {}

    def place(
        self,
        lines: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add ``TASK_ID_COLUMN`` to typed lines, null-filled or not, and repartition by it.

        ``deduplicate`` groups by line content and ``TASK_ID_COLUMN``. It needs no extra shuffle
        unless a skewed order would overload a task, in which case it runs before repartitioning.
        """
        lines = self._with_task(lines)
        if self._has_hot_order:
            return deduplicate(lines).repartitionById(self._tasks, TASK_ID_COLUMN)
        return deduplicate(lines.repartitionById(self._tasks, TASK_ID_COLUMN))

    def ask_for(self, keys: Iterable[str]) -> None:
        """Register join keys so that one scan of the lines finds the key values each task needs.

        Joins in the same plan then reuse that scan and its shuffles.
        """
        if not (keys := [key for key in keys if key not in self._requests]):
            return
        hashes = F.explode(F.array(*map(_lookup_key_hash, keys)))
        requests = (
            self._lines.select(TASK_ID_COLUMN, _month().alias("_month"), *keys)
            .withColumn("_hash", hashes)
            .groupBy(F.col(TASK_ID_COLUMN).alias("_lookup_task"), "_hash")
            .agg(
                F.min("_month").alias("_first_month"),
                F.max("_month").alias("_last_month"),
            )
        )
        self._requests |= dict.fromkeys(keys, requests)

    def join(
        self,
        partitioned_lines: DataFrame,
        lookup: DataFrame,
        key: str,
        condition: Column | None,
        how: str,
        days: tuple[Column, Column] | None = None,
    ) -> DataFrame:
        """Join partitioned lines to a lookup without reshuffling them; see ``lookup_join``."""
        self.ask_for([key])
        is_requested = _lookup_key_hash(key) == F.col("_hash")
        if days:
            is_requested &= days[0] <= F.unix_date(F.last_day("_last_month"))
            is_requested &= days[1] >= F.unix_date("_first_month")
        partitioned_lookup = (
            lookup.join(self._requests[key].hint("merge"), is_requested)
            .select(*lookup.columns, "_lookup_task")
            .withColumnRenamed(key, "_lookup_key")
            .repartitionById(self._tasks, "_lookup_task")
        )
        join_condition = (F.col(TASK_ID_COLUMN) == F.col("_lookup_task")) & (
            F.col(key) == F.col("_lookup_key")
        )
        if condition is not None:
            join_condition &= condition
        joined = partitioned_lines.join(
            partitioned_lookup.hint("shuffle_hash"), join_condition, how
        )
        return joined.drop("_lookup_key", "_lookup_task")

    def _with_task(self, lines: DataFrame) -> DataFrame:
        num_splits = F.greatest(lookup_by_partition("_month", self._splits), F.lit(1))
        task_id = lookup_by_partition("_month", self._first_tasks) + F.pmod(
            self._spread, num_splits
        )
        # The ID is never null. Mark it non-nullable, or a join would recompute it to filter nulls.
        task_id = F.coalesce(task_id.cast("int"), F.lit(0))
        return (
            lines.withColumn("_month", _month())
            .withColumn(TASK_ID_COLUMN, task_id)
            .drop("_month")
        )


def _month() -> Column:
    return F.trunc("order_date", "month")


def _lookup_key_hash(key: str) -> Column:
    """Hash a join key to keep requests small. A collision only shuffles an unneeded lookup row."""
    return F.xxhash64(F.lit(key), key)


def _is_skewed(lines: DataFrame, value: Column) -> bool:
    """Estimate whether any value has enough lines to fill a task. Affects performance only."""
    fraction = min(1.0, _SAMPLES_PER_TASK / LINES_PER_TASK)
    sample_counts = lines.sample(fraction, seed=0).groupBy(value).count()
    return not sample_counts.filter(
        F.col("count") >= fraction * LINES_PER_TASK
    ).isEmpty()


def _share_out(
    counts: Mapping[Partition, int], cores: int
) -> tuple[dict[Partition, int], dict[Partition, int], int]:
    """Return each month's first task ID, each split month's task count, and the total task count.

    Small months are bin-packed into shared tasks, as long as every core still has work.
    """
    capacity = min(LINES_PER_TASK, sum(counts.values()) / cores)
    first_task_ids = {}
    splits = {}
    num_tasks = 0
    free_capacity = 0
    for month, line_count in sorted(counts.items(), key=lambda item: -item[1]):
        if line_count <= free_capacity:
            first_task_ids[month], free_capacity = (
                num_tasks - 1,
                free_capacity - line_count,
            )
            continue
        if line_count >= 2 * LINES_PER_TASK:
            splits[month] = line_count // LINES_PER_TASK
        first_task_ids[month], free_capacity = num_tasks, capacity - line_count
        num_tasks += splits.get(month, 1)
    # Use at least two tasks, as Spark would reshuffle a single partition before joining it.
    return first_task_ids, splits, max(num_tasks, 2)
