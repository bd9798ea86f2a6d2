"""Exactly-once writes from micro-batches.

After a restart, Spark replays its last micro-batch. Each table commits the ID of its latest batch
together with that batch's rows, so it can distinguish a replay from a new batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.maintenance import compact_tables
from orderlake.sources.table import Progress, Table

BATCHES_PER_MAINTENANCE = 100


@dataclass(frozen=True)
class Batch:
    """A micro-batch of the stream whose checkpoint location is ``checkpoint``."""

    rows: DataFrame
    number: int
    checkpoint: str

    @property
    def label(self) -> str:
        return f"Batch {self.number}"

    @property
    def progress(self) -> Progress:
        return {self.checkpoint: self.number}

    def is_new_to(self, table: Table) -> bool:
        last_batch_id = table.progress().get(self.checkpoint, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of {self.checkpoint}; was that reset?"
            )
        return last_batch_id < self.number

    def append_to(self, table: Table, df: DataFrame, partition_by: str) -> None:
        """Append this batch's output to the table, and periodically compact small files."""
        table.append(df, partition_by, progress=self.progress)
        if (self.number + 1) % BATCHES_PER_MAINTENANCE == 0:
            compact_tables([table])


def start_micro_batch_query(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[Batch], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch.

    With an ``interval`` such as '1 minute', the query runs until stopped. Without one, it processes
    the available data and terminates, which suits a scheduled job. Spark computes all columns of
    ``stream_df`` for every action on a batch, so select only the columns that are needed.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(
            lambda df, batch_id: process_batch(Batch(df, batch_id, checkpoint))
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
