"""Bronze ingestion from a file stream: every delivered export is appended exactly once.

Spark's file source identifies files by path, and ignores or misreads some names. Each accepted
export is therefore first moved under a unique name to the drop folder's ``intake`` subfolder, which
the stream watches. Once the stream has caught up, every file in it has been ingested.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame

from orderlake.plans.bronze import with_load_metadata, discover_exports
from orderlake.schema import EXPORT_HEADER
from orderlake.sources.drop_folder import (
    encode_file_alias,
    archive_files,
    decode_file_alias,
    read_csv_fields,
)
from orderlake.sources.files import FileStore, literal_path
from orderlake.sources.table import Table
from orderlake.streaming.batches import Batch, start_micro_batch_query

log = logging.getLogger(__name__)

# By default Spark ignores a file whose timestamp is a week older than the newest it has seen.
_NO_AGE_LIMIT = "36500d"


def ingest_new_files(
    bronze: Table,
    drop_folder: str,
    archive_folder: str,
    checkpoint: str,
    files_per_batch: int = 1000,
) -> None:
    """Append the exports that arrived since the last call to bronze, then archive them.

    Each micro-batch becomes one load, ready for ``apply_loads``. Files with an unexpected header
    are skipped and left in the drop folder. A file that reuses a name counts as a new delivery.
    """
    spark = bronze.spark
    intake_path = f"{drop_folder}/intake"
    store = FileStore(spark, drop_folder)
    for export in discover_exports(spark, drop_folder):
        log.info("Reading %s", export.file.path)
        store.make_folder(intake_path)
        store.move(
            export.file.path, f"{intake_path}/{encode_file_alias(export.file.name)}"
        )
    pending_files = [
        replace(file, name=decode_file_alias(file.name))
        for file in store.entries(intake_path)
    ]
    if not pending_files:
        return

    def load_stream(**options) -> DataFrame:
        limits = {"maxFileAge": _NO_AGE_LIMIT, "maxFilesPerTrigger": files_per_batch}
        return spark.readStream.load(literal_path(intake_path), **limits, **options)

    def append_batch(batch: Batch) -> None:
        if batch.is_new_to(bronze):
            batch.append_to(
                bronze, with_load_metadata(batch.rows, batch.number + 1), "order_month"
            )

    stream_df = read_csv_fields(load_stream, EXPORT_HEADER, header=True)
    start_micro_batch_query(
        stream_df, checkpoint, append_batch, interval=None
    ).awaitTermination()

    # After a restart, several pending files may share a name. Archive them oldest first.
    while pending_files:
        oldest_files = set(
            {file.name: file for file in reversed(pending_files)}.values()
        )
        archive_files(spark, list(oldest_files), archive_folder)
        pending_files = [file for file in pending_files if file not in oldest_files]
