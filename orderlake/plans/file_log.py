"""Audit log of how each bronze run handled each file, used to trace deliveries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import functions as F

from orderlake.sources.drop_folder import ExportFile, read_exports_by_layout
from orderlake.sources.files import FileStore
from orderlake.sources.table import Table

_FILE_LOG_SCHEMA = """run_no int, file_name string, action string, rows_read long, bronze_rows long,
    bytes long, archived_to string"""


@contextmanager
def logging_files(
    file_log: Table | None, bronze: Table, drop_folder: str, archive_folder: str
) -> Iterator[Callable[[list[ExportFile]], list[ExportFile]]]:
    """Record the enclosed run in ``file_log``, if one is given and the run succeeds.

    The caller passes accepted exports to the yielded callback, which counts their rows in a
    separate scan. Each file in the drop folder is logged as 'archived', 'refused' (invalid header)
    or 'ignored' (unsupported file name). bronze_rows is the table's total row count after the run.
    """
    if file_log is None:
        yield lambda exports: exports
        return
    spark = bronze.spark
    entries = FileStore(spark, drop_folder).entries(drop_folder)
    files_by_name = {entry.name: entry for entry in entries if not entry.is_folder}
    row_counts: dict[str, int] = {}

    def record_accepted(exports: list[ExportFile]) -> list[ExportFile]:
        files_by_name.update((export.file.name, export.file) for export in exports)
        row_counts.update((export.file.name, 0) for export in exports)
        for layout_df in read_exports_by_layout(spark, exports):
            row_counts.update(layout_df.groupBy("file_name").count().collect())
        return exports

    yield record_accepted

    run_no = file_log.progress().get("run_no", 0) + 1
    bronze_rows = bronze.read().count() if bronze.exists() else 0
    records = []
    for name, file in files_by_name.items():
        action = "archived"
        archive_path = f"{archive_folder}/{name}"
        if name not in row_counts:
            action = "refused" if name.endswith(".csv") else "ignored"
            archive_path = None
        records.append(
            (
                run_no,
                name,
                action,
                row_counts.get(name),
                bronze_rows,
                file.size,
                archive_path,
            )
        )
    log_df = spark.createDataFrame(records, _FILE_LOG_SCHEMA).withColumn(
        "logged_at", F.current_timestamp()
    )
    file_log.append(log_df.hint("rebalance"), progress={"run_no": run_no})
