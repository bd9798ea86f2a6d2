"""Bronze stage: ingest incoming CSV files into a table of raw strings, then archive them.

The table tracks the files of each write until all are archived. If a run is interrupted before
then, the next run only archives the remaining files, so no rows are duplicated or lost to a second
overwrite. Otherwise, every incoming file is ingested, even if it is identical to an earlier one.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.parsing import parse_day_first_date, parse_year_first_date
from orderlake.operators.grouping import union_all
from orderlake.operators.metrics import get_observed_metric
from orderlake.plans.file_log import logging_files
from orderlake.schema import INGESTION_COLUMNS, EXPORT_HEADER
from orderlake.sources.drop_folder import (
    ExportFile,
    archive_files,
    list_exports,
    read_exports_by_layout,
    build_string_schema,
)
from orderlake.sources.table import Table, rebalance_by_partition, create_empty_df

log = logging.getLogger(__name__)

ORDER_DATE = "Order Date"

_UNARCHIVED_FILES_KEY = "unarchived_files"


def discover_exports(
    spark: SparkSession, drop_folder: str, *, any_layout: bool = False
) -> list[ExportFile]:
    """List the files to load: those with the standard header, or any header if ``any_layout``.

    Other files are logged and left in place.
    """
    accepted = []
    for export in list_exports(spark, drop_folder):
        if export.is_standard or (any_layout and export.header):
            accepted.append(export)
        else:
            log.warning(
                "Leaving %s in place; its header is %s", export.file.name, export.header
            )
    if not accepted:
        log.warning("No files to load in %s; bronze is skipped", drop_folder)
    return accepted


def with_processing_date(
    df: DataFrame, run_date: datetime.date | None = None
) -> DataFrame:
    """Add processing_date: the order date if it is in year-first format, otherwise null.

    Rows from a file without an order date column get ``run_date``, which defaults to today.
    """
    if ORDER_DATE in df.columns:
        return df.withColumn("processing_date", parse_year_first_date(ORDER_DATE))
    run_date = run_date or datetime.date.today()
    log.warning("No column %r; using %s as the processing date", ORDER_DATE, run_date)
    return df.withColumn("processing_date", F.lit(run_date))


def with_load_metadata(df: DataFrame, load_id: int) -> DataFrame:
    """Add order_month (null if the order date cannot be parsed) and load_id."""
    month = F.trunc(parse_day_first_date(ORDER_DATE), "month")
    return df.withColumns(
        {"order_month": month, "load_id": F.lit(load_id).cast("long")}
    )


def read_exports(
    spark: SparkSession,
    exports: Sequence[ExportFile],
    known_columns: Sequence[str] = (),
) -> DataFrame:
    """Read all exports as string columns: file_name, the standard columns, then any others."""
    empty_df = create_empty_df(
        spark, build_string_schema(("file_name", *EXPORT_HEADER))
    )
    return union_all([empty_df, *read_exports_by_layout(spark, exports, known_columns)])


def _filter_unloaded_exports(
    bronze: Table, exports: Sequence[ExportFile]
) -> list[ExportFile]:
    loaded_ids = set(bronze.progress().get(_UNARCHIVED_FILES_KEY, ()))
    return [export for export in exports if export.identity not in loaded_ids]


def _build_load_progress(exports: Sequence[ExportFile]) -> dict[str, list[str]]:
    return {_UNARCHIVED_FILES_KEY: [export.identity for export in exports]}


def _write_and_log(
    df: DataFrame, exports: Sequence[ExportFile], write: Callable[[DataFrame], Table]
) -> int:
    for export in exports:
        log.info("Reading %s", export.file.path)
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("rows")))
    row_count = get_observed_metric(observation, "rows")
    columns = [name for name in df.columns if name not in INGESTION_COLUMNS]
    log.info(
        "Bronze: %d files, %d rows, %d columns", len(exports), row_count, len(columns)
    )
    log.info("Bronze columns: %s", ", ".join(columns))
    return row_count


def load_exports(
    bronze: Table,
    exports: Sequence[ExportFile],
    *,
    replace_all: bool = False,
    run_date: datetime.date | None = None,
) -> int:
    """Write the exports using their headers as column names, and return the row count.

    Overwrites the processing_date partitions present in the data, or the whole table if
    ``replace_all`` is set. Writes nothing if an interrupted run has already loaded all the exports
    and only archiving remains.
    """
    if not _filter_unloaded_exports(bronze, exports):
        return 0
    empty_df = create_empty_df(bronze.spark, build_string_schema(EXPORT_HEADER))
    layout_dfs = [empty_df, *read_exports_by_layout(bronze.spark, exports)]
    df = union_all(
        with_processing_date(layout_df, run_date) for layout_df in layout_dfs
    ).drop("file_name")
    # Rebalance so that each task doesn't write a file for every date. Undated rows need no shuffle.
    has_date = F.isnotnull("processing_date")
    df = rebalance_by_partition(df.filter(has_date), "processing_date").union(
        df.filter(~has_date)
    )
    overwrite = bronze.recreate if replace_all else bronze.replace_partitions
    write = partial(
        overwrite,
        partition_by="processing_date",
        progress=_build_load_progress(exports),
    )
    return _write_and_log(df, exports, write)


def archive_loaded(
    bronze: Table, exports: Sequence[ExportFile], archive_folder: str
) -> None:
    """Archive exports already loaded into bronze. Identical files arriving later count as new."""
    archive_files(bronze.spark, [export.file for export in exports], archive_folder)
    if bronze.progress().get(_UNARCHIVED_FILES_KEY):
        bronze.record(_build_load_progress([]))


def run_bronze(
    bronze: Table,
    drop_folder: str,
    archive_folder: str,
    *,
    file_log: Table | None = None,
) -> int | None:
    """Load and archive the standard exports. Return the row count, or None if there are none."""
    with logging_files(
        file_log, bronze, drop_folder, archive_folder
    ) as record_accepted:
        exports = record_accepted(discover_exports(bronze.spark, drop_folder))
        row_count = load_exports(bronze, exports)
        archive_loaded(bronze, exports, archive_folder)
    return row_count if exports else None


def append_bronze(
    bronze: Table,
    drop_folder: str,
    archive_folder: str,
    *,
    any_layout: bool = False,
    file_log: Table | None = None,
) -> int:
    """Append new files as an incremental load to a bronze table partitioned by order_month.

    Rows keep their file_name and get a load_id. With ``any_layout``, columns are resolved by name
    from each file's header and the table schema evolves to include any new columns. Returns the
    number of rows appended.
    """
    spark, row_count = bronze.spark, 0
    with logging_files(
        file_log, bronze, drop_folder, archive_folder
    ) as record_accepted:
        exports = record_accepted(
            discover_exports(spark, drop_folder, any_layout=any_layout)
        )
        if new_exports := _filter_unloaded_exports(bronze, exports):
            load_id = bronze.progress().get("load_id", 0) + 1
            known_columns = (
                bronze.read().columns if any_layout and bronze.exists() else ()
            )
            df = with_load_metadata(
                read_exports(spark, new_exports, known_columns), load_id
            )
            progress = _build_load_progress(exports) | {"load_id": load_id}
            write = partial(bronze.append, partition_by="order_month", widen=True)
            row_count = _write_and_log(
                df, new_exports, partial(write, progress=progress)
            )
        archive_loaded(bronze, exports, archive_folder)
    return row_count


def preview_processing_dates(
    spark: SparkSession, drop_folder: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Count the rows that each pending file would write to each processing_date partition."""
    layout_dfs = [
        with_processing_date(layout_df, run_date).select(
            "file_name",
            "processing_date",
            F.lit(ORDER_DATE not in layout_df.columns).alias("from_run_date"),
        )
        for layout_df in read_exports_by_layout(
            spark, discover_exports(spark, drop_folder, any_layout=True)
        )
    ]
    empty_df = create_empty_df(
        spark, "file_name string, processing_date date, from_run_date boolean"
    )
    df = union_all([empty_df, *layout_dfs])
    return df.groupBy(df.columns).agg(F.count("*").alias("row_count"))
