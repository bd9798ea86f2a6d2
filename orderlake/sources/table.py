"""Tables stored as plain Parquet directories that contain only their current rows.

Spark's built-in overwrite deletes before writing, so an interrupted job loses data, and a job can't
overwrite the table it reads. This module stages writes next to the table and commits by renaming::

    fact_sales/processing_date=2024-03-01/part-....parquet
    _fact_sales/next/              a completed write that is being committed
    _fact_sales/replaced/<time>/   files replaced by a write; never read again, and safe to delete

If a job stops between two renames, the next access to the table completes the commit. Only one job
may use a table at a time.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.dates import date_sql
from orderlake.functions.names import quoted
from orderlake.sources.files import (
    FileEntry,
    FileStore,
    literal_path,
    make_file_timestamp,
)

# The directory name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partition = datetime.date | None
Progress = Mapping[str, Any]

# Parquet readers ignore names that start with an underscore.
_PROGRESS = "_progress.json"
_DISPLACES = "_displaces.json"
_WIDENED = "_widened"

# Used unless the session sets a codec. Spark's default, Snappy, can't compress hexadecimal keys.
_CODEC = "zstd"


class SchemaMismatchError(ValueError):
    """A DataFrame's columns, types or partitioning don't match the target table."""


class Table:
    """A Parquet table at ``path``, unpartitioned or partitioned by one date column.

    Every write accepts ``progress``: small JSON values, such as the last completed load, that are
    committed together with the data. A restarted job reads them to skip work already applied.
    Writes enforce the table's schema unless ``widen`` allows columns to be added or omitted.

    Rows are shuffled by partition before writing to produce fewer, larger files. Disable
    ``rebalance`` if the input is already roughly ordered by partition.
    """

    def __init__(self, spark: SparkSession, path: str, *, rebalance: bool = True):
        self.spark = spark
        self.rebalance = rebalance
        self.path = path.rstrip("/")
        self.store = FileStore(spark, self.path)
        parent, slash, name = self.path.rpartition("/")
        self._beside = f"{parent}{slash}_{name}"
        self.next_path = f"{self._beside}/next"
        self.replaced_path = f"{self._beside}/replaced"
        # Files are immutable, so the cached schema is valid until the table's first file changes.
        self._schema_by_file: dict[str, StructType] = {}

    def as_arranged(self) -> Table:
        """Return this table with rebalancing disabled, for input that is already partitioned."""
        return Table(self.spark, self.path, rebalance=False)

    def exists(self) -> bool:
        """Return whether the directory contains Parquet files, even empty ones."""
        return self._first_file(self._content()) is not None

    def partition_column(self) -> str | None:
        folders = (entry for entry in self._content() if entry.is_folder)
        return next((folder.name.partition("=")[0] for folder in folders), None)

    def partitions(self) -> set[Partition]:
        """Return the existing partition values without listing their files."""
        return set(map(_parse_partition_value, self._content()))

    def files(self) -> dict[Partition, list[FileEntry]]:
        """Return the data files by partition, keyed by None for an unpartitioned table."""
        files = {}
        for entry in self._content():
            entry_files = self._visible(entry.path) if entry.is_folder else [entry]
            files.setdefault(_parse_partition_value(entry), []).extend(entry_files)
        return files

    def progress(self) -> dict[str, Any]:
        self._move_in()
        path = f"{self.path}/{_PROGRESS}"
        return json.loads(self.store.read(path)) if self.store.exists(path) else {}

    def read(self) -> DataFrame:
        """Read the table, partition column last. The result is valid until its files are replaced."""
        return self._read([self.path])

    def read_partitions(self, values: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        paths = [
            entry.path
            for entry in self._content()
            if _parse_partition_value(entry) in values
        ]
        return (
            self._read(paths) if paths else create_empty_df(self.spark, self._schema())
        )

    def recreate(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        progress: Progress | None = None,
    ) -> Table:
        """Replace the data, schema and partitioning, and discard all previous progress."""
        staging_path = self._draft(df, partition_by, is_whole=True)
        fields = sorted(df.schema, key=lambda field: field.name == partition_by)
        self._schema_by_file = {
            self._first_file(self._visible(staging_path)): StructType(fields)
        }
        return self._publish(staging_path, None, progress)

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        widen: bool = False,
        progress: Progress | None = None,
    ) -> Table:
        """Replace all rows."""
        if self.exists():
            self._admit(df, partition_by, widen)
        return self.recreate(
            df, partition_by, progress=self.progress() | dict(progress or {})
        )

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        widen: bool = False,
        progress: Progress | None = None,
    ) -> Table:
        """Append rows, creating the table if it doesn't exist."""
        if not self.exists():
            return self.recreate(df, partition_by, progress=progress)
        has_same_columns = self._admit(df, partition_by, widen)
        staging_path = self._draft(df, partition_by, is_whole=False)
        if not (has_same_columns or self._is_widened()):
            self.store.create(f"{staging_path}/{_WIDENED}", b"")
        return self._publish(staging_path, [], progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: str,
        *,
        including: Iterable[Partition] = (),
        progress: Progress | None = None,
    ) -> Table:
        """Overwrite the partitions in ``df``, plus those in ``including`` even if they get no rows."""
        target_partitions = set(including)
        entries = self._content()
        if not self.exists() or target_partitions.issuperset(
            map(_parse_partition_value, entries)
        ):
            return self.overwrite(df, partition_by, progress=progress)
        self._admit(df, partition_by, widen=False)
        staging_path = self._draft(df, partition_by, is_whole=False)
        target_partitions.update(
            map(_parse_partition_value, self._visible(staging_path))
        )
        to_replace = [
            entry.name
            for entry in entries
            if _parse_partition_value(entry) in target_partitions
        ]
        return self._publish(staging_path, to_replace, progress)

    def record(self, progress: Progress) -> Table:
        """Update the progress of an existing table without writing data."""
        return self._publish(self._draft_path(), [], progress)

    def retire(self) -> None:
        """Archive the whole table, so that the next write recreates it."""
        if self.exists():
            self._set_aside(self.path, f"{self.replaced_path}/{make_file_timestamp()}")

    def _visible(self, folder: str) -> list[FileEntry]:
        return [
            entry for entry in self.store.entries(folder) if entry.name[0] not in "_."
        ]

    def _content(self) -> list[FileEntry]:
        self._move_in()
        return self._visible(self.path)

    def _first_file(self, entries: list[FileEntry]) -> str | None:
        """Return the first Parquet file's name and modification time, searching partitions too."""
        for entry in entries:
            if entry.is_folder:
                if "=" in entry.name and (
                    file_key := self._first_file(self._visible(entry.path))
                ):
                    return file_key
            elif (
                entry.name.endswith(".parquet")
                or self.store.read(entry.path, 4) == b"PAR1"
            ):
                return f"{entry.name} {entry.modified}"
        return None

    def _is_widened(self) -> bool:
        """Return whether the files' schemas differ, so that all their footers must be read."""
        return self.store.exists(f"{self.path}/{_WIDENED}")

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._schema()).option("basePath", self.path)
        return reader.parquet(*map(literal_path, paths))

    def _schema(self) -> StructType:
        """Return the schema of the data files. It is cached because inference runs a Spark job."""
        if (file_key := self._first_file(self._content())) is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if (merge_schema := self._is_widened()) or file_key not in self._schema_by_file:
            df = self.spark.read.parquet(
                literal_path(self.path), mergeSchema=merge_schema
            )
            name, dtype = df.dtypes[-1]
            # Spark can't infer the partition column's type from the null partition alone.
            typed_df = (
                df.withColumn(name, F.lit(None).cast("date")) if dtype == "void" else df
            )
            self._schema_by_file = {file_key: typed_df.schema}
        return self._schema_by_file[file_key]

    def _admit(self, df: DataFrame, partition_by: str | None, widen: bool) -> bool:
        """Validate the schema and partitioning, and return whether the columns match exactly."""
        if partition_by != (partition_column := self.partition_column()):
            raise SchemaMismatchError(
                f"{self.path} is partitioned by {partition_column}"
            )
        existing = {
            field.name: field.dataType.simpleString() for field in self._schema()
        }
        incoming = dict(df.dtypes)
        columns = (
            existing.keys() & incoming.keys()
            if widen
            else existing.keys() | incoming.keys()
        )
        if mismatched := sorted(
            name for name in columns if existing.get(name) != incoming.get(name)
        ):
            raise SchemaMismatchError(
                f"rows differ from {self.path} in {', '.join(mismatched)}"
            )
        return existing == incoming

    def _draft_path(self) -> str:
        return f"{self._beside}/draft-{uuid.uuid4().hex}"

    def _draft(self, df: DataFrame, partition_by: str | None, is_whole: bool) -> str:
        """Write ``df`` to a new staging directory and return its path."""
        staging_path = self._draft_path()
        writer = (
            rebalance_by_partition(df, partition_by) if self.rebalance else df
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        writer.parquet(staging_path, partitionBy=partition_by, compression=codec)
        if is_whole and partition_by and not self._visible(staging_path):
            # Write a zero-row file to preserve the schema of an empty table.
            empty_df = create_empty_df(self.spark, df.drop(partition_by).schema)
            empty_df.write.parquet(f"{staging_path}/{partition_by}={NULL_PARTITION}")
        return staging_path

    def _publish(
        self, staging_path: str, to_replace: list[str] | None, progress: Progress | None
    ) -> Table:
        """Commit a staged write over the entries in ``to_replace``, or the whole table if None."""
        if to_replace is not None:
            if progress:
                progress, to_replace = self.progress() | dict(progress), [
                    *to_replace,
                    _PROGRESS,
                ]
            existing = [
                name for name in to_replace if self.store.exists(f"{self.path}/{name}")
            ]
            self.store.create(
                f"{staging_path}/{_DISPLACES}",
                json.dumps([make_file_timestamp(), existing]).encode(),
            )
        if progress:
            self.store.create(
                f"{staging_path}/{_PROGRESS}", json.dumps(progress).encode()
            )
        self.store.move(staging_path, self.next_path)
        self._move_in()
        return self

    def _move_in(self) -> None:
        """Complete the remaining renames of a pending commit, if there is one."""
        if not self.store.exists(self.next_path):
            return
        if not self.store.exists(f"{self.next_path}/{_DISPLACES}"):
            self._set_aside(self.path, f"{self.replaced_path}/{make_file_timestamp()}")
            self.store.move(self.next_path, self.path)
            return
        timestamp, to_replace = json.loads(
            self.store.read(f"{self.next_path}/{_DISPLACES}")
        )
        for name in to_replace:
            self._set_aside(
                f"{self.path}/{name}", f"{self.replaced_path}/{timestamp}/{name}"
            )
        for entry in self.store.entries(self.next_path):
            target = f"{self.path}/{entry.name}"
            if entry.is_folder and self.store.exists(target):
                for file in self.store.entries(entry.path):
                    self.store.move(file.path, f"{target}/{file.name}")
            elif entry.name != _DISPLACES:
                self.store.move(entry.path, target)
        self._set_aside(self.next_path, f"{self.replaced_path}/{timestamp}/_next")

    def _set_aside(self, source: str, target: str) -> None:
        if self.store.exists(source) and not self.store.exists(target):
            self.store.make_folder(target.rpartition("/")[0])
            self.store.move(source, target)


def _parse_partition_value(entry: FileEntry) -> Partition:
    value = entry.name.partition("=")[2] if entry.is_folder else NULL_PARTITION
    return None if value == NULL_PARTITION else datetime.date.fromisoformat(value)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"NULL::{field.dataType.simpleString()} AS {quoted(field.name)}"
        for field in fields
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def rebalance_by_partition(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Shuffle rows by the partition column. Spark splits large partitions across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df


def lookup_by_partition(
    partition_by: str | None, mapping: Mapping[Partition, int]
) -> Column:
    """Look up each row's partition in ``mapping``, defaulting to 0. Unpartitioned rows use None."""
    partition = quoted(partition_by) if partition_by else date_sql(None)
    pairs = ", ".join(
        f"{date_sql(day)}, {value}L" for day, value in mapping.items() if day
    )
    lookup_sql = f"ifnull(map({pairs})[{partition}], 0L)" if pairs else "0L"
    return F.expr(f"if({partition} IS NULL, {mapping.get(None, 0)}L, {lookup_sql})")


def partition_filter(partition_by: str, values: Collection[Partition]) -> Column:
    """Build a filter that Spark resolves by partition pruning. None selects the null partition."""
    in_values = F.expr(
        f"{quoted(partition_by)} IN ({', '.join(map(date_sql, values or [None]))})"
    )
    return in_values | F.isnull(partition_by) if None in values else in_values
