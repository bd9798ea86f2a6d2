"""List the CSV exports in a drop folder, read them as string columns and archive them."""

from __future__ import annotations

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.functions.names import quoted
from orderlake.schema import INGESTION_COLUMNS, EXPORT_HEADER
from orderlake.sources.files import (
    FileEntry,
    FileStore,
    literal_path,
    make_file_timestamp,
)
from orderlake.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Quotes inside a field are escaped by doubling, so a backslash is a literal character.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# Spark ignores files whose names start with "_" or ".", and can't open names containing a colon.
_UNREADABLE_NAME_PATTERN = re.compile("^[_.]|:")
_ALIAS_PATTERN = r"(?s)[^-]*-(.*)\.alias"

_HEADER_PROBE_BYTES = 4096
_FILE_THREADS = 16


@dataclass(frozen=True)
class ExportFile:
    """An export file and its header column names. An empty file has an empty header."""

    file: FileEntry
    header: tuple[str, ...]

    @property
    def is_standard(self) -> bool:
        return self.header == EXPORT_HEADER

    @property
    def identity(self) -> str:
        """A fingerprint that distinguishes this file from a later one with the same name."""
        return f"{self.file.name}:{self.file.size}:{self.file.modified}"


def list_exports(spark: SparkSession, folder: str) -> list[ExportFile]:
    """List the folder's ``*.csv`` files with their headers, at the cost of one small read per file.

    Spark maps CSV columns by position, so without the headers a file with a different layout would
    be silently misread.
    """
    store = FileStore(spark, folder)
    files = [
        e for e in store.entries(folder) if e.name.endswith(".csv") and not e.is_folder
    ]
    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        return list(
            pool.map(lambda file: ExportFile(file, _read_header(store, file)), files)
        )


def _read_header(store: FileStore, file: FileEntry) -> tuple[str, ...]:
    length = _HEADER_PROBE_BYTES
    while (
        len(lines := store.read(file.path, length).splitlines()) < 2
        and length < file.size
    ):
        length *= 4
    return (
        tuple(lines[0].decode("utf-8-sig", errors="replace").split(","))
        if lines
        else ()
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def encode_file_alias(name: str) -> str:
    """Encode a file name as an alias that Spark can read. ``decode_file_alias`` reverses it."""
    escaped = re.sub(r"[%+:\\*?\[\]{}]", lambda match: f"%{ord(match[0]):02X}", name)
    return f"{make_file_timestamp()}-{escaped}.alias"


def decode_file_alias(alias: str) -> str:
    """Return the original file name from an alias created by ``encode_file_alias``."""
    return unquote(re.fullmatch(_ALIAS_PATTERN, alias)[1])


def _source_file_name() -> Column:
    """Return the original name of each row's source file. Spark reports names percent-encoded."""
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    original_name = F.url_decode(F.regexp_extract(name, _ALIAS_PATTERN, 1))
    return (
        F.when(name.endswith(".alias"), original_name)
        .otherwise(name)
        .alias("file_name")
    )


def read_csv_fields(
    load: Callable[..., DataFrame], columns: Sequence[str], header: bool
) -> DataFrame:
    """Read CSV files via ``load(format=..., ...)``, returning file_name and the fields as strings.

    Empty and space-only lines are skipped. Empty and missing fields are null, extra fields are
    dropped and values are not trimmed. For duplicate column names, the first occurrence is kept.
    """
    schema = build_string_schema(
        f"{name}, repeated at {index}" if name in columns[:index] else name
        for index, name in enumerate(columns)
    )
    csv_df = load(format="csv", schema=schema, header=header, **_CSV_OPTIONS)
    # The CSV reader also skips lines of tabs or other control characters. Read each as one field.
    skipped_df = load(format="text").filter(
        F.col("value").rlike(r"^ *+[\x00-\x20]++\z")
    )
    return csv_df.select(
        _source_file_name(), *map(quoted, dict.fromkeys(columns))
    ).unionByName(
        skipped_df.select(_source_file_name(), F.col("value").alias(columns[0])), True
    )


def read_exports_by_layout(
    spark: SparkSession,
    exports: Sequence[ExportFile],
    known_columns: Sequence[str] = (),
) -> list[DataFrame]:
    """Read exports with ``read_csv_fields``, returning one DataFrame per distinct header."""
    files_by_header = defaultdict(list)
    for export in exports:
        files_by_header[export.header].append(export.file)
    header_names = [name for header in files_by_header for name in header]
    column_map = _resolve_column_names([*EXPORT_HEADER, *known_columns, *header_names])
    return [
        _read_layout(
            spark, files, ",".join(header), [column_map[name] for name in header]
        )
        for header, files in files_by_header.items()
    ]


def _read_layout(
    spark: SparkSession, files: list[FileEntry], header_line: str, columns: list[str]
) -> DataFrame:
    paths = [literal_path(_ensure_readable_path(spark, file)) for file in files]
    # Spark skips a blank header line, so header=True would drop the first data row instead.
    is_blank = max(header_line, default="") <= " "
    df = read_csv_fields(
        lambda **options: spark.read.load(paths, **options),
        columns,
        header=not is_blank,
    )
    if is_blank and header_line.strip(" "):
        header_rows = [(file.name, header_line) for file in files]
        return df.exceptAll(spark.createDataFrame(header_rows, df.schema))
    return df


def _ensure_readable_path(spark: SparkSession, file: FileEntry) -> str:
    """Return the file's path or, if Spark can't read that name, the path of a new scratch copy."""
    if not _UNREADABLE_NAME_PATTERN.search(file.name):
        return file.path
    scratch_path = (
        f"{create_scratch_folder(spark, 'export')}/{encode_file_alias(file.name)}"
    )
    FileStore(spark, file.path).copy(file.path, scratch_path)
    return scratch_path


def _resolve_column_names(names: Iterable[str]) -> dict[str, str]:
    """Map each header name to a unique column name.

    Spark column names are case-insensitive. A name that is empty, reserved or differs from an
    earlier one only by case gets a deterministic hash suffix, so later runs use the same column.
    """
    used_names = {"", "_metadata", "_corrupt_record", *INGESTION_COLUMNS}
    column_map = {}
    for name in dict.fromkeys(names):
        if name.lower() in used_names:
            column_map[name] = f"{name}_{hashlib.sha256(name.encode()).hexdigest()[:6]}"
        else:
            column_map[name] = name
            used_names.add(name.lower())
    return column_map


def archive_files(
    spark: SparkSession, files: Sequence[FileEntry], archive_folder: str
) -> None:
    """Move processed files to the archive, which must be on the drop folder's file system.

    An archived file with the same name is first moved to ``replaced/<time>/``.
    """
    if not files:
        return
    store = FileStore(spark, archive_folder)
    store.make_folder(archive_folder)
    replaced_folder = f"{archive_folder}/replaced/{make_file_timestamp()}"

    def archive_file(file: FileEntry) -> None:
        target = f"{archive_folder}/{file.name}"
        if store.exists(target):
            store.make_folder(replaced_folder)
            store.move(target, f"{replaced_folder}/{file.name}")
        store.move(file.path, target)
        log.info("Archived %s", target)

    with ThreadPoolExecutor(_FILE_THREADS) as pool:
        list(pool.map(archive_file, files))
