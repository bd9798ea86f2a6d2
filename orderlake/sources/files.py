"""File operations using the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import datetime
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. ``modified`` is in seconds since the epoch."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified: float


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_file_timestamp() -> str:
    """Return the current UTC time as a sortable timestamp for file names."""
    return f"{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}"


class FileStore:
    """A wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._copy = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """Return the folder's entries sorted by name, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = []
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            modified = status.getModificationTime() / 1000
            entries.append(
                FileEntry(
                    name,
                    f"{folder}/{name}",
                    status.isDirectory(),
                    status.getLen(),
                    modified,
                )
            )
        return sorted(entries, key=lambda entry: entry.name)

    def read(self, path: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file."""
        stream = self._system_for(path).open(self._path(path))
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system_for(path).create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to an unused path in an existing folder on this file system."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system_for(source, target).rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file to a new path on any file system."""
        conf = self._fs.getConf()
        target_path = self._path(target)
        source_fs = self._system_for(source)
        target_fs = target_path.getFileSystem(conf)
        self._copy(source_fs, self._path(source), target_fs, target_path, False, conf)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Only used on folders the library created in the same run."""
        self._fs.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._fs.deleteOnExit(self._path(folder))

    def _system_for(self, *paths: str):
        """Return the file system to use for ``paths``.

        Local files with a colon in their name need the raw file system, because Hadoop can't build
        checksum file names for them.
        """
        has_colon = any(":" in path.rpartition("/")[2] for path in paths)
        return (
            self._fs.getRaw()
            if has_colon and self._fs.getScheme() == "file"
            else self._fs
        )
