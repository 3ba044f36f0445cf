"""Directory operations and I/O for small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

PARQUET_MAGIC = b"PAR1"


class HadoopPath:
    """A path on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def holds_parquet(self) -> bool:
        """Check whether the first data file at or under this path or glob pattern is a Parquet file.

        Like Spark, this skips empty files and hidden files and directories (prefixed with ``_`` or ``.``).
        """
        matches = self._fs.globStatus(self._path)
        if not matches:
            raise FileNotFoundError(f"there is nothing at {self.location}")
        for file_path in self._data_files(
            self._fs.listStatus(self._path) if self.exists() else matches
        ):
            with closing(self._fs.open(file_path)) as stream:
                return bytes(stream.readNBytes(len(PARQUET_MAGIC))) == PARQUET_MAGIC
        return False

    def _data_files(self, statuses: Iterable[Any]) -> Iterator[Any]:
        for status in statuses:
            name = status.getPath().getName()
            if name.startswith(".") or (name.startswith("_") and "=" not in name):
                continue
            if status.isDirectory():
                yield from self._data_files(self._fs.listStatus(status.getPath()))
            elif status.getLen():
                yield status.getPath()

    def subfolders(self) -> list[str]:
        """Return the sorted names of immediate subdirectories, or an empty list if the path does not exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_json(self) -> Any:
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, document: Any) -> None:
        """Write a new JSON file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(json.dumps(document, indent=1).encode())

    def rename(self, target: HadoopPath) -> None:
        """Move this path to ``target``, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.location} to {target.location}")

    def discard_at_exit(self) -> None:
        """Mark a directory just created by this application for deletion on exit."""
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Recursively delete a directory created by this application."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
