"""Minimal wrapper around the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Deletion is not supported."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(location)
        self._system = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def address(self) -> str:
        """Return the fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._root).toString()

    def holds(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists in this directory."""
        return self._system.exists(self._path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the directory is missing."""
        if not self._system.exists(self._root):
            return []
        entries = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in entries if not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it exists."""
        temp_path = self._path(self._root, f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(
                f"{self.address()}/{name} was written by another run."
            )
