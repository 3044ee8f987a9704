"""File utilities for any storage Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, as required by libraries outside Spark."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def size_of_matches(self, pattern: str) -> int:
        """Return the total size in bytes of all files and directories matching a glob."""
        matches = self._system.globStatus(self._path(pattern)) or ()
        return sum(self.size(match.getPath().toString()) for match in matches)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(f"{posixpath.dirname(path)}/{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)
