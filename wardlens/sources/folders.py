"""Minimal file operations for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._location) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile((self / name)._location)

    def stamp(self) -> tuple[int, int, int] | None:
        """Return (modification time, file count, total bytes) for change detection, or None if the path is missing."""
        if not self._files.exists(self._location):
            return None
        summary = self._files.getContentSummary(self._location)
        modified_at = self._files.getFileStatus(self._location).getModificationTime()
        return modified_at, summary.getFileCount(), summary.getLength()


class TempFolder(Folder):
    """A randomly named folder created by this process. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._location)
