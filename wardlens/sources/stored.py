"""Versioned Parquet tables that are replaced atomically.

Overwriting a folder leaves no readable data if the job fails mid-write. Instead, each write goes to a new
folder, ``<table>/v<number>-<random>``, which is committed only once Spark writes its ``_SUCCESS`` marker.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.sources.folders import Folder, TempFolder

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _version_prefix(version: int) -> str:
    return f"v{version:08d}"


class VersionedTable:
    """A table stored as numbered versions. Concurrent writers are not supported."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._schema: StructType | None = None
        self._written: dict[int, TempFolder] = {}

    def versions(self) -> list[int]:
        """Return the committed version numbers."""
        return [
            int(marker.partition("-")[0][1:])
            for marker in self._folder.find("v[0-9]*-*/_SUCCESS")
        ]

    def write(
        self, df: DataFrame, version: int, *, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` as ``version`` and read it back. Idempotent: a committed version is never overwritten."""
        self._schema = df.schema
        if self.path_of(version) is None:
            target = TempFolder(self._folder, _version_prefix(version))
            writer = df.write.partitionBy(partition_by) if partition_by else df.write
            writer.option(_SUCCESS_MARKER_OPTION, "true").mode("append").parquet(
                target.path
            )
            self._written[version] = target
        return self.read(version)

    def read(self, *versions: int) -> DataFrame:
        """Read the given versions, defaulting to the latest."""
        paths = {
            version: self.path_of(version)
            for version in versions or [max(self.versions(), default=0)]
        }
        if missing := [version for version, path in paths.items() if path is None]:
            raise FileNotFoundError(
                f"{self._folder.path} has no complete version {missing[0]}"
            )
        reader = self._folder.spark.read
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.parquet(*paths.values())

    def path_of(self, version: int) -> str | None:
        """Return the path to a version's plain Parquet files, or ``None`` if it is not committed."""
        markers = self._folder.find(f"{_version_prefix(version)}-*/_SUCCESS")
        return (
            f"{self._folder.path}/{markers[0].removesuffix('/_SUCCESS')}"
            if markers
            else None
        )

    def bytes_of(self, version: int) -> int:
        """Return the size of a committed version in bytes."""
        _, _, size = Folder(self._folder.spark, self.path_of(version)).stamp()
        return size

    def discard(self, version: int) -> None:
        """Delete a version if this instance wrote it. Versions from other runs are never deleted."""
        if version in self._written:
            self._written.pop(version).remove()
