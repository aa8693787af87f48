"""A merge-on-read table that supports upserts and deletes without a full rewrite per batch."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlens.operators.frames import union_by_name
from wardlens.operators.ranking import latest_per_key
from wardlens.settings import BATCHES_PER_COMPACTION, SNAPSHOT_PERCENT
from wardlens.sources.folders import Folder
from wardlens.sources.stored import VersionedTable

SEQUENCE_COLUMN = "_sequence"
DELETED_COLUMN = "_deleted"


def as_changes(
    df: DataFrame, *, sequence: Column | int | None, deleted: Column | bool = False
) -> DataFrame:
    """Add change metadata columns. The highest ``sequence`` wins per key; on a tie, an upsert overrides a delete."""
    return df.withColumns(
        {SEQUENCE_COLUMN: lit(sequence).cast("bigint"), DELETED_COLUMN: lit(deleted)}
    )


class _Segment(NamedTuple):
    """Stored rows that advance the table from version ``after`` to ``version``. A snapshot needs no prior version."""

    after: int
    version: int
    store: VersionedTable


class MergeOnReadTable:
    """A base snapshot plus the deltas of later micro-batches, merged at read time.

    Each micro-batch writes only its own delta. Deltas are compacted periodically, and the snapshot is rewritten only
    once they reach a set percentage of its size. Write volume therefore scales with the changes, not the table size.

    With ``late_changes``, deletes are retained as tombstones so that an older change cannot restore a deleted row.
    With ``sorted_by``, snapshots are globally sorted so that filters on those columns skip most files.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        *,
        sorted_by: Sequence[Column | str] = (),
        late_changes: bool = True,
    ):
        self._folder = folder
        self._keys = list(keys)
        self._sorted_by = list(sorted_by)
        self._late_changes = late_changes
        self._snapshots = VersionedTable(folder / "snapshots")
        self._changes = VersionedTable(folder / "changes")
        self._folds: dict[int, VersionedTable] = {}
        self._replaced: list[_Segment] = []

    def exists(self) -> bool:
        return bool(self._snapshots.versions())

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 if the table does not exist. Any change takes precedence over these rows."""
        if not self.exists():
            self._write_snapshot(as_changes(df, sequence=None), 0)

    def apply(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Idempotently commit the changes (see :func:`as_changes`) as ``version`` and return them as stored."""
        committed_df = self._changes.write(changes_df, version)
        segments = self._parts(version)
        num_uncompacted = sum(segment.store is self._changes for segment in segments)
        if num_uncompacted >= BATCHES_PER_COMPACTION.of(self._folder.spark):
            self._compact(segments, num_uncompacted)
        return committed_df

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return (
            self.read_with_markers(version)
            .filter(~col(DELETED_COLUMN))
            .drop(SEQUENCE_COLUMN, DELETED_COLUMN)
        )

    def read_with_markers(self, version: int | None = None) -> DataFrame:
        """Return the latest record for each key, including tombstones and the change metadata columns."""
        base, *deltas = self._parts(version)
        snapshot_df = self._snapshots.read(base.version)
        if not deltas:
            return snapshot_df
        changes_df = self._rows_of(deltas)
        changed_keys_df = changes_df.select(*self._keys).distinct()
        # Snapshot rows older than every change cannot win the merge, so this scan skips most of the snapshot.
        may_override = (
            col(SEQUENCE_COLUMN) >= changes_df.agg(F.min(SEQUENCE_COLUMN)).scalar()
        )
        conflicting_df = snapshot_df.filter(may_override).join(
            changed_keys_df, self._keys, "left_semi"
        )
        merged_df = self._deciding(conflicting_df.unionByName(changes_df))
        return (
            snapshot_df.join(changed_keys_df, self._keys, "left_anti")
            .unionByName(merged_df)
            .select(*snapshot_df.columns)
        )

    def superseded(self) -> list[str]:
        """Return the folders eligible for cleanup: those needed by neither the current nor the previous version.

        A running job deletes the obsolete folders it wrote itself, but never those left by an earlier run.
        """
        retained = self._parts(None)
        retained += self._parts(max(retained[-1].version - 1, 0))
        return [
            segment.store.path_of(segment.version)
            for segment in self._all_parts()
            if segment not in retained
        ]

    def _fold(self, after: int) -> VersionedTable:
        if after not in self._folds:
            self._folds[after] = VersionedTable(self._folder / f"folded-after-{after}")
        return self._folds[after]

    def _all_parts(self) -> list[_Segment]:
        base_versions = [
            int(name.rpartition("-")[2]) for name in self._folder.find("folded-after-*")
        ]
        return [
            *(
                _Segment(-1, version, self._snapshots)
                for version in self._snapshots.versions()
            ),
            *(
                _Segment(after, version, self._fold(after))
                for after in base_versions
                for version in self._fold(after).versions()
            ),
            *(
                _Segment(version - 1, version, self._changes)
                for version in self._changes.versions()
            ),
        ]

    def _parts(self, version: int | None) -> list[_Segment]:
        """Return the fewest segments needed to reconstruct a version, starting with the snapshot."""
        segments = [_Segment(-1, 0, self._snapshots)]
        for segment in sorted(
            self._all_parts(), key=lambda segment: (segment.after, -segment.version)
        ):
            if segment.version > segments[-1].version and (
                version is None or segment.version <= version
            ):
                segments = (
                    [segment]
                    if segment.store is self._snapshots
                    else [*segments, segment]
                )
        return segments

    def _rows_of(self, segments: Sequence[_Segment]) -> DataFrame:
        stores = dict.fromkeys(segment.store for segment in segments)
        return union_by_name(
            store.read(
                *(segment.version for segment in segments if segment.store is store)
            )
            for store in stores
        )

    def _deciding(self, changes_df: DataFrame) -> DataFrame:
        return latest_per_key(
            changes_df, self._keys, [SEQUENCE_COLUMN, ~col(DELETED_COLUMN)]
        )

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        if not self._late_changes:
            df = df.filter(~col(DELETED_COLUMN))
        if self._sorted_by:
            df = df.orderBy(*self._sorted_by)
        self._snapshots.write(df, version)

    def _compact(self, segments: list[_Segment], num_uncompacted: int) -> None:
        version = segments[-1].version
        sizes = [segment.store.bytes_of(segment.version) for segment in segments]
        if 100 * sum(sizes[1:]) >= SNAPSHOT_PERCENT.of(self._folder.spark) * sizes[0]:
            start_index = 0
            self._write_snapshot(self.read_with_markers(version), version)
        else:
            # To limit write amplification, recompact a segment only when later deltas total at least half its size.
            start_index = len(segments) - num_uncompacted
            while start_index > 1 and sizes[start_index - 1] <= 2 * sum(
                sizes[start_index:]
            ):
                start_index -= 1
            self._fold(segments[start_index].after).write(
                self._deciding(self._rows_of(segments[start_index:])), version
            )
        # Retain one generation of replaced segments for in-flight readers and for a replay of this batch.
        for segment in self._replaced:
            segment.store.discard(segment.version)
        self._replaced = segments[start_index:]
