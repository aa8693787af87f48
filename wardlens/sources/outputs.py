"""Batch job output folders, whose tables are versioned and published atomically as a set."""

import hashlib
import logging
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.functions.dates import year_month_key, one_microsecond
from wardlens.sources.folders import Folder, TempFolder
from wardlens.sources.schema import TABLE_SCHEMAS, EVENT_TIME_COLUMNS, Table
from wardlens.sources.scratch import get_shared_folder
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import Location, Tables

logger = logging.getLogger(__name__)

_RUN_LOG_DIR = "_runs"
_FINISHED = "finished"
_MONTH_COLUMN = "event_month"


def resolve_output_folder(
    spark: SparkSession, output_dir: Location | None, job_name: str
) -> Folder:
    """Return the folder at ``output_dir`` if given; otherwise create one under the cluster's shared folder."""
    folder = (
        TempFolder(get_shared_folder(spark), job_name)
        if output_dir is None
        else Folder(spark, output_dir)
    )
    logger.info("%s writes to %s", job_name, folder.path)
    return folder


def _read_run_log(folder: Folder) -> list[tuple[int, str]]:
    entries = [name.partition(".") for name in (folder / _RUN_LOG_DIR).find("[0-9]*")]
    return [(int(run_number), event) for run_number, _, event in entries]


class Run:
    """Context manager for one job run. Its tables are published together when the block exits without error.

    Run *n* writes version *n* of each table. If the last run was interrupted and had the same job, inputs and
    parameters, it is resumed under the same number: completed tables are reused and only the rest are computed.
    """

    def __init__(
        self,
        job_name: str,
        inputs: Tables,
        output_dir: Location | None,
        **parameters: object,
    ):
        self._folder = resolve_output_folder(inputs.spark, output_dir, job_name)
        run_signature = repr(
            (job_name, inputs.fingerprint() or uuid.uuid4(), sorted(parameters.items()))
        )
        self._started = (
            f"started-{hashlib.sha256(run_signature.encode()).hexdigest()[:16]}"
        )
        run_log = _read_run_log(self._folder)
        last_run = max((run_number for run_number, _ in run_log), default=0)
        is_resumable = (last_run, self._started) in run_log and (
            last_run,
            _FINISHED,
        ) not in run_log
        self.number = last_run if is_resumable else last_run + 1

    def __enter__(self) -> "Run":
        self._record(self._started)
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self._record(_FINISHED)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table for this run and return the stored data."""
        return VersionedTable(self._folder / name).write(df, self.number)

    def store_declared(self, table: Table, df: DataFrame) -> DataFrame:
        """Write a declared table with each file sorted by primary key, partitioning event tables by month.

        This enables row group skipping for key lookups and partition pruning for date range reports.
        """
        if table.name not in EVENT_TIME_COLUMNS:
            return self.store(table.name, df.sortWithinPartitions(table.key))
        sorted_df = df.withColumn(
            _MONTH_COLUMN, year_month_key(EVENT_TIME_COLUMNS[table.name])
        ).sortWithinPartitions(_MONTH_COLUMN, table.key)
        return (
            VersionedTable(self._folder / table.name)
            .write(sorted_df, self.number, partition_by=_MONTH_COLUMN)
            .drop(_MONTH_COLUMN)
        )

    def _record(self, event: str) -> None:
        (self._folder / _RUN_LOG_DIR).mark(f"{self.number:08d}.{event}")


class PublishedTables(Mapping[str, DataFrame]):
    """The tables of the latest finished run in an output folder. Any report can use a load job's tables as a source."""

    def __init__(self, spark: SparkSession, output_dir: Location):
        folder = Folder(spark, output_dir)
        finished_runs = [
            run_number
            for run_number, event in _read_run_log(folder)
            if event == _FINISHED
        ]
        if not finished_runs:
            raise FileNotFoundError(f"No run has finished in {folder.path}")
        self._spark = spark
        self._opened: dict[str, DataFrame] = {}
        self.number = max(finished_runs)
        paths = {
            name: VersionedTable(folder / name).path_of(self.number)
            for name in folder.find("[a-z]*")
        }
        self.paths = {name: path for name, path in paths.items() if path}

    def __getitem__(self, name: str) -> DataFrame:
        return self._as_stored(name).drop(_MONTH_COLUMN)

    def __iter__(self) -> Iterator[str]:
        return iter(self.paths)

    def __len__(self) -> int:
        return len(self.paths)

    def fingerprint(self) -> str:
        """Return a fingerprint of the table paths. Published folders are immutable, so paths identify the content."""
        return repr(self.paths)

    def during(self, name: str, start: Column, end: Column | None = None) -> DataFrame:
        """Read a table, pruning month partitions that end before ``start`` or begin at or after ``end``, if given."""
        df = self._as_stored(name)
        if _MONTH_COLUMN not in df.columns:
            return df
        df = df.filter(col(_MONTH_COLUMN) >= year_month_key(start))
        return (
            df
            if end is None
            else df.filter(
                col(_MONTH_COLUMN) <= year_month_key(end - one_microsecond())
            )
        ).drop(_MONTH_COLUMN)

    def _as_stored(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read
            if name in EVENT_TIME_COLUMNS and not Folder(
                self._spark, self.paths[name]
            ).find("*.parquet"):
                # The table is partitioned by month. If it is empty, there is no file to infer the schema from.
                reader = reader.schema(
                    f"{TABLE_SCHEMAS[name].ddl}, {_MONTH_COLUMN} int"
                )
            self._opened[name] = reader.parquet(self.paths[name])
        return self._opened[name]
