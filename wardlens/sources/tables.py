"""Typed access to the declared tables."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Set
from typing import Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens.sources.folders import Folder
from wardlens.sources.footers import read_columns_by_file
from wardlens.sources.schema import (
    CATALOGUE_COLUMNS,
    CHANGE_FEED,
    TABLE_SCHEMAS,
    EVENT_TIME_COLUMNS,
    EXTRACTS,
    MASTER_LIST,
    Table,
)

Location = str | os.PathLike

# A folder of Parquet extracts, or a mapping of table names to DataFrames from any other source (catalog, JDBC, CSV).
Source = Location | Mapping[str, DataFrame]

_READABLE_TABLES = {**TABLE_SCHEMAS, CHANGE_FEED.name: CHANGE_FEED}


@runtime_checkable
class FingerprintedSource(Protocol):
    """A source whose fingerprint lets a restarted job detect whether the data has changed."""

    def fingerprint(self) -> str | None: ...


@runtime_checkable
class PeriodPrunableSource(Protocol):
    """A source that can prune most rows outside a time range without scanning them."""

    def during(
        self, name: str, start: Column, end: Column | None = None
    ) -> DataFrame: ...


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def _require_columns(
    columns: Iterable[str], table: Table, error_suffix: str = ""
) -> None:
    actual_columns = {name.lower() for name in columns}
    if missing := [name for name in table.columns if name not in actual_columns]:
        raise MissingColumnsError(
            f"{table.name} lacks the columns {', '.join(missing)}{error_suffix}"
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select only the columns of ``table``, in schema order and cast to their declared types."""
    _require_columns(df.columns, table)
    return df.selectExpr(
        *[
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        ]
    )


def extract_path(folder: Location, name: str) -> str:
    """Return the path of an extract, which may be a single file or a folder of files."""
    return f"{os.fspath(folder).rstrip('/')}/{name}.parquet"


def verify_extract(
    spark: SparkSession,
    folder: Location,
    extract: Table,
    verified_files: Set[str] = frozenset(),
) -> set[str]:
    """Raise if an extract does not exist or any of its files is missing a column. An empty folder is an empty extract.

    Returns the file paths, which can be passed as ``verified_files`` to skip them in a later call.
    """
    files = set(
        spark.read.schema(extract.ddl)
        .parquet(extract_path(folder, extract.name))
        .inputFiles()
    )
    for file, columns in read_columns_by_file(
        spark, sorted(files - verified_files)
    ).items():
        partition_columns = re.findall(
            r"(\w+)=[^/]*/", file.rpartition(f"/{extract.name}.parquet/")[2]
        )
        _require_columns([*columns, *partition_columns], extract, f" in {file}")
    return files


class Tables(Mapping[str, DataFrame]):
    """A lazily loaded mapping of a source's 13 declared tables and change feed. Can itself be used as a source.

    Files are read with their declared schema, which avoids a Spark job but fills missing columns with nulls.
    With ``strict``, every Parquet footer is checked first and a missing column raises an error instead.
    """

    def __init__(self, spark: SparkSession, source: Source, *, strict: bool = False):
        self.spark = spark
        self._source = source
        self._strict = strict
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        table = _READABLE_TABLES[name]
        if isinstance(self._source, Mapping):
            return conform_to_schema(self._source[name], table)
        if name in CATALOGUE_COLUMNS:
            catalogue_df = self._extract(MASTER_LIST).filter(col("kind") == name)
            return catalogue_df.select(*CATALOGUE_COLUMNS[name]).toDF(*table.columns)
        return self._extract(table)

    def __iter__(self) -> Iterator[str]:
        return iter(_READABLE_TABLES)

    def __len__(self) -> int:
        return len(_READABLE_TABLES)

    def during(self, name: str, start: Column, end: Column | None = None) -> DataFrame:
        """Return the appointments or admissions with an event time in ``[start, end)``; ``end`` is optional.

        For tables written by a job, only the monthly partitions in that range are read.
        """
        supports_pruning = isinstance(self._source, PeriodPrunableSource)
        df = (
            conform_to_schema(
                self._source.during(name, start, end), TABLE_SCHEMAS[name]
            )
            if supports_pruning
            else self[name]
        )
        event_time = col(EVENT_TIME_COLUMNS[name])
        return df.filter(
            event_time >= start
            if end is None
            else (event_time >= start) & (event_time < end)
        )

    def shared(self, build: Callable[["Tables"], DataFrame]) -> DataFrame:
        """Return an aggregate shared by several reports. A job that runs them together may compute it only once."""
        return (
            self._source.shared(build)
            if isinstance(self._source, Tables)
            else build(self)
        )

    def declared(self) -> dict[str, DataFrame]:
        """Load all 13 declared tables and return them by name."""
        return {name: self[name] for name in TABLE_SCHEMAS}

    def register_views(self) -> None:
        """Register each declared table as a temp view of the same name for ``spark.sql``."""
        for name, df in self.declared().items():
            df.createOrReplaceTempView(name)

    def fingerprint(self) -> str | None:
        """Return a string that changes with the extracts, or ``None`` for DataFrames that cannot be fingerprinted."""
        if isinstance(self._source, Mapping):
            return (
                self._source.fingerprint()
                if isinstance(self._source, FingerprintedSource)
                else None
            )
        paths = [extract_path(self._source, name) for name in EXTRACTS]
        return repr([(path, Folder(self.spark, path).stamp()) for path in paths])

    def _extract(self, extract: Table) -> DataFrame:
        if extract.name not in self._opened:
            if self._strict:
                verify_extract(self.spark, self._source, extract)
            path = extract_path(self._source, extract.name)
            self._opened[extract.name] = self.spark.read.schema(extract.ddl).parquet(
                path
            )
        return self._opened[extract.name]
