"""Materialize intermediate DataFrames as scratch tables on the cluster's shared storage."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.folders import Folder, TempFolder

_SCOPE: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)
_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

# Predicate pushdown skips whole Parquet pages, and a default 20,000-row page can span most of a task's file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without the setting."""
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Folder(spark, path or _get_local_temp_dir())


@functools.cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="wardlens-")


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to the shared folder with the given Parquet ``options`` and read them back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table is
    columnar and has size statistics, which Spark uses to choose join strategies. It is deleted when
    the application or the enclosing :func:`scratch_scope` exits.
    """
    return _write(rows, _SCOPE.get(), **options)


def materialize_sorted(rows: DataFrame) -> DataFrame:
    """Materialize rows already sorted within partitions, using small pages so that range filters can skip data."""
    return materialize(rows, **_SMALL_PAGE_OPTIONS)


def _write(
    rows: DataFrame, scope: list[TempFolder] | None, **options: str
) -> DataFrame:
    folder = TempFolder(get_shared_folder(rows.sparkSession), "wardlens-scratch")
    folder.remove_on_exit()
    if scope is not None:
        scope.append(folder)
    rows.write.options(**options).mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so they do not accumulate in long-running jobs."""
    temp_folders: list[TempFolder] = []
    token = _SCOPE.set(temp_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in temp_folders:
            folder.remove()


def bind_current_scope(
    func: Callable[_Arguments, _Result],
) -> Callable[_Arguments, _Result]:
    """Wrap ``func`` so that tables it materializes on other threads belong to the current :func:`scratch_scope`."""
    context = copy_context()
    return lambda *args, **options: context.copy().run(func, *args, **options)


def settled(build: Callable[_Arguments, DataFrame]) -> Callable[_Arguments, DataFrame]:
    """Decorate a multi-pass function to materialize its result and delete its intermediate tables."""

    @functools.wraps(build)
    def wrapper(*args: _Arguments.args, **options: _Arguments.kwargs) -> DataFrame:
        outer_scope = _SCOPE.get()
        with scratch_scope():
            return _write(build(*args, **options), outer_scope)

    return wrapper
