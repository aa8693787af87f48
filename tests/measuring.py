"""Helpers for reading scan, shuffle and join metrics from executed Spark plans."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def _walk_plan(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    else:
        yield plan
        for index in range(plan.children().size()):
            yield from _walk_plan(plan.children().apply(index))


def _find_executed_operators(df: DataFrame, prefix: str) -> list:
    df.collect()
    return [
        node
        for node in _walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().startswith(prefix)
    ]


def rows_scanned(df: DataFrame, column: str) -> int:
    """Execute ``df`` and return the total row count of the Parquet scans that read ``column``."""
    scans = [
        scan
        for scan in _find_executed_operators(df, "Scan parquet")
        if column in scan.schema().fieldNames()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def rows_shuffled(df: DataFrame, column: str) -> int:
    """Execute ``df`` and return the number of rows written by shuffles that include ``column``."""
    shuffles = [
        shuffle
        for shuffle in _find_executed_operators(df, "Exchange")
        if column in shuffle.schema().fieldNames()
    ]
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


def max_broadcast_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the row count of its largest broadcast table."""
    broadcasts = _find_executed_operators(df, "BroadcastExchange")
    return max(
        (
            broadcast.metrics().apply("numOutputRows").value()
            for broadcast in broadcasts
        ),
        default=0,
    )


def merge_join_tasks(df: DataFrame) -> list[int]:
    """Execute ``df`` and return the task count of each sort-merge join."""
    return [
        join.outputPartitioning().numPartitions()
        for join in _find_executed_operators(df, "SortMergeJoin")
    ]


@contextmanager
def measured_writes(measure: Callable[[DataFrame], object]) -> Iterator[list]:
    """Yield a list that collects ``measure(df)`` for every Parquet write in the block, including intermediate ones."""
    original_write = DataFrameWriter.parquet
    measurements = []

    def measure_and_write(writer: DataFrameWriter, path: str) -> None:
        measurements.append(measure(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", measure_and_write):
        yield measurements
