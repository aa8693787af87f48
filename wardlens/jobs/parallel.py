"""Submit independent writes concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from wardlens.settings import CONCURRENT_WRITES

Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``func`` for each name in the caller's job group. A failure is raised only after all calls finish."""
    pool = ThreadPoolExecutor(CONCURRENT_WRITES.of(spark))
    try:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
        wait(futures.values())
    finally:
        # If the caller is interrupted, cancel any futures that have not started.
        pool.shutdown(cancel_futures=True)
    return {name: future.result() for name, future in futures.items()}
