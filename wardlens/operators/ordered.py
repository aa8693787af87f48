"""Skew-tolerant window functions.

A window processes each group in a single task, which adaptive query execution cannot split. This module
detects hot keys first, range-partitions their rows into consecutive slices, applies the window to each slice,
and merges in the aggregate of the preceding slices. Other keys use a regular window. Both paths produce the
same exact result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from wardlens.settings import HOT_GROUP_ROWS, SHUFFLE_PARTITIONS
from wardlens.sources.scratch import materialize

# Expected number of sampled rows for a group right at the hot-key threshold.
_SAMPLE_ROWS = 100


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Estimate by sampling which keys have too many rows for one task. The estimate only affects performance.

    Returns at most one key per shuffle partition, since any group outside that top set is no larger
    than an average partition.
    """
    spark = df.sparkSession
    threshold = HOT_GROUP_ROWS.of(spark)
    fraction = min(1.0, _SAMPLE_ROWS / threshold)
    sample_counts = (
        df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    )
    hot_key_counts = sample_counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count"), key
    )
    return [row[key] for row in hot_key_counts.take(SHUFFLE_PARTITIONS.of(spark))]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


class OrderedGroups:
    """Window operations over rows grouped by non-null ``key`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within a group, so that even rows with the same timestamp can be split across slices.
    If ``df`` is expensive to compute, pass a cheaper DataFrame with groups at least as large as ``sized_like``.
    To reuse one :func:`find_hot_keys` result across several passes over the same groups, pass it as ``hot``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        *,
        sized_like: DataFrame | None = None,
        hot: list | None = None,
    ):
        self._key = key
        self._order = list(order_by)
        self._ordinary = df.filter(col(key).isNotNull())
        self._sliced = None
        if hot is None:
            hot = find_hot_keys(df if sized_like is None else sized_like, key)
        if hot:
            is_hot = col(key).isin(hot)
            hot_df = df.filter(is_hot).repartitionByRange(
                SHUFFLE_PARTITIONS.of(df.sparkSession), key, *order_by
            )
            self._ordinary = df.filter(~is_hot)
            # Range boundaries are resampled on every evaluation, so materialize to keep the slice IDs stable.
            self._sliced = materialize(
                hot_df.withColumn("_slice", spark_partition_id())
            )

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sum(lit(1), output_col)

    def running_sum(self, value: Column, output_col: str) -> DataFrame:
        """Add the cumulative sum of ``value``, including the current row. Nulls count as 0."""
        return self._scan(
            coalesce(value, lit(0)),
            output_col,
            scan=lambda column, window: F.sum(column).over(_cumulative_window(window)),
            summarize=F.sum,
            carry=lambda column, window: F.sum(column).over(_cumulative_window(window))
            - column,
            combine=lambda slice_sum, offset: slice_sum + offset,
        )

    def running_max(self, value: Column, output_col: str) -> DataFrame:
        """Add the cumulative maximum of ``value``, including the current row. Nulls are ignored."""
        return self._scan(
            value,
            output_col,
            scan=lambda column, window: F.max(column).over(_cumulative_window(window)),
            summarize=F.max,
            carry=lambda column, window: F.max(column).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combine=greatest,
        )

    def with_previous(self, columns: Sequence[str], output_col: str) -> DataFrame:
        """Add a struct of the previous row's ``columns``, or null for the first row of a group."""

        def lag_over(column: Column, window: WindowSpec) -> Column:
            return lag(column).over(window)

        return self._scan(
            struct(*columns),
            output_col,
            scan=lag_over,
            summarize=lambda column: max_by(column, struct(*self._order)),
            carry=lag_over,
            combine=coalesce,
        )

    def _scan(
        self,
        value: Column,
        output_col: str,
        *,
        scan: Callable[[Column, WindowSpec], Column],
        summarize: Callable[[Column], Column],
        carry: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute a prefix scan by applying ``scan`` within each group or slice.

        For hot keys, ``summarize`` aggregates each slice, ``carry`` derives the carry-in from the preceding
        slices' aggregates, and ``combine`` merges it with the result within the slice.
        """
        key_window = Window.partitionBy(self._key)
        regular_df = self._ordinary.withColumn(
            output_col, scan(value, key_window.orderBy(*self._order))
        )
        if self._sliced is None:
            return regular_df

        slice_keys = [self._key, "_slice"]
        slice_aggs = self._sliced.groupBy(*slice_keys).agg(
            summarize(value).alias("_summary")
        )
        carry_df = slice_aggs.select(
            *slice_keys,
            carry(col("_summary"), key_window.orderBy("_slice")).alias("_carry"),
        )
        slice_result = scan(
            value, Window.partitionBy(*slice_keys).orderBy(*self._order)
        )
        hot_df = (
            self._sliced.repartitionById(
                SHUFFLE_PARTITIONS.of(regular_df.sparkSession), "_slice"
            )
            .withColumn(output_col, slice_result)
            # Safe to broadcast: it has fewer than two rows per shuffle partition, regardless of data size.
            .join(broadcast(carry_df), slice_keys)
            .withColumn(output_col, combine(col(output_col), col("_carry")))
        )
        return regular_df.unionByName(hot_df.drop("_slice", "_carry"))
