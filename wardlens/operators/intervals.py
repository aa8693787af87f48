"""Time interval operators that use sorting and binning to avoid all-pairs joins."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    inline,
    lit,
    make_dt_interval,
    sequence,
    struct,
    unix_date,
    when,
)

from wardlens.operators.frames import union_by_name
from wardlens.operators.ordered import OrderedGroups

# Sort order for equal timestamps: range starts, then points, then range ends. The values also serve as signs.
_OPENS, _POINT, _CLOSES = -1, 0, 1

# Block widths in days for binning intervals. Each interval uses the smallest width at which it spans few blocks.
_BLOCK_DAYS = (32, 2048, 131_072)


def sum_in_ranges(
    df: DataFrame,
    points_df: DataFrame,
    *,
    key: str,
    row_id: str,
    ranges: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Add a column to ``df`` for each named range, summing the points with the same ``key`` that fall within it.

    ``points_df`` has the columns ``key``, ``id``, ``time`` and ``value``. Range bounds are inclusive.
    The sum is 0 if the range is empty, ends before it starts or has a null bound or key.

    Range bounds are sorted together with the points, and each sum is the difference between the running totals at
    its two bounds. The work is linear even when thousands of ranges cover the same points.
    """
    bounds = [
        struct(
            when(start <= end, time).alias("time"),
            lit(side).alias("side"),
            lit(index).alias("range"),
        )
        for index, (start, end) in enumerate(ranges.values())
        for side, time in ((_OPENS, start), (_CLOSES, end))
    ]
    events_df = union_by_name(
        [
            df.select(key, col(row_id).alias("id"), inline(array(*bounds))),
            points_df.select(key, "id", "time", "value", lit(_POINT).alias("side")),
        ]
    ).filter(col("time").isNotNull())
    running_totals_df = OrderedGroups(
        events_df, key, ["time", "side", "id", "range"]
    ).running_sum(col("value"), "total")

    signed_total = when(col("side") == _OPENS, -col("total")).otherwise(col("total"))
    sums_df = (
        running_totals_df.filter(col("side") != _POINT)
        .groupBy(col("id").alias(row_id))
        .agg(
            *[
                F.sum(when(col("range") == index, signed_total)).alias(name)
                for index, name in enumerate(ranges)
            ]
        )
    )
    return df.join(sums_df, row_id, "left").withColumns(
        {name: coalesce(name, lit(0)) for name in ranges}
    )


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], *, max_gap_days: int
) -> DataFrame:
    """Merge intervals with the same keys that overlap or are at most ``max_gap_days`` (1 or more) apart.

    Input and output have the columns ``keys``, ``start``, ``end`` and ``members``, which is summed.

    Intervals that start in the same block of ``max_gap_days`` days always merge. They are pre-aggregated before
    the shuffle, so the size of each window partition is bounded by the date range, even for a hot key.
    """
    if max_gap_days < 1:
        raise ValueError("max_gap_days must be at least 1")
    merge_aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("members").alias("members"),
    ]
    block = floor(unix_date(col("start").cast("date")) / max_gap_days)
    blocks_df = intervals_df.groupBy(*keys, block.alias("block")).agg(*merge_aggs)

    window = Window.partitionBy(*keys).orderBy("block")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_after_gap = col("start") - prev_max_end > make_dt_interval(lit(max_gap_days))
    return (
        blocks_df.withColumn("after_gap", is_after_gap)
        .withColumn(
            "run",
            count_if("after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "run")
        .agg(*merge_aggs)
        .drop("run")
    )


def find_overlapping_pairs(
    intervals_df: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Return overlapping interval pairs with the same ``key``, with the overlap as inclusive ``start`` and ``end``.

    The lower label is in ``label_col`` and the higher in ``other_<label_col>``; intervals with the same label must not
    overlap. When two intervals overlap, one starts within the other. Each start is therefore joined only to the
    intervals covering its block of days, rather than to every interval with the same key.
    """
    start = unix_date("start")
    end = unix_date("end")
    width = col("width")
    selected_width = lit(_BLOCK_DAYS[0])
    for days in _BLOCK_DAYS[1:]:
        selected_width = when(end - start >= days, days).otherwise(selected_width)
    blocks = explode(sequence(floor(start / width), floor(end / width)))
    covered_blocks_df = (
        intervals_df.withColumn("width", selected_width)
        .withColumn("block", blocks)
        .alias("earlier")
    )
    all_widths_df = intervals_df.withColumn("width", explode(lit(list(_BLOCK_DAYS))))
    start_blocks_df = all_widths_df.withColumn("block", floor(start / width)).alias(
        "later"
    )
    return (
        covered_blocks_df.join(start_blocks_df, [key, "width", "block"])
        .filter(
            f"(earlier.start, earlier.{label_col}) < (later.start, later.{label_col}) AND later.start <= earlier.end"
        )
        .selectExpr(
            key,
            f"least(earlier.{label_col}, later.{label_col}) AS {label_col}",
            f"greatest(earlier.{label_col}, later.{label_col}) AS other_{label_col}",
            "later.start AS start",
            "least(earlier.end, later.end) AS end",
        )
    )
