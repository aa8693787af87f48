"""Data-skipping helpers that limit reads of a job's stored history to what a micro-batch can affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, trunc

_MAX_PER_KEY_BOUNDS = 64


def quarter_patient_sort_order() -> list[Column | str]:
    """Return a sort order that lets filters on a recent ``last_day`` or a single patient read few Parquet pages."""
    return [trunc("last_day", "quarter"), "patient_id"]


def lower_bound_filter(bounds_df: DataFrame, key: str, column: str) -> Column:
    """Build a predicate matching at least the rows with ``column >= reach`` for each ``key`` in ``bounds_df``.

    With a single global bound, one late row would force a scan of all later history. The keys with the lowest bounds
    are therefore listed explicitly, and the rest share a tighter bound. Both can skip data using Parquet statistics.
    """
    bound_type = bounds_df.schema["reach"].dataType
    lowest_bounds = (
        bounds_df.orderBy("reach", key)
        .select(key, col("reach").cast("string"))
        .take(_MAX_PER_KEY_BOUNDS + 1)
    )
    if not lowest_bounds:
        return lit(False)
    min_bound_filter, shared_bound_filter = (
        col(column) >= lit(row.reach).cast(bound_type)
        for row in (lowest_bounds[0], lowest_bounds[-1])
    )
    # Use OR because a long IN list would be pushed down only as a min/max range.
    key_filter = (
        expr(
            " OR ".join(
                f"{key} = {row[key]}L" for row in lowest_bounds[:_MAX_PER_KEY_BOUNDS]
            )
        )
        & min_bound_filter
    )
    return (
        shared_bound_filter | key_filter
        if len(lowest_bounds) > _MAX_PER_KEY_BOUNDS
        else key_filter
    )
