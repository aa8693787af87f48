"""Top-N, latest-record and ranking operators."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, max_by, struct

from wardlens.operators.joins import join_group_values

# Maps score columns, in order of precedence, to a sort direction such as ``F.desc``.
Ordering = Mapping[str, Callable[[str], Column]]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, with the row number in ``place``.

    Spark also applies this limit before the shuffle (``WindowGroupLimit``), so a hot key shuffles at most
    ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, with nulls sorting lowest.

    Rows are partially aggregated before the shuffle.
    """
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        max_by(non_key_struct, struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )


def _rank_distinct_scores(
    df: DataFrame, group_cols: Sequence[str], ordering: Ordering, output_col: str
) -> DataFrame:
    """Rank each distinct score. Ties are aggregated first, so the window processes one row per score."""
    sort_cols = [direction(column) for column, direction in ordering.items()]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    return (
        df.groupBy(*group_cols, *ordering)
        .count()
        .select(*group_cols, *ordering, rank.alias(output_col))
    )


def rank_within_group(
    df: DataFrame, group_col: str, ordering: Ordering, output_col: str
) -> DataFrame:
    """Add each row's rank within its group. As with SQL ``RANK``, ties share a rank and leave a gap.

    Intended for low-cardinality scores such as counts: n events produce at most sqrt(2n) distinct counts,
    regardless of group size.
    """
    return join_group_values(
        df,
        _rank_distinct_scores(df, [group_col], ordering, output_col),
        [group_col, *ordering],
    )


def rank_overall(
    df: DataFrame, bucket: Column, ordering: Ordering, output_col: str
) -> DataFrame:
    """Add each row's global rank without a single-partition sort.

    ``bucket`` bins the score into a bounded number of values and must be non-decreasing with rank
    (nulls last). Buckets are ranked in parallel; only their row counts are summed in a single partition.
    """
    bucketed_df = df.withColumn("_band", bucket)
    local_ranks = _rank_distinct_scores(bucketed_df, ["_band"], ordering, "_in_band")
    bucket_start_ranks = _rank_distinct_scores(
        bucketed_df, [], {"_band": asc_nulls_last}, "_band_start"
    )
    ranks = join_group_values(local_ranks, bucket_start_ranks, ["_band"]).select(
        *ordering, (col("_band_start") + col("_in_band") - 1).alias(output_col)
    )
    return join_group_values(df, ranks, list(ordering))
