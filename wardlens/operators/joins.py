"""Join helpers compatible with skew join optimization in adaptive query execution (AQE).

None of them forces a join strategy: Spark broadcasts a side that runtime statistics show to be small, and
otherwise shuffles and splits skewed partitions across multiple tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, *, row_id: str
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key``, leaving its columns null for unmatched rows.

    A plain left join shuffles all null keys to one partition. To avoid that skew, they are distributed by ``row_id``.
    """
    join_condition = (coalesce(join_key, row_id) == col("_parent_key")) & col(
        join_key
    ).isNotNull()
    return df.join(
        lookup_df.withColumnRenamed(join_key, "_parent_key"), join_condition, "left"
    ).drop("_parent_key")


def join_group_values(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates back to each row, using null-safe equality on ``keys``.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate on the
    same keys does not. Rebalancing the aggregate (the smaller side) adds the required shuffle.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(
        aggregated_df.withColumnsRenamed(aliases).hint("rebalance"), join_conditions
    ).drop(*aliases.values())
