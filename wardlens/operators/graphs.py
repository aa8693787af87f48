"""Iterative graph algorithms. Each pass is materialized, so losing an executor recomputes at most one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from wardlens.operators.frames import union_by_name
from wardlens.operators.joins import join_group_values, lookup
from wardlens.sources.scratch import materialize, settled

_JUMPS_PER_PASS = 3


@settled
def find_roots(links: DataFrame) -> DataFrame:
    """Resolve a forest of ``node`` to ``parent`` links into rows of ``node``, ``root`` and ``depth``.

    Uses pointer jumping, so the number of passes is logarithmic in the maximum depth. Resolved nodes are not
    rewritten in later passes. Roots have no parent link and are omitted from the result.
    """
    return _resolve_roots(links)


def _resolve_roots(links: DataFrame) -> DataFrame:
    # ``root`` is the furthest ancestor found so far; ``next`` equals it until it is confirmed as the root, then is null.
    pending_df = materialize(
        links.select(
            "node",
            col("parent").alias("root"),
            lit(1).alias("depth"),
            col("parent").alias("next"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    prev_pending_count = None
    while True:
        ancestors_df = union_by_name([pending_df, *resolved_dfs]).toDF(
            "next", "further_root", "further_depth", "further_next"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending_df = lookup(pending_df, ancestors_df, "next", row_id="node").select(
                "node",
                coalesce("further_root", "root").alias("root"),
                (col("depth") + coalesce("further_depth", lit(0))).alias("depth"),
                col("further_next").alias("next"),
            )
        updated_df = materialize(pending_df)
        resolved_dfs.append(updated_df.filter(col("next").isNull()))
        pending_df = updated_df.filter(col("next").isNotNull())
        if not (pending_count := pending_df.count()):
            return union_by_name(resolved_dfs).drop("next")
        # In a forest, every pass resolves at least the shallowest pending node, so no progress implies a cycle.
        if pending_count == prev_pending_count:
            raise ValueError(f"The links of {pending_count} nodes lead into a cycle")
        prev_pending_count = pending_count


def with_tree_sizes(nodes_df: DataFrame) -> DataFrame:
    """Add the tree ``size`` to each (``node``, ``root``) row, and append a row for each root itself."""
    sizes_df = nodes_df.groupBy("root").agg((count("*") + 1).alias("size"))
    return union_by_name(
        [
            join_group_values(nodes_df, sizes_df, ["root"]),
            sizes_df.withColumn("node", col("root")),
        ]
    )


@settled
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node in its component as ``root``.

    Each pass links every node to its smallest neighbour and contracts the resulting trees to their roots, which
    at least halves the node count every two passes. The smallest node of each component is omitted from the result.
    """
    labels_df = None
    edges = materialize(edges.filter(col("a") != col("b")))
    while True:
        links = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("parent")
        )
        roots_df = _resolve_roots(links).drop("depth")
        labels_df = (
            roots_df
            if labels_df is None
            else union_by_name(
                [_replace_with_roots(labels_df, "root", roots_df), roots_df]
            )
        )
        contracted_df = _replace_with_roots(
            _replace_with_roots(edges, "a", roots_df), "b", roots_df
        )
        edges = materialize(contracted_df.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            return labels_df


def _replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = df.join(roots_df.toDF(column, "_root"), column, "left")
    return joined_df.withColumn(column, coalesce("_root", column)).select(*df.columns)
