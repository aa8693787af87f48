"""PageRank with a guaranteed error bound. Each pass is materialized, so losing an executor costs at most one pass."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, count, expr

from wardlens.operators.frames import union_by_name
from wardlens.sources.scratch import materialize, settled

_ITERATIONS_PER_PASS = 7

# A node's outgoing edges are salted into buckets of roughly this size for the join with its score.
_EDGES_PER_SALT_BUCKET = 10_000

# Below this tolerance, floating-point noise could prevent convergence.
_MIN_TOLERANCE = 1e-9


@settled
def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute weighted PageRank, returning ``node`` and a ``score`` with a relative error of at most ``tolerance``.

    ``edges`` must have ``source``, ``target`` and a positive ``weight``, and may only reference rows of ``nodes``.
    Dangling nodes (no outgoing edges) distribute their score uniformly across all nodes.

    The uniform teleport term only scales the solution of ``score = teleport + damping * inflow``. It can therefore
    be held fixed for several iterations, which then form a single query plan, and the scores are normalized at the end.
    """
    if not 0 <= damping < 1 or tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"damping must lie in [0, 1) and tolerance must be at least {_MIN_TOLERANCE}"
        )
    if not (num_nodes := nodes.count()):
        return nodes.selectExpr("node", "0.0D AS score")

    # Spark infers this filter for all but the last iteration. Making it explicit lets them reuse one shuffle of links.
    links = materialize(_normalize_edge_weights(nodes, edges)).filter(
        col("target").isNotNull()
    )
    scores = links.filter(col("bundles").isNotNull()).selectExpr(
        "source AS node", "1.0D AS score", "bundles"
    )
    teleport = 1 - damping
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            scores = _propagate_scores(scores, links, teleport, damping)
        scores = materialize(scores)
        stats = scores.agg(
            F.sum("score").alias("total"),
            avg(col("score") - col("before")).alias("mean_growth"),
            F.max(_scaled_residual(teleport, damping, num_nodes)).alias("unrest"),
        ).first()
        if stats.unrest <= tolerance / (4 + 3 * tolerance):
            return scores.select("node", (col("score") / stats.total).alias("score"))
        # The total score is the slowest part to converge, so adjust the teleport term to hold it steady.
        teleport -= stats.mean_growth


def _scaled_residual(teleport: float, damping: float, num_nodes: int) -> Column:
    """Return a node's residual (its latest score change), scaled for the convergence check.

    If no scaled residual exceeds ``u``, the relative error of each final score is at most ``4u / (1 - 3u)``.

    The error is the residual plus its repeated propagation through the graph. Residuals of ``u * teleport`` at every
    node sum to ``u`` times the exact scores. So do residuals of ``u * score / decay_steps``, because the propagated
    scores never exceed the scores themselves and damping makes them negligible within ``decay_steps`` iterations.
    Allowing for both terms keeps the threshold attainable for high-degree nodes.
    """
    decay_steps = (math.log(num_nodes / (1 - damping)) + 2) / (1 - damping)
    return F.abs(col("score") - col("before")) / (
        teleport + col("before") / decay_steps
    )


def _normalize_edge_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Normalize edge weights per source and add a salt, ``bundle``, that spreads high-degree nodes across tasks.

    Each node also gets a zero-weight self-loop, which keeps it in every iteration and stores its number of
    salt buckets in ``bundles``.
    """
    num_buckets = ceil(count("*") / _EDGES_PER_SALT_BUCKET).alias("bundles")
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow"), num_buckets)
    )
    normalized_edges = edges.join(out_weights, "source").selectExpr(
        "source",
        "target",
        "weight / outflow AS share",
        "pmod(xxhash64(target), bundles) AS bundle",
    )
    self_loops = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    ).selectExpr(
        "node AS source",
        "node AS target",
        "0.0D AS share",
        "0L AS bundle",
        "coalesce(bundles, 1) AS bundles",
    )
    return union_by_name([normalized_edges, self_loops])


def _propagate_scores(
    scores: DataFrame, links: DataFrame, teleport: float, damping: float
) -> DataFrame:
    salted_scores = scores.selectExpr(
        "node AS source", "explode(sequence(0L, bundles - 1)) AS bundle", "score"
    )
    return (
        links.join(salted_scores, ["source", "bundle"])
        .groupBy(col("target").alias("node"))
        .agg(
            (teleport + damping * expr("sum(score * share)")).alias("score"),
            expr("max(score) FILTER (WHERE source = target) AS before"),
            expr("max(bundles) AS bundles"),
        )
    )
