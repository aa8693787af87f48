"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

1. Summarize each text once and deduplicate texts with identical shingle sets.
2. Build several trees in which each node samples a few MinHash positions and splits its documents by their tokens at
   those positions. Stop when a node is small or its documents are too similar to split effectively.
3. Compare all pairs within each leaf using a sketch with no false negatives. Each document initially emits only its
   top candidates, which connects a cluster of duplicates with a few edges per document.
4. Where pairs were skipped, compare those that are still in different clusters, in tiles of bounded size.

Every candidate pair is verified against the full shingle sets.
"""

import functools
import math
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    getbit,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardlens.llm.shingles import MINHASH_TOKENS, SUMMARY_SCHEMA, JaccardMatcher
from wardlens.llm.tasks import map_groups, map_texts, utf8
from wardlens.operators.frames import union_by_name
from wardlens.operators.graphs import connected_components
from wardlens.operators.joins import join_group_values, lookup
from wardlens.operators.sieve import BloomFilter
from wardlens.sources.scratch import materialize, settled

RECALL = 0.9999
LEAF_SIZE = 2048

_INITIAL_CANDIDATE_LIMIT = 2
_SIMILARITY_SAMPLE_TOKENS = 48
# Splitting a node is only worthwhile if its children contain less than this fraction of its pairs.
_MAX_BRANCHING_COST_RATIO = 0.8


def forest_shape(threshold: float, recall: float) -> tuple[int, int]:
    """Return the branching factor and tree count needed to reach ``recall`` for pairs at the similarity threshold.

    Two documents take the same branch with probability equal to their similarity. The recall bound holds for paths
    of any depth; most leaves are direct children of a root, where far fewer pairs are missed.
    """
    if not 0 < recall < 1:
        raise ValueError("The recall must lie between 0 and 1")
    branches = math.ceil(1.5 / threshold)
    miss_probability = 0.0
    for _ in range(200):
        miss_probability = (1 - threshold * (1 - miss_probability)) ** branches
    return branches, (
        math.ceil(math.log(1 - recall) / math.log(miss_probability))
        if miss_probability
        else 1
    )


@settled
def near_duplicate_classes(
    docs: DataFrame,
    resemblance: JaccardMatcher = JaccardMatcher(),
    *,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is marked ``kept``.
    Texts are never truncated. Null or blank texts match nothing. Rows with a null ``doc_id`` also match nothing and
    are kept with a null component. Rows sharing a ``doc_id`` are treated as one document with the union of their
    matches. Other columns are ignored, and empty input returns no rows. ``leaf_size`` bounds how many documents a
    task compares at a time.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    summarized = docs.select(
        "doc_id",
        map_texts(resemblance.summaries, SUMMARY_SCHEMA, "text").alias("summary"),
    )
    summaries = materialize(
        summarized.select(
            monotonically_increasing_id().alias("row"), "doc_id", "summary.*"
        )
    )

    sets = summaries.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    groups = sets.groupBy("fingerprint").agg(
        F.min(struct("doc_id", "row")).alias("first"), count("*").alias("n")
    )
    duplicates = join_group_values(
        sets, groups.filter(col("n") > 1), ["fingerprint"]
    ).filter("row != first.row")
    duplicates = materialize(
        duplicates.select(
            "row", col("doc_id").alias("a"), col("first.doc_id").alias("b")
        )
    )

    leaves = _build_leaves(
        sets,
        BloomFilter(duplicates.select("row")),
        *forest_shape(resemblance.threshold, recall),
        leaf_size,
    )
    candidates = _generate_candidate_pairs(
        _tiles_within_blocks(leaves, leaf_size),
        sets,
        resemblance,
        _INITIAL_CANDIDATE_LIMIT,
    )
    components = connected_components(
        union_by_name(
            [
                duplicates.drop("row"),
                _verify_candidate_pairs(candidates, docs, resemblance),
            ]
        )
    )
    result = _assign_components(
        summaries.select("row", "doc_id", "n_shingles"), components
    )

    pending_nodes = union_by_name(
        [candidates.filter("has_more"), leaves.filter(col("size") > leaf_size)]
    ).select("node")
    if not pending_nodes.isEmpty():
        pending_leaves = leaves.join(
            materialize(pending_nodes.distinct()), "node", "left_semi"
        )
        tiles = _tiles_between_clusters(
            materialize(_assign_components(pending_leaves, components)), leaf_size
        )
        if not (
            remaining_pairs := _generate_candidate_pairs(tiles, sets, resemblance, None)
        ).isEmpty():
            cluster_edges = (
                _verify_candidate_pairs(
                    remaining_pairs, docs, resemblance, "class_a", "class_b"
                )
                .drop("a", "b")
                .toDF("a", "b")
            )
            result = _assign_components(
                result, connected_components(cluster_edges), by="component_id"
            )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return result.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: JaccardMatcher = JaccardMatcher(),
    *,
    recall: float = RECALL,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`near_duplicate_classes`, preserving all columns.

    If several rows share a ``doc_id``, keep the one that sorts first when cast to a string.
    """
    clusters = near_duplicate_classes(
        docs, resemblance, recall=recall, leaf_size=leaf_size
    )
    id_counts = (
        clusters.filter(col("doc_id").isNotNull()).groupBy("doc_id", "kept").count()
    )
    affected_ids = materialize(id_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = BloomFilter(affected_ids.select("doc_id")).without(
        docs, col("doc_id").cast("long")
    )
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.select("doc_id", struct("*").alias("row")).join(
        duplicate_ids, "doc_id", "left_semi"
    )
    first_row = min_by("row", col("row").cast("string")).alias("row")
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _token(position: Column) -> Column:
    return get("tokens", pmod(position, lit(MINHASH_TOKENS)).cast("int"))


def _join_summaries(members: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    return members.join(
        BloomFilter(members.select("row")).suspects(
            sets.select("row", *columns), col("row")
        ),
        "row",
    )


@settled
def _build_leaves(
    sets: DataFrame, copies: BloomFilter, branches: int, trees: int, leaf_size: int
) -> DataFrame:
    """Return ``node``, ``size``, ``row`` and ``doc_id`` for the members of each leaf with at least two documents."""
    initial_nodes = [xxhash64(lit(i), _token(lit(i))) for i in range(trees * branches)]
    unique_docs = copies.without(
        sets.select("row", "doc_id", array(*initial_nodes).alias("nodes")), col("row")
    )
    members = unique_docs.select("row", "doc_id", explode_outer("nodes").alias("node"))
    branch_hashes = [xxhash64("node", lit(branch)) for branch in range(branches)]
    children = array(
        *(xxhash64(branch_hash, _token(branch_hash)) for branch_hash in branch_hashes)
    )

    leaves = []
    while True:
        node_sizes = (
            members.groupBy("node")
            .agg(count("*").alias("size"))
            .filter(col("size") > 1)
        )
        level = materialize(join_group_values(members, node_sizes, ["node"]))
        leaves.append(level.filter(col("size") <= leaf_size))
        oversized = level.filter(col("size") > leaf_size)
        if oversized.isEmpty():
            return union_by_name(leaves)
        oversized = _join_summaries(oversized, sets, "tokens")
        oversized = materialize(
            oversized.select(
                *level.columns, children.alias("children"), _low_bits().alias("bits")
            )
        )
        unsplittable = materialize(_find_unsplittable_nodes(oversized, branches))
        leaves.append(
            oversized.join(unsplittable, "node", "left_semi").select(*level.columns)
        )
        members = oversized.join(unsplittable, "node", "left_anti").select(
            "row", "doc_id", explode("children").alias("node")
        )


def _low_bits() -> Column:
    """Pack the lowest hash bit of each of the leading MinHash tokens into a long."""
    tokens = F.slice("tokens", 1, _SIMILARITY_SAMPLE_TOKENS)
    return aggregate(
        tokens,
        lit(0).cast("long"),
        lambda acc, token: 2 * acc + F.hash(token).bitwiseAND(1),
    )


def _find_unsplittable_nodes(members: DataFrame, branches: int) -> DataFrame:
    """Return the nodes whose documents are too similar to benefit from splitting.

    Mean similarity within a node is estimated from the squared bias of each token's bit.
    """
    biases = array(
        *(2 * avg(getbit("bits", lit(i))) - 1 for i in range(_SIMILARITY_SAMPLE_TOKENS))
    )
    similarity = (
        aggregate("biases", lit(0.0), lambda acc, bias: acc + bias * bias)
        / _SIMILARITY_SAMPLE_TOKENS
    )
    node_biases = members.groupBy("node").agg(biases.alias("biases"))
    return node_biases.filter(similarity * branches > _MAX_BRANCHING_COST_RATIO).select(
        "node"
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("node", "doc_id"), num_blocks)


def _tiles_within_blocks(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Assign one tile per leaf, or one per block for oversized leaves. Each leaf is hash-partitioned independently."""
    tile = _block_id(ceil(col("size") / leaf_size))
    return leaves.select("node", tile.alias("tile"), "row", "doc_id").withColumns(
        {"component_id": col("doc_id"), "side": col("row")}
    )


def _assign_components(
    df: DataFrame, roots: DataFrame, by: str = "doc_id"
) -> DataFrame:
    """Set ``component_id`` by looking up the ``by`` column in ``roots``, falling back to that column's own value."""
    with_roots = lookup(df, roots.toDF(by, "root"), by, row_id="row")
    return with_roots.withColumn("component_id", coalesce("root", by)).drop("root")


def _tiles_between_clusters(members: DataFrame, leaf_size: int) -> DataFrame:
    """Build tiles that pair each document outside its leaf's largest cluster with every other document in the leaf."""
    cluster_sizes = members.groupBy("node", "component_id").count()
    node_stats = cluster_sizes.groupBy("node").agg(
        F.max(struct("count", "component_id"))["component_id"].alias("largest"),
        ceil((F.sum("count") - F.max("count")) / leaf_size).alias("outer_blocks"),
        ceil(F.max("count") / leaf_size).alias("inner_blocks"),
    )
    n_outer, n_inner, block, other_block = map(
        col, ["outer_blocks", "inner_blocks", "block", "other"]
    )
    in_largest = col("component_id") == col("largest")
    bucketed = members.join(materialize(node_stats.filter(n_outer > 0)), "node")
    bucketed = bucketed.withColumn(
        "block",
        when(in_largest, n_outer + _block_id(n_inner)).otherwise(_block_id(n_outer)),
    )
    replicated = bucketed.withColumn(
        "other",
        explode(
            sequence(lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1)
        ),
    )
    tile = least(block, other_block) * (n_outer + n_inner) + greatest(
        block, other_block
    )
    side = when(block == other_block, col("row")).otherwise(block)
    return replicated.select(
        "node", tile.alias("tile"), "row", "doc_id", "component_id", side.alias("side")
    )


def _generate_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, resemblance: JaccardMatcher, limit: int | None
) -> DataFrame:
    """Return candidate pairs within each tile that differ in both cluster and side, at most ``limit`` per document."""
    members = _join_summaries(tiles, sets, "n_shingles", "sketch")
    members = members.select(
        "node", "tile", "n_shingles", "doc_id", "component_id", "side", "sketch"
    )
    compare = functools.partial(_compare_tile, resemblance=resemblance, limit=limit)
    schema = "node bigint, a bigint, b bigint, class_a bigint, class_b bigint, has_more boolean"
    return materialize(map_groups(members, ["node", "tile"], compare, schema))


def _compare_tile(
    members: list[tuple], resemblance: JaccardMatcher, limit: int | None
) -> Iterator[tuple]:
    nodes, _, sizes, doc_ids, clusters, sides, sketches = zip(
        *sorted(members, key=itemgetter(2, 3))
    )
    for i, candidates in resemblance.possible_partners(
        np.array(sizes), sketches, [np.array(clusters), np.array(sides)]
    ):
        selected = candidates[:limit].tolist()
        for j in selected:
            yield nodes[0], doc_ids[i], doc_ids[j], clusters[i], clusters[j], len(
                selected
            ) < len(candidates)


def _verify_candidate_pairs(
    candidates: DataFrame,
    docs: DataFrame,
    resemblance: JaccardMatcher,
    *extra_cols: str,
) -> DataFrame:
    """Return the distinct candidate pairs (``a``, ``b``) whose full texts are near-duplicates."""
    candidate_ids = candidates.select(explode(array("a", "b"))).distinct()
    texts = materialize(
        BloomFilter(candidate_ids).suspects(docs, col("doc_id")).distinct()
    )
    pairs = candidates.select("a", "b", *extra_cols).distinct()
    pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return pairs.filter(
        map_texts(resemblance.linked, "boolean", "text_a", utf8("text_b"))
    ).select("a", "b", *extra_cols)
