"""Fuzzy matching of strings within edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    overlay,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardlens.operators.ordered import find_hot_keys
from wardlens.settings import SHUFFLE_PARTITIONS
from wardlens.sources.scratch import materialize

# Rows with the same text are salted into this many buckets (cells), so no single task writes all of their pairs.
_CELLS_PER_SPELLING = 64


def find_pairs_within_one_edit(df: DataFrame) -> DataFrame:
    """Find row pairs in the same ``block`` whose ``text`` differs by at most one insertion, deletion or substitution.

    ``df`` must have a unique ``id``, a ``block`` and a ``text``, all non-null. The result has ``id``,
    ``other_id`` (the higher of the two), ``block`` and ``distance``.

    Salted buckets of identical texts (cells) are matched by hash before being expanded to rows, so the cost scales
    with the number of true pairs rather than the block size. A final Levenshtein check removes hash collisions.
    """
    salt = pmod(xxhash64("id"), lit(_CELLS_PER_SPELLING))
    candidates = materialize(_find_candidates(df)).withColumn(
        "cell", xxhash64("block", "text", salt)
    )
    left_df = candidates.select("id", "block", "text", "cell")
    right_df = left_df.toDF("other_id", "block", "other_text", "other_cell")
    dedup_condition = (col("cell") != col("other_cell")) | (col("id") < col("other_id"))
    return (
        _find_matching_cells(candidates)
        .join(left_df, "cell")
        # Pin the partition count, or Spark would coalesce based on the input size rather than the output pairs.
        .repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), "block", "other_cell")
        .join(right_df, ["block", "other_cell"])
        .filter(dedup_condition)
        .select(
            least("id", "other_id").alias("id"),
            greatest("id", "other_id").alias("other_id"),
            "block",
            levenshtein("text", "other_text", threshold=1).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Generate a hashed ``variant`` for the full text and each single-character deletion from ``start`` onward.

    ``dropped`` holds the deleted position, or null for the full text. Two texts differ by a substitution if deleting
    the same position makes them equal, and by an insertion if deleting a character from one yields the other.
    """
    past_end = length("text") + 1
    return df.withColumn("position", explode(sequence("start", past_end))).select(
        "*",
        xxhash64("block", overlay("text", lit(""), "position", 1)).alias("variant"),
        nullif("position", past_end).alias("dropped"),
    )


def _find_candidates(df: DataFrame) -> DataFrame:
    """Return the rows that may have a match. Deletions before position ``start`` cannot produce one.

    Hot blocks, with too many variants for one task, are not pruned; the matching step partitions them by variant.
    """
    df = df.select("id", "block", "text", lit(1).alias("start"))
    # A hash can always be collected to the driver, unlike some block values, such as dates outside Python's range.
    block_hash = xxhash64("block")
    is_hot = block_hash.isin(
        find_hot_keys(
            _generate_deletion_variants(df.withColumn("block_hash", block_hash)),
            "block_hash",
        )
    )
    return _filter_by_shared_variant(df.filter(~is_hot)).unionByName(df.filter(is_hot))


def _filter_by_shared_variant(df: DataFrame) -> DataFrame:
    """Keep rows whose text is duplicated or shares a variant with another text.

    ``start`` is set to the first position with a shared variant. Texts are partitioned by block before they are
    exploded, so their variants can be compared without another shuffle.
    """
    # Pin the partition count, or Spark would coalesce based on the size of the texts rather than their variants.
    partitioned_df = df.repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), "block")
    variants = _generate_deletion_variants(
        partitioned_df.withColumn("spelling", xxhash64("block", "text"))
    )
    # Keep the text on one variant only; repeating it on all of them would be quadratic in its length.
    full_text = when(col("dropped").isNull(), col("text")).alias("text")
    is_full_text = col("text").isNotNull()
    variant_window = Window.partitionBy("variant", "block")
    has_duplicate = is_full_text & (count("*").over(variant_window) > 1)
    has_neighbour = F.min("spelling").over(variant_window) != F.max("spelling").over(
        variant_window
    )
    return (
        variants.select("id", "block", full_text, "spelling", "variant", "position")
        .withColumn("shared_at", when(has_duplicate | has_neighbour, col("position")))
        .filter(is_full_text | col("shared_at").isNotNull())
        .select(
            "id",
            "block",
            "text",
            F.min("shared_at")
            .over(Window.partitionBy("spelling", "block"))
            .alias("start"),
        )
        .filter(is_full_text & col("start").isNotNull())
    )


def _find_matching_cells(candidates: DataFrame) -> DataFrame:
    """Return the distinct unordered pairs of ``cell`` and ``other_cell`` within edit distance 1."""
    cells = candidates.groupBy("cell", "block", "text", "start").count()
    variants = _generate_deletion_variants(cells).select(
        "variant", "dropped", "cell", (col("count") > 1).alias("shared")
    )
    same_variant = col("a.variant") == col("b.variant")
    within_one_edit = coalesce(col("a.dropped") == col("b.dropped"), lit(True))
    # Both sides of the self-join use the same columns, so Spark reuses a single shuffle of the variants.
    is_self_match = (col("a.cell") == col("b.cell")) & col("a.shared") & col("b.shared")
    dedup_condition = (col("a.cell") < col("b.cell")) | is_self_match
    # Spark's size estimate ignores the fan-out into variants, so force a sort-merge join to prevent a broadcast.
    matches = (
        variants.alias("a")
        .hint("merge")
        .join(variants.alias("b"), same_variant & within_one_edit & dedup_condition)
    )
    return matches.select("a.cell", col("b.cell").alias("other_cell")).distinct()
