"""Finding benchmark passages in training documents by spaced seeds, with built-in functions only.

A seed is the hash of the words that a mask picks from consecutive ones, so a changed word under one of the mask's
zeros leaves it as it was. Equal seeds align a document with a benchmark item, and the words around them are then
compared. The masks are checked to hit every possible overlap, which makes the result exact.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardlens.llm.documents import document_fingerprint
from wardlens.operators.sieve import BloomFilter
from wardlens.sources.scratch import materialize, settled


@dataclass(frozen=True)
class OverlapCriteria:
    """Two texts overlap if, lined up, they agree in all but ``substitutions`` of ``window`` consecutive positions.

    Words are runs of letters, marks and digits, in lower case. A benchmark item with too few words for such an overlap
    must occur whole. One with fewer words than the shortest mask spans cannot be told from chance and is ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "11001110011")

    def __post_init__(self) -> None:
        if not all(
            mask and mask[0] == mask[-1] == "1" and set(mask) <= set("01")
            for mask in self.masks
        ):
            raise ValueError("A mask consists of 0 and 1, and begins and ends with 1")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in itertools.combinations(
            range(self.window), min(self.substitutions, self.window)
        ):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"No mask survives substitutions at the positions {changed}"
                )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """One row for each alignment in which a document overlaps an item (``item_id``, ``text``) of ``benchmark``.

    After ``doc_id`` and ``item_id`` come ``doc_word`` and ``item_word`` (where the overlap starts, from 0), ``n_words``
    (up to the end of the last overlapping window) and ``n_substituted`` among them. Texts of any length are searched
    whole. Null, empty and clean texts give no row, nor does an empty table on either side. Null ids are reported as
    they are, repeated rows count once, and other columns are ignored.
    """
    return _find_overlaps(docs, benchmark, overlap).select("id.doc_id", "*").drop("id")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria = OverlapCriteria()
) -> DataFrame:
    """The rows without any of :func:`benchmark_overlaps`, unchanged and with all their columns."""
    return BloomFilter(_find_overlaps(docs, benchmark, overlap).select("id")).without(
        docs, document_fingerprint()
    )


def _word_hashes() -> Column:
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def _extract_seeds(texts: DataFrame, key: str, masks: tuple[str, ...]) -> DataFrame:
    """``key``, ``position`` and ``seed`` for each mask at each position of ``words`` where it fits."""
    position = col("position")
    count = size("words")
    last = count - min(map(len, masks))
    placed = texts.select(
        key, "words", explode(when(last >= 0, sequence(lit(0), last))).alias("position")
    )

    def seed(number: int, mask: str) -> Column:
        picked = (get("words", position + offset) for offset in _mask_offsets(mask))
        return when(position + len(mask) <= count, xxhash64(lit(number), *picked))

    seeds = stack(lit(len(masks)), *itertools.starmap(seed, enumerate(masks)))
    return placed.select(key, "position", seeds.alias("seed")).filter(
        col("seed").isNotNull()
    )


@settled
def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapCriteria
) -> DataFrame:
    items = benchmark.select("item_id", _word_hashes().alias("words")).distinct()
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    item_seeds = materialize(
        _extract_seeds(items, "item", overlap.masks).withColumnRenamed(
            "position", "item_position"
        )
    )

    # The corpus has several seeds per word. Only those that pass a filter of bounded size are shuffled.
    texts = docs.select(document_fingerprint().alias("id"), "text")
    doc_seeds = _extract_seeds(
        texts.withColumn("words", _word_hashes()), "id", overlap.masks
    )
    hits = (
        BloomFilter(item_seeds.select("seed"), keys_per_slot=1)
        .suspects(doc_seeds, col("seed"))
        .join(item_seeds, "seed")
    )
    lined_up = hits.groupBy(
        "id", "item", (col("position") - col("item_position")).alias("shift")
    )
    alignments = materialize(
        lined_up.agg(
            F.min("item_position").alias("first"), F.max("item_position").alias("last")
        )
    )

    suspects = (
        BloomFilter(alignments.select("id"))
        .suspects(texts, col("id"))
        .select("id", _word_hashes().alias("doc_words"))
    )
    excerpts = _trim_to_hit_windows(alignments.join(items, "item"), overlap.window)
    return _verify_alignments(excerpts.join(suspects, "id"), overlap).distinct()


def _trim_to_hit_windows(alignments: DataFrame, window: int) -> DataFrame:
    """Cut each item down to the words that a window around one of its hits can reach."""
    start = greatest(col("first") - window + 1, -col("shift"), lit(0))
    near = F.slice("words", start + 1, col("last") + window - start)
    return alignments.select(
        "id",
        "item_id",
        "shift",
        start.alias("start"),
        near.alias("near"),
        size("words").alias("item_words"),
    )


def _verify_alignments(aligned: DataFrame, overlap: OverlapCriteria) -> DataFrame:
    facing = F.slice("doc_words", col("start") + col("shift") + 1, size("near"))
    # As a step of its own, this leaves a long document behind at the join instead of copying it for every alignment.
    aligned = aligned.withColumn("facing", explode(array(facing)))
    agreeing = zip_with("near", "facing", lambda one, other: one == other)
    equal = array_compact(
        transform(agreeing, lambda same, offset: when(same, col("start") + offset))
    )
    needed = least("item_words", lit(overlap.window - overlap.substitutions))

    # An overlap begins at each equal word that has the needed number of them within one window.
    def opening(position: Column, rank: Column) -> Column:
        return when(get("equal", rank + needed - 1) - position < overlap.window, rank)

    compared = aligned.withColumn("equal", equal).withColumn(
        "ranks", array_compact(transform("equal", opening))
    )
    extent = struct(
        array_min("ranks").alias("low"), (array_max("ranks") + needed - 1).alias("high")
    )
    found = compared.select("*", inline(when(size("ranks") > 0, array(extent))))
    first = get("equal", "low")
    last = get("equal", "high")
    return found.select(
        "id",
        "item_id",
        (first + col("shift")).alias("doc_word"),
        first.alias("item_word"),
        (last - first + 1).alias("n_words"),
        (last - first - (col("high") - col("low"))).alias("n_substituted"),
    )
