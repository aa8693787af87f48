"""Mixing sources to target weights by Poisson replication, with built-in functions only."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    log,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wardlens.settings import SHUFFLE_PARTITIONS
from wardlens.sources.scratch import materialize, settled

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_RATE = 64
_UNIFORM_BITS = 52


@settled
def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Per ``source``: its ``documents``, their ``bytes``, its target ``share`` and the ``rate`` that meets it.

    The mix is to hold ``epochs`` times the bytes of text in ``docs``. Shares follow ``weights``, scaled to add up
    to 1 over the sources that have any text; a source without a weight gets none. Without ``weights``, they follow
    each source's bytes to the power ``exponent``: 1 keeps the proportions, and 0 makes all sources equal. The null
    source is a source like any other.
    """
    if not all(
        0 <= number < math.inf for number in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    size = coalesce(F.sum(octet_length("text")), lit(0))
    sources = materialize(
        docs.groupBy("source").agg(F.count("*").alias("documents"), size.alias("bytes"))
    )
    weight = when(
        col("bytes") > 0,
        F.pow("bytes", exponent) if weights is None else _source_weight(weights),
    )
    total_weight, total_bytes = sources.agg(F.sum(weight), F.sum("bytes")).first()
    share = coalesce(try_divide(weight, lit(total_weight or 0.0)), lit(0.0))
    rate = coalesce(
        try_divide(share * epochs * (total_bytes or 0), col("bytes")), lit(0.0)
    )
    return sources.withColumns({"share": share, "rate": rate})


def _source_weight(weights: Mapping[str | None, float]) -> Column:
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    table = map_from_arrays(
        lit([*named]).cast("array<string>"),
        lit([*named.values()]).cast("array<double>"),
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        try_element_at(table, "source")
    )


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """The least count whose cumulative Poisson probability reaches ``probability``.

    Terms are built in logarithms, so large means do not underflow. The sum runs ten standard deviations and more past
    the mean, where the tail is below what a double can tell from 1.
    """

    def step(state: Column, count: Column) -> Column:
        total = state["total"] + exp(state["log_term"])
        return struct(
            (state["log_term"] + log(mean / (count + 1))).alias("log_term"),
            total.alias("total"),
            (state["below"] + (total < probability).cast("int")).alias("below"),
        )

    start = struct(
        (-mean).cast("double").alias("log_term"),
        lit(0.0).alias("total"),
        lit(0).alias("below"),
    )
    counts = sequence(lit(0), ceil(mean + 10 * sqrt(mean) + 10).cast("int"))
    return when(mean > 0, aggregate(counts, start, step)["below"]).otherwise(0)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Repeat each document a Poisson number of times, with the mean of :func:`repetition_rates`, and shuffle.

    The result has the input's columns, then ``copy`` (from 1) and ``shuffle_key`` (between 0 and 1), by which it is
    sorted across partitions. Input columns of these two names are replaced. Counts and order depend only on ``seed``,
    ``doc_id`` and ``text``, so a retried task or a rerun gives the same mix. Null ids and null, empty or long texts
    are drawn like any other, repeated rows get equal draws, and an empty table gives no rows.
    """
    rates = repetition_rates(docs, weights, exponent=exponent, epochs=epochs).filter(
        col("rate") > 0
    )
    draw = xxhash64(lit(seed), "doc_id", "text")
    rows = docs.drop("copy", "shuffle_key").select(
        struct("*").alias("row"), draw.alias("draw")
    )
    counted = _join_rates(rows, rates, max_broadcast_bytes).select(
        "row",
        "draw",
        poisson_quantile(col("rate"), _hash_to_uniform(col("draw"))).alias("count"),
    )
    copies = counted.withColumn(
        "copy", explode(when(col("count") > 0, sequence(lit(1), "count")))
    )
    keyed = copies.select(
        "row.*", "copy", _hash_to_uniform(xxhash64("draw", "copy")).alias("shuffle_key")
    )
    # The keys are uniform, so equal ranges are equal partitions, and the sampling pass of a sort is not needed.
    partitions = SHUFFLE_PARTITIONS.of(docs.sparkSession)
    dealt = keyed.repartitionById(
        partitions, floor(col("shuffle_key") * partitions).cast("int")
    )
    return dealt.sortWithinPartitions("shuffle_key")


def _hash_to_uniform(hashed: Column) -> Column:
    return (shiftrightunsigned(hashed, 64 - _UNIFORM_BITS) + 0.5) / float(
        1 << _UNIFORM_BITS
    )


def _join_rates(
    rows: DataFrame, rates: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Broadcast the rates if they are measured to be small; otherwise salt each source by its share of the rows."""
    row_bytes = coalesce(octet_length("source"), lit(0)) + _BYTES_PER_RATE
    size, documents = rates.agg(F.sum(row_bytes), F.sum("documents")).first()
    same_source = col("row.source").eqNullSafe(col("source"))
    if (size or 0) <= max_broadcast_bytes:
        return rows.join(broadcast(rates.select("source", "rate")), same_source)

    # Fewer sources than partitions can each hold more than one partition's share of the rows.
    partitions = SHUFFLE_PARTITIONS.of(rows.sparkSession)
    large = rates.filter(col("documents") * partitions > documents).select(
        xxhash64("source")
    )
    hot = [hashed for (hashed,) in large.take(partitions)]
    salts = sequence(
        lit(0), when(xxhash64("source").isin(hot), partitions - 1).otherwise(0)
    )
    salt = when(
        xxhash64("row.source").isin(hot), pmod("draw", lit(partitions))
    ).otherwise(0)
    salted_rates = rates.select("source", "rate", explode(salts).alias("salt"))
    return rows.join(salted_rates, same_source & (salt == col("salt")))
