"""Bloom filter pre-filtering, to avoid shuffling wide rows that cannot match a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wardlens.settings import BLOOM_FILTER_SLOTS

_BITS_PER_KEY = 4
_BITS_PER_POSITION = 6


class BloomFilter:
    """A blocked Bloom filter over the single column of ``keys_df``, which should be cheap to recompute.

    The filter is a table of 64-bit slots; at four keys per slot, the false positive rate is about 0.5%. It is
    broadcast, so ``BLOOM_FILTER_SLOTS`` caps the slot count. Beyond the cap, the false positive rate rises and the
    subsequent exact check does more work. The keys are counted unless ``size`` is given, which can be an estimate.
    """

    def __init__(
        self, keys_df: DataFrame, keys_per_slot: int = 4, *, size: int | None = None
    ):
        self._keys = keys_df.toDF("sieve_key")
        size = keys_df.count() if size is None else size
        self._slots = min(
            BLOOM_FILTER_SLOTS.of(keys_df.sparkSession), size // keys_per_slot + 1
        )
        slot, bitmask = self._place(col("sieve_key"))
        self._filter = self._keys.groupBy(slot.alias("sieve_slot")).agg(
            bit_or(bitmask).alias("sieve_bits")
        )

    def suspects(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows that pass the filter: all true matches plus some false positives.

        ``key`` must have the same data type as the filter's keys.
        """
        return self._sift(df, key, "left_semi")

    def strangers(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows that the filter rejects, the complement of :meth:`suspects`."""
        return self._sift(df, key, "left_anti")

    def look_up(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows from :meth:`suspects` with an exact membership flag, ``sieve_found``.

        Materialize the result and pass it to both :meth:`among` and :meth:`without` to save a scan of ``df``
        and a join.
        """
        # Alias the key, or the subquery could resolve its name to the column the filter's keys came from.
        candidates = self.suspects(df, key).withColumn("sieve_probe", key)
        found = self._keys.filter(
            col("sieve_key") == col("sieve_probe").outer()
        ).exists()
        return candidates.withColumn("sieve_found", found).drop("sieve_probe")

    def among(
        self, df: DataFrame, key: Column, lookup_result: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is in the key set (an exact semi join)."""
        return self._decided(df, key, lookup_result, found=True)

    def without(
        self, df: DataFrame, key: Column, lookup_result: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is not in the key set (an exact anti join)."""
        return self.strangers(df, key).union(
            self._decided(df, key, lookup_result, found=False)
        )

    def _decided(
        self,
        df: DataFrame,
        key: Column,
        lookup_result: DataFrame | None,
        *,
        found: bool
    ) -> DataFrame:
        if lookup_result is not None:
            return lookup_result.filter(col("sieve_found") == found).drop("sieve_found")
        join_type = "left_semi" if found else "left_anti"
        return self.suspects(df, key).join(
            self._keys, key == self._keys["sieve_key"], join_type
        )

    def _place(self, key: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(key)
        bitmask = lit(0)
        for i in range(_BITS_PER_KEY):
            position = (
                shiftright(key_hash, _BITS_PER_POSITION * i).bitwiseAND(63).cast("int")
            )
            bitmask = bitmask.bitwiseOR(
                call_function("shiftleft", lit(1).cast("long"), position)
            )
        return (
            pmod(
                shiftright(key_hash, _BITS_PER_POSITION * _BITS_PER_KEY),
                lit(self._slots),
            ),
            bitmask,
        )

    def _sift(self, df: DataFrame, key: Column, join_type: str) -> DataFrame:
        slot, bitmask = self._place(key)
        may_match = (self._filter["sieve_slot"] == slot) & (
            self._filter["sieve_bits"].bitwiseAND(bitmask) == bitmask
        )
        return df.join(broadcast(self._filter), may_match, join_type)
