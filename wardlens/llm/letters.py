"""Character n-grams of length one to three, each packed losslessly into a single integer."""

import itertools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from wardlens.llm.tasks import slice_batch, utf8

SPACE = ord(" ")

_CODE_BITS = 21
_CODE_MASK = (1 << _CODE_BITS) - 1
_CODE_SHIFTS = (2 * _CODE_BITS, _CODE_BITS, 0)


def to_code_points(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the code points of each lowercased, space-padded text, with a mask of its Unicode letters and marks."""
    normalized = [f" {text.decode(errors='replace').lower()} " for text in texts]
    codes = np.frombuffer("".join(normalized).encode("utf-32-le"), np.int32)
    letter_lookup = np.bincount(codes).astype(bool)
    unique_codes = np.flatnonzero(letter_lookup)
    letter_lookup[unique_codes] = [
        unicodedata.category(chr(code))[0] in "LM" for code in unique_codes.tolist()
    ]
    is_letter = letter_lookup.take(codes)
    bounds = itertools.pairwise(itertools.accumulate(map(len, normalized), initial=0))
    return [(codes[start:end], is_letter[start:end]) for start, end in bounds]


def ngrams(codes: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return all packed n-grams of a code point array, collapsing each run of non-letters to a single space."""
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1]
    unigrams = np.where(is_letter, codes, SPACE)[keep_mask].astype(np.int64)
    bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
    return np.concatenate(
        [unigrams, bigrams, bigrams[:-1] << _CODE_BITS | unigrams[2:]]
    )


def ngram_text(ngram: int) -> str:
    """Decode a packed n-gram to a string."""
    codes = (ngram >> shift & _CODE_MASK for shift in _CODE_SHIFTS)
    return "".join(chr(code) for code in codes if code)


def ngram_codes(ngram: Column) -> list[Column]:
    """Unpack an n-gram into three code points. Shorter n-grams are left-padded with zeros."""
    return [shiftright(ngram, shift).bitwiseAND(_CODE_MASK) for shift in _CODE_SHIFTS]


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a non-empty array in ascending order, and their counts."""
    values = np.sort(values)
    bounds = np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )
    return values[bounds[:-1]], bounds[1:] - bounds[:-1]


def count_ngrams(
    docs: DataFrame,
    label: Column,
    counted_as: Callable[[Column], Column] = lambda ngram: ngram,
) -> DataFrame:
    """Return ``label``, ``ngram`` and ``count``, aggregated over the full text of documents with a non-null label.

    ``counted_as`` may map several n-grams to the same key. Each batch is pre-aggregated, and the shuffle key includes
    the n-gram, so large labels do not cause skew.
    """
    labelled = docs.filter(label.isNotNull()).select(
        label.cast("string").alias("label"), utf8("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_batches, "label string, ngram bigint, count bigint"
    )
    return partial_counts.groupBy("label", counted_as(col("ngram")).alias("ngram")).agg(
        F.sum("count").alias("count")
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in pc.unique(batch["label"]):
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            partial_counts = pa.concat_tables(
                _count_texts(texts[chunk].to_pylist()) for chunk in slice_batch(texts)
            )
            totals = partial_counts.group_by("ngram", use_threads=False).aggregate(
                [("count", "sum")]
            )
            columns = {
                "label": pa.repeat(label, len(totals)),
                "ngram": totals["ngram"],
                "count": totals["count_sum"],
            }
            yield from pa.table(columns).to_batches()


def _count_texts(texts: list[bytes]) -> pa.Table:
    return pa.table(
        unique_counts(
            np.concatenate([*itertools.starmap(ngrams, to_code_points(texts))])
        ),
        names=["ngram", "count"],
    )
