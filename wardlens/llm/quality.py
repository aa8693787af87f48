"""Text quality filtering based on compression ratio.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive text, and a much
higher one indicates encoded data or noise. Fixed-size chunks are checked in addition to the full text, because a
repetitive half and a random half average out to a normal ratio.
"""

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from wardlens.llm.tasks import map_texts
from wardlens.llm.words import WHITESPACE, hash_ngrams, hash_words


class CompressionBand(NamedTuple):
    """Accepted range of compressed-to-original size ratios for texts from ``min_bytes`` up to the next band."""

    min_bytes: int
    lowest: float
    highest: float


# Thresholds for Zstandard level 3. They leave a margin on both sides of Latin prose for scripts with two or three
# bytes per character, and reject base64 (ratio 0.75) at one chunk or longer. The frame header dominates the ratio
# for the shortest texts.
PROSE_BANDS = (
    CompressionBand(0, 0.40, math.inf),
    CompressionBand(128, 0.38, 1.15),
    CompressionBand(256, 0.35, 1.00),
    CompressionBand(512, 0.32, 0.90),
    CompressionBand(1024, 0.29, 0.82),
    CompressionBand(2048, 0.25, 0.74),
    CompressionBand(8192, 0.20, 0.68),
    CompressionBand(65536, 0.15, 0.62),
)

_SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED_AS_CHARACTERS = WHITESPACE + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, odd_chunk_share double, reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them covered
    by duplicate n-grams of length ``repeat_words``. The compression ratio must also fall within the band for the
    text's length, and at most ``max_odd_chunk_share`` of its bytes may be in outlier chunks, whose ratio falls outside
    the band for the chunk's length.
    """

    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30

    def __post_init__(self) -> None:
        lower_bounds = [band.min_bytes for band in self.bands]
        if lower_bounds[:1] != [0] or lower_bounds != sorted(set(lower_bounds)):
            raise ValueError("The bands must start at 0 bytes and rise")

    def measure(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield the quality metrics and filter result for each text."""
        compressor = zstandard.ZstdCompressor(level=self.level)
        for text, word_hashes in zip(texts, hash_words(texts)):
            lines = [line for line in text.split(b"\n") if line.strip(WHITESPACE)]
            n_repeat_words = _words_in_repeated_windows(word_hashes, self.repeat_words)
            base_reason = self._base_fault(len(word_hashes), n_repeat_words)
            ratio, outlier_share, band_reason = (
                self._compression(text, compressor) if text else (None, 0.0, None)
            )
            reason = base_reason or band_reason
            yield (
                len(word_hashes),
                len(text.translate(None, _NOT_COUNTED_AS_CHARACTERS)),
                len(text) - len(text.translate(None, _SYMBOLS)),
                len(lines) - len(set(lines)),
                n_repeat_words,
                base_reason is not None,
                reason is None,
                ratio,
                outlier_share,
                reason,
            )

    def _base_fault(self, n_words: int, n_repeat_words: int) -> str | None:
        if n_words < self.min_words:
            return "too_short"
        return (
            "repeated_words"
            if 100 * n_repeat_words > self.max_repeat_percent * n_words
            else None
        )

    def _band_fault(self, size: int, compressed_size: int) -> str | None:
        band = self.bands[
            bisect.bisect_right(self.bands, size, key=lambda band: band.min_bytes) - 1
        ]
        if compressed_size < band.lowest * size:
            return "repetitive"
        return "incompressible" if compressed_size > band.highest * size else None

    def _compression(
        self, text: bytes, compressor: zstandard.ZstdCompressor
    ) -> tuple[float, float, str | None]:
        compressed_size = len(compressor.compress(text))
        reason = self._band_fault(len(text), compressed_size)
        if len(text) <= self.chunk_bytes:
            return compressed_size / len(text), float(reason is not None), reason
        chunks = (
            text[start : start + self.chunk_bytes]
            for start in range(0, len(text), self.chunk_bytes)
        )
        outlier_bytes = sum(
            len(chunk)
            for chunk in chunks
            if self._band_fault(len(chunk), len(compressor.compress(chunk)))
        )
        if reason is None and outlier_bytes > self.max_odd_chunk_share * len(text):
            reason = "odd_chunks"
        return compressed_size / len(text), outlier_bytes / len(text), reason


def _words_in_repeated_windows(word_hashes: np.ndarray, ngram_size: int) -> int:
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    sorted_hashes = np.sort(ngram_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), ngram_size).sum()) + ngram_size


def _quality_metrics(rules: QualityRules) -> Column:
    return map_texts(rules.measure, _METRICS_SCHEMA, "text")


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics over the full text of each document, without a shuffle.

    Returns one row per input row, even for null or duplicate IDs, with columns ``doc_id``, ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line), ``n_repeat_words``, ``base_failed``, ``kept``, ``ratio``, ``odd_chunk_share`` and ``reason`` (the first
    failed rule). Null or empty texts have zero counts and a null ratio, and are rejected as too short. Values exactly
    at a threshold pass. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _quality_metrics(rules).alias("measures")).select(
        "doc_id", "measures.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`evaluate_quality`, with all columns unchanged."""
    return docs.filter(_quality_metrics(rules)["kept"])
