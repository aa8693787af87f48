"""Task-local helpers for building, summarizing and comparing word shingle sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_128_digest

from wardlens.llm.words import mix64, hash_ngrams, hash_words

MINHASH_TOKENS = 128
SUMMARY_SCHEMA = (
    "n_shingles bigint, fingerprint binary, tokens array<int>, sketch binary"
)

_MULTIPLIERS = (
    mix64(np.arange(1, MINHASH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]
_SHINGLES_PER_BATCH = 1024
_SKETCH_BITS_PER_SHINGLE = 4
_MAX_SKETCH_BITS = 1 << 18


@dataclass(frozen=True)
class JaccardMatcher:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is a sequence of ``shingle_words`` words with ASCII letters lowercased. A shorter text forms a single
    shingle, and a text without words has none. Shingles are compared by their 64-bit hashes.
    """

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie above 0 and up to 1, and a shingle needs a word"
            )

    def shingle_sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for word_hashes in hash_words([text.lower() for text in texts]):
            hashes = np.sort(
                hash_ngrams(
                    word_hashes, min(self.shingle_words, max(1, len(word_hashes)))
                )
            )
            yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def summaries(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield a ``SUMMARY_SCHEMA`` row per text: shingle count, set hash, MinHash signature and parity sketch."""
        for shingles in self.shingle_sets(texts):
            hashes32 = (shingles >> 24).astype(np.uint32)
            yield len(shingles), xxh3_128_digest(
                shingles.tobytes()
            ), _minhash_signature(hashes32), _parity_sketch(hashes32)

    def linked(
        self, left_texts: list[bytes], right_texts: list[bytes]
    ) -> Iterator[bool]:
        """Yield whether each pair of texts meets the Jaccard threshold, using their full shingle sets."""
        threshold = Fraction(str(self.threshold))
        for left, right in zip(
            self.shingle_sets(left_texts), self.shingle_sets(right_texts)
        ):
            n_common = len(np.intersect1d(left, right, assume_unique=True))
            yield n_common > 0 and n_common >= threshold * (
                len(left) + len(right) - n_common
            )

    def possible_partners(
        self, sizes: np.ndarray, sketches: list[bytes], labels: list[np.ndarray]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Given sets sorted by size, yield each one's candidate matches among the later sets, closest first.

        Pairs that share a value in any of ``labels`` are skipped. The Hamming distance between two sketches never
        exceeds the size of their sets' symmetric difference, so the sketch filter has no false negatives.
        """
        max_distance = (1 - self.threshold) / (1 + self.threshold) + 1e-9
        stops = np.searchsorted(sizes, sizes / self.threshold + 1e-6, "right")
        widths = np.array([len(sketch) // 8 for sketch in sketches])
        for width in sorted(set(widths.tolist())):
            indices = np.flatnonzero(widths == width)
            offset = indices[0]
            folded = np.stack(
                [
                    _fold_sketch(sketch, width)
                    for sketch in sketches[offset : stops[indices[-1]]]
                ]
            )
            for i in indices[stops[indices] > indices + 1].tolist():
                candidates = np.arange(i + 1, stops[i])
                for label in labels:
                    candidates = candidates[label[candidates] != label[i]]
                hamming_distances = np.bitwise_count(
                    folded[candidates - offset] ^ folded[i - offset]
                ).sum(axis=1)
                distances = hamming_distances / (sizes[candidates] + sizes[i])
                if (is_close := distances <= max_distance).any():
                    yield i, candidates[is_close][
                        np.argsort(distances[is_close], kind="stable")
                    ]


def _minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each pseudorandom permutation."""
    signature = np.full(MINHASH_TOKENS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        signature = np.minimum(
            signature,
            (_MULTIPLIERS * (shingles[start : start + _SHINGLES_PER_BATCH] | 1)).min(
                axis=1
            ),
        )
    return signature.view(np.int32)


def _parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap where each shingle flips one bit. Its power-of-two size allows XOR-folding to smaller sizes."""
    n_bits = min(
        _MAX_SKETCH_BITS,
        max(64, 1 << (_SKETCH_BITS_PER_SHINGLE * len(shingles)).bit_length()),
    )
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits).astype(np.uint8) & 1
    ).tobytes()


def _fold_sketch(sketch: bytes, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
