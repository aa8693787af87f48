"""64-bit hashing of words and word n-grams. Words are byte sequences delimited by ASCII whitespace."""

import itertools

import numpy as np

WHITESPACE = b" \t\n\v\f\r"
CODE_BYTES = 4

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word in ``text``."""
    starts, ends = _find_word_boundaries(np.frombuffer(b" " + text + b" ", np.uint8))
    return starts - 1, ends - 1


def _find_word_boundaries(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = (padded != ord(" ")) & ((padded < ord("\t")) | (padded > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


def word_codes(texts: list[bytes]) -> list[bytes]:
    """Encode each text as ``CODE_BYTES`` hash bytes per word, so n-grams of the same size have equal byte length."""
    return [
        word_hashes.astype(f"<u{CODE_BYTES}").tobytes()
        for word_hashes in hash_words(texts)
    ]


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Return an array of word hashes for each text, in word order."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    starts, ends = _find_word_boundaries(data)

    # Read each word in 8-byte chunks and shift out any bytes past the end of the word.
    chunk_counts = (ends - starts + 7) >> 3
    first_chunk = np.cumsum(chunk_counts) - chunk_counts
    chunk_indices = np.arange(chunk_counts.sum()) - np.repeat(first_chunk, chunk_counts)
    chunk_offsets = np.repeat(starts, chunk_counts) + 8 * chunk_indices
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_offsets).astype(np.uint64)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    chunks = uint64_view[chunk_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes * _GOLDEN_GAMMA), first_chunk
    )

    text_bounds = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    return [
        hashes[start:end] for start, end in itertools.pairwise(text_bounds.tolist())
    ]


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``ngram_size`` consecutive words, in order."""
    num_ngrams = max(0, len(word_hashes) - ngram_size + 1)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= _GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + num_ngrams]
    return hashes
