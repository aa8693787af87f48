"""Task-local repeat detection: split texts into segments and scan a bucket's enhanced suffix array."""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Sentinel for positions before the start or past the end of a text.
NO_BYTE = -1

_BLOCK_WINDOWS = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def split_into_segments(
    texts: list[bytes], window: int, anchor_length: int
) -> Iterator[list[tuple]]:
    """Yield each text's segments as ``(start, length, lead, anchor, content, times)`` tuples.

    The anchor (minimizer) of a window of ``window`` bytes is its substring of ``anchor_length`` bytes with the lowest
    rolling hash, so identical windows have the same anchor at the same offset. A segment covers consecutive windows
    that share an anchor, located at offset ``lead``. ``anchor`` and ``content`` are the anchor and segment hashes.
    Consecutive identical segments in periodic text are run-length encoded, with the count in ``times``.
    """
    powers = np.cumprod(np.full(_BLOCK_WINDOWS + window, _HASH_BASE, np.uint64))
    for text in texts:
        segments, previous = [], None
        for block_start in range(0, len(text) - window + 1, _BLOCK_WINDOWS):
            block = text[block_start : block_start + _BLOCK_WINDOWS + window - 1]
            anchors = _anchor_positions(block, window, anchor_length, powers)
            starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
            for start, stop, anchor_pos in zip(
                starts, [*starts[1:], len(anchors)], anchors[starts].tolist()
            ):
                if (content := block[start : stop + window - 1]) != previous:
                    anchor = block[anchor_pos : anchor_pos + anchor_length]
                    segments.append(
                        [
                            block_start + start,
                            len(content),
                            anchor_pos - start,
                            _hash(anchor),
                            _hash(content),
                            0,
                        ]
                    )
                segments[-1][-1] += 1
                previous = content
        yield [tuple(segment) for segment in segments]


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) - (1 << 63)


def _anchor_positions(
    block: bytes, window: int, anchor_length: int, powers: np.ndarray
) -> np.ndarray:
    prefix_sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(block, np.uint8) * powers[: len(block)], out=prefix_sums[1:]
    )
    sort_keys = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
    sort_keys *= powers[::-1][: len(sort_keys)]
    # Pack the position into the low 32 bits so that hash ties resolve to the leftmost position.
    sort_keys &= ~_LOW_32_BITS_MASK
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_length + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        n_covered += step
    return sort_keys & _LOW_32_BITS_MASK


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    if other.startswith(one):
        return len(one)
    length = min(len(one), len(other))
    return (
        length
        - (
            (int.from_bytes(one[:length]) ^ int.from_bytes(other[:length])).bit_length()
            + 7
        )
        // 8
    )


def _lcp_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree of sorted strings in post-order, yielding ``(depth, start, stop)``."""
    depths = [*itertools.starmap(common_prefix, itertools.pairwise(sorted_strings)), -1]
    stack = [(-1, 0)]
    for stop, depth in enumerate(depths, 1):
        start = stop - 1
        while stack[-1][0] > depth:
            closed_depth, start = stack.pop()
            yield closed_depth, start, stop
        if stack[-1][0] < depth:
            stack.append((depth, start))


def maximal_groups(
    suffixes: Sequence[tuple[bytes, int, int]], min_length: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield ``(length, labels)`` for maximal repeats that prefix the ``(suffix, preceding byte, label)`` entries.

    An LCP interval is always right-maximal. It is also left-maximal if its suffixes are preceded by different bytes,
    where ``NO_BYTE`` is treated as unequal even to itself.
    """
    if len(suffixes) < 2:
        return
    sorted_suffixes, preceding, labels = zip(*sorted(suffixes))
    change_flags = (
        left != right or left == NO_BYTE
        for left, right in itertools.pairwise(preceding)
    )
    change_counts = list(itertools.accumulate(change_flags, initial=0))
    for depth, start, stop in _lcp_intervals(sorted_suffixes):
        if depth >= min_length and change_counts[stop - 1] > change_counts[start]:
            yield depth, list(labels[start:stop])


def bucket_groups(
    segments: Sequence[tuple[bytes, int]], min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Find the maximal repeats among ``(bytes, anchor offset)`` segments that share an anchor.

    Yields each repeat's length to the left of the anchor, its total length and its segment indices.

    The suffix array is sparse: a maximal repeat can only start where the texts before the anchor diverge. Those
    positions are given by the LCP interval depths of the reversed prefixes.
    """
    reversed_prefixes, indices = zip(
        *sorted(
            (data[:anchor_offset][::-1], i)
            for i, (data, anchor_offset) in enumerate(segments)
        )
    )
    for left_length, first, stop in _lcp_intervals(reversed_prefixes):
        suffixes = []
        for i in indices[first:stop]:
            data, anchor_offset = segments[i]
            start = anchor_offset - left_length
            if len(data) - start >= min_length:
                suffixes.append(
                    (data[start:], data[start - 1] if start else NO_BYTE, i)
                )
        for length, members in maximal_groups(suffixes, min_length):
            yield left_length, length, members
