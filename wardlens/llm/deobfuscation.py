"""Deobfuscation of leetspeak, inserted spacing and repeated characters using a noisy-channel model.

Each character has one or more candidate decodings, each with a cost for the obfuscation it implies. The Viterbi
algorithm finds the path through this lattice that minimizes the obfuscation cost plus the cost under a character
trigram model of the corpus. Two consecutive unambiguous characters determine the model's state, so the lattice splits
exactly into short, independent segments around the ambiguous characters, and most of a text never needs decoding.

The model counts character classes. The space and a to z each have a dedicated class. All other letters are bucketed
into 100 classes by code point, which avoids collisions within an alphabet. Every n-gram in the corpus is therefore
counted, regardless of script, while the model has at most 128 ** 3 cells.
"""

import bisect
import itertools
import math
from array import array
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from wardlens.llm.letters import SPACE, count_ngrams, ngram_codes, to_code_points
from wardlens.llm.tasks import map_texts

# Maps each digit or symbol to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Each cost is the negative natural log of the probability that a writer makes that edit.
_LOOKALIKE_COST = 2.0
_STRAY_SYMBOL_COST = 11.0
_CLOSING_MARK_COST = 0.5
_DOUBLED_CHAR_COST = 7.0
_ELONGATION_COST = 0.3

# Gaps that may split a single word: punctuation without whitespace, and any gap between two isolated letters.
_TIGHT_GAP, _SPACED_GAP = "-", "_"
_GAP_CANDIDATES = {
    _TIGHT_GAP: ((" ", 0.0), ("", 3.0)),
    _SPACED_GAP: ((" ", 1.0), ("", 0.0)),
}

_MAX_RUN_LENGTH = 3
_CONTEXT_LENGTH = 2
_BACKOFF_WEIGHT = 0.01
_UNSEEN_PROBABILITY = 1e-4
_CACHE_SIZE = 200_000
# Class 0 is padding (no character), 1 is the space, and 2 to 27 are a to z.
_NUM_DEDICATED_CLASSES = 28
_NUM_CHAR_CLASSES = 128
_IS_LOOKALIKE = np.array([chr(code) in LOOKALIKES for code in range(128)])


class Decoder:
    """Deobfuscates text using a trigram model built from the given ``counts``.

    Each entry in ``cells`` is an integer whose base-128 digits are the classes of one, two or three characters.
    """

    def __init__(self, cells: np.ndarray, counts: np.ndarray):
        order = np.argsort(cells)
        self._cells = array("i", cells[order].tolist())
        self._counts_before = array(
            "q", itertools.accumulate(counts[order].tolist(), initial=0)
        )
        self._surprises: dict[str, float] = {}
        self._decoded: dict[str, str] = {}

    def restore(self, texts: list[bytes]) -> Iterator[str]:
        """Yield the most likely decoding of each text as lowercase words separated by single spaces."""
        for codes, is_letter in to_code_points(texts):
            if len(self._decoded) + len(self._surprises) > _CACHE_SIZE:
                self._decoded.clear()
                self._surprises.clear()
            observed, ambiguous_spans = _build_lattice(codes, is_letter)
            parts, prev_end = [], 0
            for start, end in ambiguous_spans:
                segment = observed[start - _CONTEXT_LENGTH : end + _CONTEXT_LENGTH]
                if segment not in self._decoded:
                    self._decoded[segment] = self._cheapest_path(segment)
                parts += observed[prev_end:start], self._decoded[segment]
                prev_end = end
            restored = "".join([*parts, observed[prev_end:]]).strip()
            yield " ".join(restored.split()) if "  " in restored else restored

    def surprise(self, ngram: str) -> float:
        """Return the surprisal of an n-gram's last character given its context, interpolated with shorter contexts."""
        if ngram not in self._surprises:
            probability, cell = _UNSEEN_PROBABILITY, 0
            for exponent, character in enumerate(reversed(ngram)):
                cell += _char_class(ord(character)) * _NUM_CHAR_CLASSES**exponent
                if total := self._count(
                    cell - cell % _NUM_CHAR_CLASSES, _NUM_CHAR_CLASSES
                ):
                    probability = (1 - _BACKOFF_WEIGHT) * self._count(
                        cell, 1
                    ) / total + _BACKOFF_WEIGHT * probability
            self._surprises[ngram] = -math.log(probability)
        return self._surprises[ngram]

    def _count(self, first_cell: int, num_cells: int) -> int:
        start = bisect.bisect_left(self._cells, first_cell)
        stop = bisect.bisect_left(self._cells, first_cell + num_cells)
        return self._counts_before[stop] - self._counts_before[start]

    def _cheapest_path(self, segment: str) -> str:
        """Return the Viterbi decoding of a segment, excluding the unambiguous context at both ends."""
        # Map each model state to its minimum cost and its path, a linked list of (backpointer, last decoding).
        paths = {_context_state(segment[:_CONTEXT_LENGTH]): (0.0, ())}
        for position in range(_CONTEXT_LENGTH, len(segment)):
            next_paths: dict[str, tuple[float, tuple]] = {}
            for candidate, edit_cost in _candidate_decodings(segment, position):
                for state, (cost, backpointer) in paths.items():
                    if candidate and not candidate == state == " ":
                        cost = cost + self.surprise(state + candidate)
                        state = _context_state(state + candidate)
                    if (
                        state not in next_paths
                        or cost + edit_cost < next_paths[state][0]
                    ):
                        next_paths[state] = cost + edit_cost, (backpointer, candidate)
            paths = next_paths

        _, backpointer = min(paths.values(), key=lambda path: path[0])
        reversed_path = []
        while backpointer:
            backpointer, candidate = backpointer
            reversed_path.append(candidate)
        return "".join(reversed(reversed_path[_CONTEXT_LENGTH:]))


def _char_class(code: int) -> int:
    if code > ord("z"):
        return _NUM_DEDICATED_CLASSES + code % (
            _NUM_CHAR_CLASSES - _NUM_DEDICATED_CLASSES
        )
    return code - ord("a") + 2 if code >= ord("a") else int(code > 0)


def _ngram_cell_index(ngram: Column) -> Column:
    """Return the cell index of a packed n-gram, using the same classes as :func:`_char_class`."""
    cell = lit(0)
    for code in ngram_codes(ngram):
        shared_class = when(
            code > ord("z"),
            _NUM_DEDICATED_CLASSES
            + code % (_NUM_CHAR_CLASSES - _NUM_DEDICATED_CLASSES),
        )
        cell = cell * _NUM_CHAR_CLASSES + shared_class.when(
            code >= ord("a"), code - ord("a") + 2
        ).otherwise((code > 0).cast("long"))
    return cell


def _context_state(emitted: str) -> str:
    return " " if emitted[-1] == " " else emitted[-_CONTEXT_LENGTH:]


def _candidate_decodings(segment: str, position: int) -> list[tuple[str, float]]:
    """Return (decoding, cost) pairs for the character at ``position``. A decoding is a letter, a space or empty."""
    character = segment[position]
    next_char = segment[position + 1 : position + 2]
    if character in _GAP_CANDIDATES:
        return [*_GAP_CANDIDATES[character]]
    if character in LOOKALIKES:
        is_symbol_run = (
            not character.isdigit()
            and character * 3 in segment[position - 2 : position + 3]
        )
        is_closing_mark = is_symbol_run or character in "!*" and not next_char.isalpha()
        candidates = [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES[character]]
        candidates.append(
            (" ", _CLOSING_MARK_COST if is_closing_mark else _STRAY_SYMBOL_COST)
        )
    else:
        candidates = [(character, 0.0)]
    if character == segment[position - 1]:
        is_elongated = character in (segment[position - 2], next_char)
        candidates.append(
            ("", _ELONGATION_COST if is_elongated else _DOUBLED_CHAR_COST)
        )
    return candidates


def _truncate_long_runs(
    codes: np.ndarray, is_letter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated characters beyond the longest run a word can contain, since they can only decode as deletions."""
    repeat_indices = np.flatnonzero(codes[1:] == codes[:-1]) + 1
    window_ends = repeat_indices[_MAX_RUN_LENGTH - 1 :]
    window_starts = repeat_indices[: 1 - _MAX_RUN_LENGTH]
    excess = window_ends[window_ends - window_starts == _MAX_RUN_LENGTH - 1]
    return (
        (np.delete(codes, excess), np.delete(is_letter, excess))
        if len(excess)
        else (codes, is_letter)
    )


def _build_lattice(
    codes: np.ndarray, is_letter: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with each gap collapsed to a single marker for its type, and the ambiguous spans within it."""
    codes, is_letter = _truncate_long_runs(codes, is_letter)
    in_word = is_letter | _IS_LOOKALIKE.take(codes, mode="clip")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    if not len(boundaries):
        return "", []
    starts, ends = boundaries[::2], boundaries[1::2]

    # Words and gaps alternate between boundaries; the last gap ends with the trailing space.
    is_repeat = np.concatenate([[False], codes[1:] == codes[:-1]])
    is_isolated = np.add.reduceat(~is_repeat, boundaries, dtype=np.int32)[::2] == 1
    gaps = np.where(
        np.logical_or.reduceat(codes <= SPACE, boundaries)[1::2], SPACE, ord(_TIGHT_GAP)
    )
    gaps[:-1][is_isolated[:-1] & is_isolated[1:]] = ord(_SPACED_GAP)

    # Drop tokens (delimited by unambiguous spaces) that have no letters, as they are numbers or decorative symbols.
    token_ids = np.cumsum(np.concatenate([[0], gaps[:-1] == SPACE]))
    has_letter = (
        np.bincount(token_ids, np.logical_or.reduceat(is_letter, starts))[token_ids] > 0
    )
    keep_mask = in_word.copy()
    keep_mask[ends] = True
    keep_mask[starts[0] :] &= np.repeat(has_letter, np.diff(starts, append=len(codes)))
    marked_codes = codes.copy()
    marked_codes[ends] = gaps
    observed = (
        " " * _CONTEXT_LENGTH
        + marked_codes[keep_mask].tobytes().decode("utf-32-le")
        + " "
    )

    ambiguous = (
        np.flatnonzero(((marked_codes != SPACE) & (is_repeat | ~is_letter))[keep_mask])
        + _CONTEXT_LENGTH
    )
    if not len(ambiguous):
        return observed, []
    breaks = np.flatnonzero(ambiguous[1:] - ambiguous[:-1] > _CONTEXT_LENGTH)
    first_indices = ambiguous[np.append(0, breaks + 1)]
    last_indices = ambiguous[np.append(breaks, -1)]
    return observed, list(zip(first_indices.tolist(), (last_indices + 1).tolist()))


def fit_decoder(docs: DataFrame) -> Decoder:
    """Fit a decoder on all n-grams in ``text``, without truncation or pruning. With no n-grams, the model is uniform."""
    counts = (
        count_ngrams(docs, lit(""), counted_as=_ngram_cell_index)
        .select("ngram", "count")
        .toArrow()
    )
    return Decoder(counts["ngram"].to_numpy(), counts["count"].to_numpy())


def deobfuscate_text(decoder: Decoder, text: Column | str = "text") -> Column:
    """Return the most likely decoding as lowercase words separated by single spaces. Null becomes an empty string."""
    return map_texts(decoder.restore, "string", text)
