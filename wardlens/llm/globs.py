"""Multi-pattern glob matching with a bit-parallel Shift-And automaton (Baeza-Yates and Gonnet, 1992).

``*`` matches any sequence without ``/``, ``**`` any sequence, ``?`` one character other than ``/``, and ``[a-z_]`` one
character from an ASCII character class. A backslash escapes the next character. A pattern must match the whole text.
"""

import re
from collections.abc import Sequence

import numpy as np

NO_MATCH = -1

_WORD_BITS = 64
_STATE_WORDS_PER_BATCH = 1 << 17
_GLOB_TOKEN = re.compile(r"\*+|\[[ -\\^-~]+\]|\\.|.", re.DOTALL)
_ALL_BYTES = frozenset(range(256))
_SEGMENT_BYTES = _ALL_BYTES - {ord("/")}
_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


def _compile_states(pattern: str) -> list[tuple[set[int], set[int]]]:
    """Compile a pattern into a start state plus one state per byte to match, each as (entry bytes, self-loop bytes)."""
    states: list[tuple[set[int], set[int]]] = [(set(), set())]
    for token in _GLOB_TOKEN.findall(pattern):
        if token[0] == "*":
            states[-1][1].update(_SEGMENT_BYTES if token == "*" else _ALL_BYTES)
        elif token == "?":
            states.append(
                (set(_SEGMENT_BYTES - _CONTINUATION_BYTES), set(_CONTINUATION_BYTES))
            )
        elif token[0] == "[" and len(token) > 1:
            ranges = re.findall("(.)(?:-(.))?", token[1:-1])
            states.append(
                (
                    {
                        code
                        for low, high in ranges
                        for code in range(ord(low), ord(high or low) + 1)
                    },
                    set(),
                )
            )
        else:
            states.extend(({byte}, set()) for byte in token[-1].encode())
    return states


class GlobAutomaton:
    """Packs the states of all patterns into one bit vector of 64-bit words and advances them together on each byte.

    Start states have no entry transitions, so no bits carry over from the previous pattern. The masks use 64 bytes
    per state; exceeding ``max_states`` raises ``ValueError``, which bounds the amount of data sent to tasks.
    """

    def __init__(self, patterns: Sequence[str], max_states: int = 1 << 20):
        pattern_states = [_compile_states(pattern) for pattern in patterns]
        sizes = np.array([len(states) for states in pattern_states], np.int64)
        if sizes.sum() > max_states:
            raise ValueError(
                f"The patterns need {sizes.sum()} states; at most {max_states} are allowed"
            )
        num_words = int(sizes.sum()) // _WORD_BITS + 1
        self._start = np.zeros(num_words, np.uint64)
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        for state, (entry_bytes, loop_bytes) in enumerate(
            state for states in pattern_states for state in states
        ):
            word = state // _WORD_BITS
            bit = np.uint64(1 << state % _WORD_BITS)
            self._enter[list(entry_bytes), word] |= bit
            self._stay[list(loop_bytes), word] |= bit
        ends = np.cumsum(sizes)
        for state in (ends - sizes).tolist():
            self._start[state // _WORD_BITS] |= np.uint64(1 << state % _WORD_BITS)
        self._accepting_words, self._accepting_bits = np.divmod(
            (ends - 1).astype(np.uint64), _WORD_BITS
        )

    def first_matches(self, texts: list[bytes]) -> list[int]:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        matches = np.full(len(texts), NO_MATCH)
        if len(self._accepting_words):
            longest_first = np.argsort([-len(text) for text in texts])
            batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self._start))
            for start in range(0, len(texts), batch_size):
                rows = longest_first[start : start + batch_size]
                final_states = self._run([texts[row] for row in rows])
                accepted = (
                    final_states[:, self._accepting_words] >> self._accepting_bits & 1
                )
                matches[rows] = np.where(
                    accepted.any(axis=1), accepted.argmax(axis=1), NO_MATCH
                )
        return matches.tolist()

    def _run(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's final states. Texts must be sorted by descending length so active rows form a prefix."""
        lengths = np.array([len(text) for text in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._start, (len(texts), 1))
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()
        ):
            current = states[:num_active]
            input_bytes = data[offsets[:num_active] + position]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> (_WORD_BITS - 1)
            current[:] = (
                shifted & self._enter[input_bytes] | current & self._stay[input_bytes]
            )
        return states
