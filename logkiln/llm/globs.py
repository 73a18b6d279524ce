r"""Multi-pattern glob matching with a bit-parallel automaton (Shift-And).

    *      any characters except / and ?      ?       one character except / and ?
    **     any characters                     [a-z]   one character in this ASCII set
    \x     the literal character x            [!a-z]  one character not in this set

Each pattern has a start state and one state per byte that it consumes. The states of all patterns
are packed into one bit vector, so a shift and two masks advance them all by one byte. A `*` or `**`
wildcard is a self-loop on the preceding state.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from logkiln.llm.ragged import to_bytes_and_offsets

_TOKEN = re.compile(r"\\.|\*\*|\[!?[^\]]+\]|.", re.DOTALL)
_ALL_BYTES = frozenset(range(256))
_SEGMENT_BYTES = _ALL_BYTES - frozenset(b"/?")
_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))

# Number of 64-bit state words processed per batch, sized to fit in the CPU cache.
_STATE_WORDS = 2**15


def escape(text: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches `text` literally."""
    return re.sub(r"[\\*?\[]", r"\\\g<0>", text)


class ShiftAnd:
    """A Shift-And automaton for glob patterns. Its transition tables use 64 bytes per pattern byte."""

    def __init__(self, patterns: Sequence[str]) -> None:
        compiled = [list(_pattern_states(pattern)) for pattern in patterns]
        states = [state for pattern_states in compiled for state in pattern_states]
        self._finals = (
            np.cumsum(
                [len(pattern_states) for pattern_states in compiled], dtype=np.int64
            )
            - 1
        )
        self._words = len(states) // 64 + 1

        self._enter, self._stay = np.zeros((2, 256, self._words), np.uint64)
        for bit, (entry_bytes, loop_bytes) in enumerate(states):
            self._enter[list(entry_bytes), bit // 64] |= np.uint64(1 << bit % 64)
            self._stay[list(loop_bytes), bit // 64] |= np.uint64(1 << bit % 64)
        self._initial = self._vector(np.append(-1, self._finals)[:-1] + 1)
        self._accepting = self._vector(self._finals)

    def first_match(self, texts: pa.Array) -> pa.Array:
        """Return the index of the first pattern that fully matches each text, or null if none does."""
        batch_size = max(1, _STATE_WORDS // self._words)
        batch_results = (
            self._run(texts[start : start + batch_size])
            for start in range(0, len(texts), batch_size)
        )
        match_indices = np.concatenate([np.empty(0, np.int32), *batch_results])
        return pa.array(match_indices, mask=match_indices < 0)

    def _vector(self, bit_indices: np.ndarray) -> np.ndarray:
        is_set = np.isin(np.arange(64 * self._words), bit_indices)
        return np.packbits(is_set, bitorder="little").view("<u8")

    def _run(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(texts)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        states = np.tile(self._initial, (len(texts), 1))
        active_counts = len(texts) - np.cumsum(np.bincount(lengths))
        for position, num_active in enumerate(active_counts[:-1]):
            active_states = states[:num_active]
            input_bytes = data[starts[:num_active] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            states[:num_active] = (
                shifted & self._enter[input_bytes]
                | active_states & self._stay[input_bytes]
            )

        accepted = states[np.argsort(longest_first)] & self._accepting
        word_indices = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_indices]
        lowest_bit = 64 * word_indices + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self._finals, lowest_bit), -1
        ).astype(np.int32)


def _pattern_states(pattern: str) -> Iterator[tuple[frozenset[int], frozenset[int]]]:
    """Yield the byte sets of each state's incoming transition and of its self-loop."""
    entry_bytes = loop_bytes = frozenset()
    for token in _TOKEN.findall(pattern):
        if token in ("*", "**"):
            loop_bytes |= _SEGMENT_BYTES if token == "*" else _ALL_BYTES
            continue
        for state in _token_states(token):
            yield entry_bytes, loop_bytes
            entry_bytes, loop_bytes = state
    yield entry_bytes, loop_bytes


def _token_states(token: str) -> list[tuple[frozenset[int], frozenset[int]]]:
    if token == "?":
        return [(_SEGMENT_BYTES - _CONTINUATION_BYTES, _CONTINUATION_BYTES)]
    if len(token) <= 2:
        return [(frozenset([byte]), frozenset()) for byte in token[-1].encode()]
    if not token.isascii():
        raise ValueError(f"{token} may only list ASCII characters")
    char_ranges = re.findall(r"(.)(?:-(.))?", token[1:-1].removeprefix("!"), re.DOTALL)
    class_bytes = frozenset().union(
        *(range(ord(low), ord(high or low) + 1) for low, high in char_ranges)
    )
    if token.startswith("[!"):
        return [(_ALL_BYTES - class_bytes - _CONTINUATION_BYTES, _CONTINUATION_BYTES)]
    return [(class_bytes, frozenset())]
