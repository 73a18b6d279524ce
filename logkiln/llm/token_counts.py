"""Token counting with a byte-level BPE vocabulary."""

import base64
import hashlib
from array import array
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column

from logkiln.llm.ragged import as_lists, row_sums
from logkiln.llm.texts import Kernel, distinct_segments, apply_text_kernel, remembering

# The pre-tokenization these vocabularies apply before BPE merges. `\s++$` does not affect the
# result; it prevents backtracking over long runs of whitespace.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"
)

# Above this many characters, the tokenizer's regex engine can overflow its stack.
_LONG_SEGMENT_THRESHOLD = 10_000


class TokenCounter:
    """A tokenizer loaded from a `.tiktoken` rank file, which only needs to exist on the driver.

    `version` combines the file name and content hash to keep counts from different vocabularies
    separate. `end_id` is the ID following the highest rank in the file.
    """

    def __init__(self, path: str | Path) -> None:
        self._ranks = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(self._ranks).hexdigest()[:12]}"
        )
        self.end_id = 1 + max(
            int(line.split()[-1]) for line in self._ranks.splitlines()
        )

    def count(self, text: Column | str) -> Column:
        """Return the exact token count, or 0 for null. Special tokens are treated as plain text."""
        return count_tokens(text, [self])[0]

    def ids(self, text: Column | str) -> Column:
        """Encode the text as token IDs, using the same tokenization as `count`."""

        def make_kernel() -> Kernel:
            encode = self.segment_encoder()
            encode_segment = remembering(lambda segment: encode(segment.decode()))

            def encode_texts(texts: pa.Array) -> pa.Array:
                segments, indices, offsets = distinct_segments(
                    texts, _word_boundary_table()
                )
                token_lookup = pa.array(
                    list(map(encode_segment, segments)), pa.list_(pa.int32())
                )
                token_ids = token_lookup.take(indices)
                return as_lists(
                    token_ids.flatten(), token_ids.offsets.to_numpy()[offsets]
                )

            return encode_texts

        return apply_text_kernel(text, make_kernel, "array<int>")

    def segment_encoder(self) -> Callable[[str], list[int]]:
        """Build a segment encoder for use within a task. It is expensive to create, so reuse it."""
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encode = tiktoken.Encoding(
            self.version,
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        ).encode_ordinary

        def encode_segment(segment: str) -> list[int]:
            if len(segment) <= _LONG_SEGMENT_THRESHOLD:
                return encode(segment)
            return list(
                chain.from_iterable(
                    map(encode, regex.findall(PRETOKENIZE_PATTERN, segment))
                )
            )

        return encode_segment


def count_tokens(text: Column | str, counters: Sequence[TokenCounter]) -> Column:
    """Return an array with one token count per counter, computed in a single Python UDF."""

    def make_kernel() -> Kernel:
        encoders = [counter.segment_encoder() for counter in counters]

        @remembering
        def count_segment(segment: bytes) -> bytes:
            return array(
                "q", [len(encode(segment.decode())) for encode in encoders]
            ).tobytes()

        def count_texts(texts: pa.Array) -> pa.Array:
            segments, indices, offsets = distinct_segments(
                texts, _word_boundary_table()
            )
            counts = np.frombuffer(b"".join(map(count_segment, segments)), np.int64)
            totals = [
                row_sums(col[indices], offsets)
                for col in counts.reshape(-1, len(counters)).T
            ]
            return as_lists(
                np.column_stack(totals).ravel(), len(counters) * np.arange(len(offsets))
            )

        return count_texts

    return apply_text_kernel(text, make_kernel, "array<long>")


def _word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs between which a text can safely be split.

    No token spans a visible character followed by a space, so each distinct word only needs to be
    tokenized once.
    """
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[ord("!") : ord("~") + 1, ord(" ")] = True
    return is_boundary
