"""Utilities for processing texts with NumPy in size-bounded slices and splitting them into words."""

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.ragged import (
    as_binaries,
    lengths_to_offsets,
    to_bytes_and_offsets,
    iter_row_slices,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A task's working memory is a few dozen times the larger of this value and its longest text.
SLICE_BYTES = 2 * 2**20

_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)
_SEGMENT_CACHE_SIZE = 2**18
_MAX_CACHED_SEGMENT_BYTES = 48

Kernel = Callable[[pa.Array], pa.Array]
T = TypeVar("T")


def sanitize_text(text: Column | str) -> Column:
    """Normalize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def content_hash(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the sanitized text."""
    return F.unhex(F.sha2(sanitize_text(text), 256))


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that filters or rewrites documents, keeping exactly the input columns.

    Columns outside `DOCUMENT_COLUMNS` are temporarily renamed to avoid collisions with any that
    the transform adds.
    """
    aliases = [
        name if name.lower() in DOCUMENT_COLUMNS else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def apply_text_kernel(
    text: Column | str, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply an Arrow kernel that returns one value per text. The kernel is built once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for row_slice in text_slices(texts):
                yield kernel(texts[row_slice])

    # Spark would re-evaluate a deterministic UDF for every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_text(text))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `target_bytes` each, never splitting a text."""
    return iter_row_slices(to_bytes_and_offsets(texts)[1], target_bytes)


class Words:
    """Word offsets for a batch of texts, split on ASCII whitespace (0x20 and 0x09 to 0x0D).

    Word `i` is `data[starts[i]:ends[i]]`, and the words of text `t` start at index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = to_bytes_and_offsets(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def numbered(self) -> pa.DictionaryArray:
        """Return the words as a dictionary-encoded array."""
        word_bytes = self.data[self._in_word]
        return as_binaries(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()


class PhraseHashes:
    """Constant-time rolling hashes of word n-grams, deterministic across tasks."""

    def __init__(self, words: Words, lanes: int = 1) -> None:
        encoded = words.numbered()
        digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_pylist()))
        word_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2)
        ids = encoded.indices.to_numpy()
        self._lanes = []
        for lane, base in enumerate(_HASH_BASES[:lanes]):
            prefix_sums = np.zeros(len(ids) + 1, np.uint64)
            np.cumsum(
                word_hashes[:, lane][ids] * _powers(base, len(ids)), out=prefix_sums[1:]
            )
            self._lanes.append((prefix_sums, _powers(pow(base, -1, 2**64), len(ids))))

    def of(
        self, starts: np.ndarray, length: np.ndarray | int, lane: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash per n-gram of `length` words. Each lane is an independent hash."""
        prefix_sums, inverse_powers = self._lanes[lane]
        return (
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        ).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def distinct_segments(
    texts: pa.Array, boundary_table: np.ndarray
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split texts between adjacent bytes `a` and `b` wherever `boundary_table[a, b]` is true.

    Returns the distinct segments, the dictionary index of every segment, and each text's offset
    into those indices.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundary_table.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = as_binaries(data, boundaries).dictionary_encode()
    offsets = np.searchsorted(boundaries, text_offsets)
    return encoded.dictionary.to_pylist(), encoded.indices.to_numpy(), offsets


def remembering(compute: Callable[[bytes], T]) -> Callable[[bytes], T]:
    """Memoize `compute` for short segments with a bounded LRU cache."""
    cached = lru_cache(_SEGMENT_CACHE_SIZE)(compute)

    def wrapper(segment: bytes) -> T:
        return (
            cached(segment)
            if len(segment) <= _MAX_CACHED_SEGMENT_BYTES
            else compute(segment)
        )

    return wrapper
