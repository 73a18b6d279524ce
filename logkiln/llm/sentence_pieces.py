"""Encoding and decoding with SentencePiece byte-pair encoding (BPE) vocabularies.

Encoding starts from individual characters. Adjacent pairs that concatenate to a piece are merge
candidates, and the highest-scoring one (leftmost on ties) is merged until none remain. A merge
cannot span two bytes that are never adjacent in any piece, so texts are split at those points and
each distinct segment is encoded once. The sentencepiece library loads the model, normalizes the
text, and validates the results.
"""

import heapq
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logkiln.llm.ragged import (
    as_binaries,
    as_lists,
    as_structs,
    lengths_to_offsets,
    to_bytes_and_offsets,
    run_starts,
    iter_row_slices,
)
from logkiln.llm.texts import SLICE_BYTES, distinct_segments, apply_text_kernel

_SPACE_MARK = "▁"

# A symbol is either a code point or this offset plus the ID of a multi-character piece.
_PIECE_SYMBOL_OFFSET = 0x110000
_MERGED_SYMBOL = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max

# Segments up to this many characters use vectorized merging, with their candidates in one matrix.
_MATRIX_WIDTH = 48


class PieceTokenizer:
    """A tokenizer loaded from a `.model` file, which only needs to exist on the submitting machine.

    In every Arrow batch, the first text and every `check_every`-th text after it are validated
    against the sentencepiece library, and a mismatch fails the job. Set it to 1 to validate every
    row. Rows are processed independently.
    """

    def __init__(self, path: str | Path, check_every: int = 32) -> None:
        self._model = Path(path).read_bytes()
        self._check_every = check_every
        processor = SentencePieceProcessor(model_proto=self._model)
        self._encoder = _Encoder(processor)
        self._decoder = _Decoder(processor)

    def encode(self, text: Column | str) -> Column:
        """Encode the whole text as token IDs followed by the EOS ID. Null is treated as empty."""
        return apply_text_kernel(text, lambda: self._checked().encode, "array<int>")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token `ids` and their `decoded` text, using a single Python UDF."""
        return apply_text_kernel(
            text, lambda: self._checked().round_trip, "ids array<int>, decoded string"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. Nulls are skipped, and an out-of-range ID raises an error."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = self._checked()
            for batch in batches:
                for row_slice in iter_row_slices(
                    batch.offsets.to_numpy(), SLICE_BYTES // 4
                ):
                    yield codec.decode(batch[row_slice])

        non_null_ids = F.array_compact(F.coalesce(ids, F.array())).cast("array<int>")
        return F.arrow_udf(decode_batches, "string")(non_null_ids)

    def _checked(self) -> "_CheckedCodec":
        processor = SentencePieceProcessor(model_proto=self._model, num_threads=1)
        return _CheckedCodec(processor, self._encoder, self._decoder, self._check_every)


class _MergeTable:
    """A lookup table of all symbol pairs that merge into a piece, ranked by that piece's score."""

    def __init__(self, symbols: dict[str, int], scores: dict[str, float]) -> None:
        ranks = {
            score: rank
            for rank, score in enumerate(sorted({*scores.values()}, reverse=True))
        }
        self._by_pair = {
            symbols[piece[:split]] << 32
            | symbols[piece[split:]]: (ranks[score], symbols[piece])
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(self._by_pair), np.int64)
        self._ranks, self._merged = np.array(
            [*self._by_pair.values(), (_NO_MERGE_RANK, 0)], np.int32
        ).T

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply BPE merges to each segment in place, filling freed slots with `_MERGED_SYMBOL`."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        characters = symbols.copy()
        symbols[:] = _MERGED_SYMBOL
        for segment in np.flatnonzero(lengths > _MATRIX_WIDTH):
            span = slice(offsets[segment], offsets[segment + 1])
            symbols[span] = self._merge_by_heap(characters[span].tolist())

        # Each merge shortens a segment by one, so it is then batched with segments of that length.
        row_starts = starts[:0]
        rows, candidates = (
            np.empty((0, _MATRIX_WIDTH - delta), np.int32) for delta in (0, 1)
        )
        for width in range(_MATRIX_WIDTH, 0, -1):
            new_starts = starts[lengths == width]
            new_rows = characters[new_starts[:, None] + np.arange(width)]
            row_starts = np.concatenate([row_starts, new_starts])
            rows = np.concatenate([rows, new_rows])
            candidates = np.concatenate(
                [candidates, self._find(new_rows[:, :-1], new_rows[:, 1:])]
            )
            can_merge = (candidates >= 0).any(axis=1)
            symbols[row_starts[~can_merge, None] + np.arange(width)] = rows[~can_merge]
            if width > 1:
                row_starts = row_starts[can_merge]
                rows, candidates = self._merge_best(
                    rows[can_merge], candidates[can_merge]
                )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's table index, or -1 if absent, which indexes the no-merge sentinel."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape).astype(np.int32)
        )

    def _merge_best(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's best-ranked pair and update the candidates on either side of it."""
        (n_rows, width), best = rows.shape, self._ranks[candidates].argmin(axis=1)
        row_indices = np.arange(n_rows)
        keep_mask = np.arange(width) != best[:, None]
        rows[row_indices, best + 1] = self._merged[candidates[row_indices, best]]
        rows = rows[keep_mask].reshape(n_rows, width - 1)
        candidates = candidates[keep_mask[:, :-1]].reshape(n_rows, width - 2)
        for position in (best - 1, best):
            in_bounds = (position >= 0) & (position < width - 2)
            row = row_indices[in_bounds]
            left = position[in_bounds]
            candidates[row, left] = self._find(rows[row, left], rows[row, left + 1])
        return rows, candidates

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply the same merges to one long segment in O(n log n), using a priority queue."""
        end, heap = len(symbols), []
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))

        def push_candidate(left: int, right: int) -> None:
            if left >= 0 and right < end:
                pair = symbols[left] << 32 | symbols[right]
                if pair in self._by_pair:
                    heapq.heappush(heap, (self._by_pair[pair][0], left, right, pair))

        for left in range(end - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._by_pair[pair][1], _MERGED_SYMBOL
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return symbols


class _Encoder:
    def __init__(self, processor: SentencePieceProcessor) -> None:
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(check(i) for check in special_checks)
        }
        symbols = {piece: _PIECE_SYMBOL_OFFSET + i for piece, i in ids.items()}
        symbols |= {character: ord(character) for piece in ids for character in piece}
        self._merges = _MergeTable(
            symbols, {piece: processor.get_score(i) for piece, i in ids.items()}
        )
        self._ids = {symbols[piece]: i for piece, i in ids.items()}
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._unknown = processor.unk_id()
        self._end = processor.eos_id()
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {pair for piece in ids for pair in pairwise(piece.encode())}:
            self._may_cut[pair] = False

    def __call__(self, normalized: pa.Array) -> pa.ListArray:
        unique_segments, segment_indices, text_offsets = distinct_segments(
            normalized, self._may_cut
        )
        strings = list(map(bytes.decode, unique_segments))
        offsets = lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings))
        )
        symbols = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4").copy()
        self._merges.apply(symbols, offsets)

        keep_mask = symbols != _MERGED_SYMBOL
        encoded = pa.array(symbols[keep_mask]).dictionary_encode()
        ids_per_symbol = pa.array(
            map(self._spell, encoded.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        ids_per_segment = _concat_lists(
            ids_per_symbol.take(encoded.indices), lengths_to_offsets(keep_mask)[offsets]
        )
        ids_per_text = _concat_lists(
            ids_per_segment.take(segment_indices), text_offsets
        )

        ends = ids_per_text.offsets.to_numpy()[1:]
        ids = np.insert(ids_per_text.values.to_numpy(), ends, self._end)
        ids = ids[(ids != self._unknown) | run_starts(ids)]
        return as_lists(ids, np.append(0, np.flatnonzero(ids == self._end) + 1))

    def _spell(self, symbol: int) -> list[int]:
        """A character outside the vocabulary becomes its bytes, or else the unknown id."""
        if symbol in self._ids:
            return [self._ids[symbol]]
        return [self._byte_ids[byte] for byte in chr(symbol).encode()]


class _Decoder:
    def __init__(self, processor: SentencePieceProcessor) -> None:
        ids = range(len(processor))
        self._is_control = np.array([processor.is_control(i) for i in ids])
        dummy_prefix = processor.normalize("a").removesuffix("a")

        def decode_piece(i: int, strip_prefix: str) -> bytes:
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                return bytes.fromhex(piece[3:5])
            if processor.is_control(i) or processor.is_unknown(i):
                return processor.decode([i]).encode()
            return piece.removeprefix(strip_prefix).replace(_SPACE_MARK, " ").encode()

        # The second half is for a text's first piece and omits the leading space added by encoding.
        surfaces = [
            decode_piece(i, prefix) for prefix in ("", dummy_prefix) for i in ids
        ]
        self._continues = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        self._surfaces = pa.array([*surfaces, "\ufffd".encode()])

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy().copy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        if ((ids < 0) | (ids >= len(self._is_control))).any():
            raise ValueError("an id is outside the vocabulary")
        is_control = self._is_control[ids]
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += len(self._is_control)

        # A multi-byte character cannot span a control token.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        ids[after_control[self._continues[ids[after_control]]]] = (
            len(self._surfaces) - 1
        )
        data, piece_offsets = to_bytes_and_offsets(self._surfaces.take(ids))
        texts = as_binaries(data, piece_offsets[offsets]).to_pylist()
        return pa.array(map(_decode_utf8, texts), pa.string())


@dataclass(frozen=True)
class _CheckedCodec:
    library: SentencePieceProcessor
    encoder: _Encoder
    decoder: _Decoder
    check_every: int

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = pa.array(
            self.library.normalize(texts.to_pylist()), pa.large_string()
        )
        return self._check(
            self.library.encode, texts, self.encoder(normalized), add_eos=True
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        return self._check(self.library.decode, ids, self.decoder(ids))

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return as_structs(ids=ids, decoded=self.decode(ids))

    def _check(
        self, reference_fn: Callable, inputs: pa.Array, actual: pa.Array, **options
    ) -> pa.Array:
        for row in range(0, len(inputs), self.check_every):
            if (reference_fn(inputs[row].as_py(), **options) or "") != actual[
                row
            ].as_py():
                raise ValueError(
                    "sentencepiece gives another result; is this a plain BPE model?"
                )
        return actual


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return as_lists(lists.values, lists.offsets.to_numpy()[offsets])


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )
