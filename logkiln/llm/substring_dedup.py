"""Exact substring deduplication across documents, using difference-cover sampling.

A difference cover modulo `period` is a set of residues such that any two positions can be shifted
into it by the same offset, smaller than the period. Any two equal windows therefore contain, at
the same offset, a shorter n-gram that starts on the cover in both documents
(Burkhardt and Kärkkäinen, CPM 2003). Only those n-grams, the anchors, are hashed for the whole
corpus. Anchors that occur more than once are then expanded to the windows containing them, and
comparing these candidate windows gives the exact result.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.llm import ragged
from logkiln.llm.texts import (
    PhraseHashes,
    Words,
    content_hash,
    sanitize_text,
    text_slices,
)
from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import materialize

# Perfect difference sets (Singer, 1938), keyed by period. These are the smallest possible covers.
_PERFECT_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# `variant` distinguishes different texts that share a `doc_id`.
_DOC_KEY = ["doc_id", "variant"]
_ANCHOR_SCHEMA = "hash long, doc_id long, variant int, position int, settled boolean"
_WINDOW_SCHEMA = (
    "hash long, check int, doc_id long, variant int, position int, settled boolean"
)
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every residue modulo `period`."""
    step = isqrt(period - 1) + 1
    fallback = {
        *range(step),
        *(multiple % period for multiple in range(0, period + step, step)),
    }
    return _PERFECT_COVERS.get(period, tuple(sorted(fallback)))


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, period: int = 31
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a lower `doc_id`.

    Windows are matched against the original input, and repeats within a single document are kept.
    All rows are returned, with `n_words`, `n_removed` and `removed_spans` (half-open ranges of word
    positions) added; input columns with these names are overwritten. The remaining text keeps its
    whitespace. A larger `period` gives fewer but shorter anchors and does not affect the result.

    Null text stays null. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are excluded from matching. Windows are compared by 96-bit hashes.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must be between 1 and the window's length")
    positional_df = docs.toDF(*(f"column_{i}" for i in range(len(docs.columns))))
    doc_id, text = (
        positional_df[_column_index(name, docs)] for name in ("doc_id", "text")
    )
    passthrough_cols = (positional_df[i] for i in _passthrough_column_indices(docs))
    rows = positional_df.select(
        doc_id.cast("long").alias("doc_id"),
        F.hash(sanitize_text(text)).alias("variant"),
        sanitize_text(text).alias("text"),
        F.struct(text.isNotNull().alias("has_text"), *passthrough_cols).alias(
            "carried"
        ),
    ).withColumn("key", _doc_join_key())

    # All three passes start from this join, so Spark shuffles the texts once and reuses the output.
    rows = _join_by_doc_key(rows, _find_exact_duplicates(rows))

    anchors_df = _map_slices(
        _sort_deterministically(rows),
        partial(_extract_anchors, window, period),
        _ANCHOR_SCHEMA,
    )
    is_shared = F.count("*").over(Window.partitionBy("hash")) > 1
    candidates_df = _join_by_doc_key(rows, _positions(anchors_df, is_shared)).filter(
        "positions IS NOT NULL"
    )

    windows_df = _map_slices(
        _sort_deterministically(candidates_df),
        partial(_expand_anchors_to_windows, window, period),
        _WINDOW_SCHEMA,
    )
    is_duplicate = F.col("doc_id") > F.min("doc_id").over(
        Window.partitionBy("hash", "check")
    )
    flagged_df = _join_by_doc_key(rows, _positions(windows_df, is_duplicate))

    schema = StructType([*StructType.fromDDL(_REMOVAL_SCHEMA), rows.schema["carried"]])
    return _restore_columns(
        _map_slices(flagged_df, partial(_remove_windows, window), schema), docs
    )


def _column_index(column: str, docs: DataFrame) -> int:
    return [name.lower() for name in docs.columns].index(column)


def _passthrough_column_indices(docs: DataFrame) -> list[int]:
    overwritten_cols = StructType.fromDDL(_REMOVAL_SCHEMA).names
    return [
        i for i, name in enumerate(docs.columns) if name.lower() not in overwritten_cols
    ]


def _restore_columns(deduped_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of `docs` in order, with the updated text, then the added columns."""
    passthrough = F.col("carried")
    columns = {i: passthrough[f"column_{i}"] for i in _passthrough_column_indices(docs)}
    columns[_column_index("text", docs)] = F.when(
        passthrough["has_text"], F.col("text")
    )
    restored_cols = (columns[i].alias(docs.columns[i]) for i in sorted(columns))
    return deduped_df.select(
        *restored_cols, *StructType.fromDDL(_REMOVAL_SCHEMA).names[1:]
    )


def _find_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Find documents whose full text also occurs under a lower ID.

    These can skip the substring search without affecting the result for other documents.
    """
    hashed_df = materialize(
        rows.select(*_DOC_KEY, content_hash("text").alias("address"))
    )
    dup_hashes_df = (
        hashed_df.groupBy("address")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    duplicates_df = skew_safe_join(hashed_df, dup_hashes_df, ["address"]).filter(
        "doc_id > first_id"
    )
    return duplicates_df.select(*_DOC_KEY, F.lit(True).alias("is_copy")).distinct()


def _doc_join_key() -> Column:
    """Concatenate `_DOC_KEY` into a single join key.

    Struct keys with different nullability would be cast, causing another shuffle.
    """
    return F.concat_ws(":", *_DOC_KEY)


def _join_by_doc_key(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a lookup with at most one row per document.

    Texts already partitioned by `key` are not reshuffled.
    """
    keyed_df = lookup_df.withColumn("key", _doc_join_key()).drop(*_DOC_KEY)
    return rows.join(keyed_df.hint("shuffle_hash"), "key", "left")


def _positions(occurrences: DataFrame, condition: Column) -> DataFrame:
    """Collect each document's `positions` that are flagged `settled` or satisfy `condition`."""
    matched_df = occurrences.withColumn("chosen", F.col("settled") | condition).filter(
        "chosen"
    )
    return matched_df.groupBy(*_DOC_KEY).agg(
        F.collect_list("position").alias("positions")
    )


def _sort_deterministically(rows: DataFrame) -> DataFrame:
    """Sort within partitions so that a task retried after executor loss builds the same slices.

    An occurrence's shuffle partition depends on its slice, and some reducers may already have
    fetched the first attempt's output.
    """
    return rows.sortWithinPartitions("variant", "doc_id")


def _map_slices(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield kernel(batch[row_slice])

    return rows.mapInArrow(apply, schema)


def _extract_anchors(window: int, period: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.filter(pc.and_(docs["doc_id"].is_valid(), docs["is_copy"].is_null()))
    words = Words(docs["text"])
    length = window - period + 1
    doc_idx = ragged.row_indices(words.bounds)
    position = np.arange(len(doc_idx)) - words.bounds[doc_idx]
    in_cover = np.isin(np.arange(period), difference_cover(period))
    starts = np.flatnonzero(
        in_cover[position % period] & (position + length <= words.counts[doc_idx])
    )
    hashes = PhraseHashes(words).of(starts, length)

    order = np.argsort(hashes)
    starts, hashes = starts[order], hashes[order]
    is_first = ragged.run_starts(hashes)
    is_unique = is_first & np.roll(is_first, -1)
    return _preaggregate_occurrences(
        docs, doc_idx[starts], position[starts], ~is_unique, is_first, hash=hashes
    )


def _expand_anchors_to_windows(
    window: int, period: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Expand each shared anchor in both directions to all windows that contain it."""
    words = Words(docs["text"])
    doc_idx, positions = _flatten_positions(docs)
    anchors = np.sort(words.bounds[doc_idx] + positions)
    lower = np.maximum(anchors - period + 1, words.bounds[doc_idx])
    upper = np.minimum(anchors, words.bounds[doc_idx + 1] - window) + 1
    starts = ragged.concat_ranges(
        *ragged.merge_overlapping_spans(lower[lower < upper], upper[lower < upper])
    )
    doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
    hasher, ids = PhraseHashes(words, lanes=2), docs["doc_id"].to_numpy()[doc_idx]
    hashes = hasher.of(starts, window)
    checksums = (hasher.of(starts, window, lane=1) >> 32).astype(np.int32)

    order = np.lexsort((ids, checksums, hashes))
    starts, doc_idx, ids, hashes, checksums = (
        arr[order] for arr in (starts, doc_idx, ids, hashes, checksums)
    )
    is_first = ragged.run_starts(hashes) | ragged.run_starts(checksums)
    is_duplicate = ids > ids[is_first][np.cumsum(is_first) - 1]

    # Emit a window that repeats within a document once, flagged by bitwise-inverting its position.
    should_emit = is_first | ragged.run_starts(doc_idx)
    position = starts - words.bounds[doc_idx]
    position = np.where(np.roll(should_emit, -1), position, ~position)
    occurrences = _preaggregate_occurrences(
        docs,
        doc_idx,
        position,
        is_duplicate,
        ~is_duplicate,
        hash=hashes,
        check=checksums,
    )
    return occurrences.filter(should_emit)


def _preaggregate_occurrences(
    docs: pa.RecordBatch,
    doc_idx: np.ndarray,
    position: np.ndarray,
    settled: np.ndarray,
    is_representative: np.ndarray,
    **fingerprint: np.ndarray,
) -> pa.RecordBatch:
    """Build the rows to group by `fingerprint`, with a map-side combine within this slice.

    An occurrence is `settled` if it was already matched within the slice. Only the slice's
    representative occurrences keep their fingerprint; the rest use a shuffle key derived from
    their document. This limits skew: a passage found in a third of all documents sends its reducer
    one row per slice rather than one per document.
    """
    ids, variants = (docs[name].to_numpy()[doc_idx] for name in _DOC_KEY)
    key_cols = {
        name: np.where(is_representative, values, (ids ^ variants).astype(values.dtype))
        for name, values in fingerprint.items()
    }
    location_cols = {
        "doc_id": ids,
        "variant": variants,
        "position": position.astype(np.int32),
    }
    return pa.record_batch({**key_cols, **location_cols, "settled": settled})


def _flatten_positions(docs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `positions` into parallel arrays of document row indices and positions."""
    counts = docs["positions"].value_lengths().fill_null(0).to_numpy()
    return (
        ragged.row_indices(ragged.lengths_to_offsets(counts)),
        docs["positions"].flatten().to_numpy(),
    )


def _find_repeated_windows(
    window: int, docs: pa.RecordBatch, words: Words
) -> np.ndarray:
    """Return the start offsets of the flagged windows within `words`.

    A bitwise-inverted position expands to every occurrence of that window in its document.
    """
    doc_idx, positions = _flatten_positions(docs)
    repeats_in_doc = positions < 0
    starts = [(words.bounds[doc_idx] + positions)[~repeats_in_doc]]
    for row in np.unique(doc_idx[repeats_in_doc]):
        offsets = np.arange(words.counts[row] - window + 1)
        hashes = PhraseHashes(Words(docs["text"][row : row + 1])).of(offsets, window)
        flagged = docs["positions"][row].values.to_numpy()
        starts.append(
            words.bounds[row] + offsets[np.isin(hashes, hashes[~flagged[flagged < 0]])]
        )
    return np.concatenate(starts)


def _remove_windows(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(docs["text"])
    window_starts = _find_repeated_windows(window, docs, words)
    is_exact_duplicate = docs["is_copy"].is_valid().to_numpy(zero_copy_only=False)
    duplicate_idx = np.flatnonzero(is_exact_duplicate & (words.counts >= window))
    starts = np.concatenate([window_starts, words.bounds[duplicate_idx]])
    ends = np.concatenate([window_starts + window, words.bounds[duplicate_idx + 1]])
    starts, ends = ragged.merge_overlapping_spans(np.sort(starts), np.sort(ends))
    span_offsets = np.searchsorted(starts, words.bounds)
    doc_idx = ragged.row_indices(span_offsets)

    # Remove each span together with its trailing whitespace.
    next_word_start = np.append(words.starts, len(words.data))[ends]
    start_byte = words.starts[starts]
    end_byte = np.minimum(next_word_start, words.text_bounds[doc_idx + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([start_byte, end_byte]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    text_offsets = (
        words.text_bounds
        - ragged.lengths_to_offsets(end_byte - start_byte)[span_offsets]
    )

    spans = ragged.as_structs(
        start=starts - words.bounds[doc_idx], end=ends - words.bounds[doc_idx]
    )
    return pa.record_batch(
        {
            "text": ragged.as_binaries(words.data[keep_mask], text_offsets).cast(
                docs["text"].type
            ),
            "n_words": words.counts,
            "n_removed": ragged.row_sums(ends - starts, span_offsets),
            "removed_spans": ragged.as_lists(spans, span_offsets),
            "carried": docs["carried"],
        }
    )
