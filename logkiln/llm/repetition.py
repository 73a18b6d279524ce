"""Quality filters for repetitive text, based on a word-level suffix array.

Suffixes with a common prefix are adjacent in the array and form an LCP interval, whose depth is the
length of their longest common prefix (LCP). The innermost interval containing a suffix gives the
longest repeat starting at that position. A repeat is maximal if it is not contained in a longer
one, and the rules limit the union of the maximal repeats.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.ragged import (
    as_lists,
    as_structs,
    row_indices,
    row_sums,
    run_starts,
    merge_overlapping_spans,
)
from logkiln.llm.texts import Words, apply_text_kernel
from logkiln.schemas import unique_column_name

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_PROFILE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_maximal_repeats long, longest_repeat long, n_covered_words long, "
    "repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet to be kept. All lengths are in words."""

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat: int = 8
    max_covered_fraction: float = 0.25
    max_longest_repeat: int = 200


def repetition_profile(
    text: Column | str, min_repeat: int = RepetitionRules.min_repeat
) -> Column:
    """Return a struct of repetition metrics for the whole text. All are 0 for null or empty text.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in a trigram that occurs at least twice, first occurrence included.
    - `longest_repeat`: length of the longest repeated word sequence. Occurrences may overlap.
    - `n_maximal_repeats`: occurrences of repeats of at least `min_repeat` words that are not
      contained in a longer repeat. `repeat_spans` is their union as half-open ranges of word
      positions, and `n_covered_words` is the size of that union.
    """
    if min_repeat < 1:
        raise ValueError("a repeat has at least one word")
    return apply_text_kernel(
        text, lambda: partial(_compute_profiles, min_repeat=min_repeat), _PROFILE_SCHEMA
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add the fields of `repetition_profile`, `covered_fraction`, `base_failed` and `kept`.

    `base_failed` flags texts that are too short (including null and empty ones) or consist mostly
    of short repeats. The rest are `kept` unless their maximal repeats exceed the coverage or
    length threshold; a text exactly at a threshold passes. Rows are evaluated independently,
    without a shuffle. Input columns with these names are replaced.
    """
    profile_col = unique_column_name("profile", docs)
    profiled = docs.withColumn(
        profile_col, repetition_profile("text", rules.min_repeat)
    )
    metrics = {
        field: F.col(profile_col)[field]
        for field in profiled.schema[profile_col].dataType.names
    }

    n_words = metrics["n_words"]
    coverage = metrics["n_covered_words"] / F.greatest(n_words, F.lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_short_repeat_percent * n_words
    )
    within_limits = (coverage <= rules.max_covered_fraction) & (
        metrics["longest_repeat"] <= rules.max_longest_repeat
    )
    flags = {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    return profiled.withColumns(
        {**metrics, "covered_fraction": coverage, **flags}
    ).drop(profile_col)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, using prefix doubling on ties."""
    count = len(symbols)
    order = np.argsort(symbols)
    tied = np.arange(count)
    keys = symbols[order]
    rank = np.full(count + 1, -1)
    prefix_length = 1
    while len(tied):
        is_run_start = run_starts(keys)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        suffixes = order[tied]
        keys = (
            rank[suffixes] * (count + 1)
            + rank[np.minimum(suffixes + prefix_length, count)]
        )
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the longest repeat length starting at each position. Symbols must be non-negative."""
    count, order = len(symbols), suffix_array(symbols)
    padded = np.append(symbols, -1)
    positions = np.arange(count)
    previous = np.full(count, count)
    previous[order[1:]] = order[:-1]

    # An LCP is reducible if a suffix and its predecessor both continue the previous pair's match,
    # so their common prefix ends at the same position. Computing only the irreducible LCPs takes
    # O(n log n) even for periodic text (Kärkkäinen, Manzini and Puglisi, CPM 2009).
    is_reducible = np.zeros(count, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        symbols[:-1] == padded[previous[:-1]]
    )
    ends = positions.copy()
    ends[~is_reducible] += _common_prefix_lengths(
        padded, positions[~is_reducible], previous[~is_reducible]
    )
    lcp_previous = np.maximum.accumulate(ends) - positions

    lcp_next = np.zeros(count + 1, np.int64)
    lcp_next[previous] = lcp_previous
    return np.maximum(lcp_previous, lcp_next[:count])


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, step = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(step)
        windows = (
            padded.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        is_equal = np.equal(*windows)
        all_equal = is_equal.all(axis=1)
        lengths[active] += np.where(all_equal, step, is_equal.argmin(axis=1))
        active, step = active[all_equal], 2 * step
    return lengths


def _compute_profiles(texts: pa.Array, min_repeat: int) -> pa.Array:
    words = Words(texts)
    encoded = words.numbered()
    text_indices = row_indices(words.bounds)

    # Give each text a disjoint alphabet, so all share one suffix array without matching each other.
    repeat_lengths = longest_repeats(
        text_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    repeat_ends = np.arange(len(repeat_lengths)) + repeat_lengths
    is_maximal = run_starts(repeat_ends)

    def get_repeat_spans(min_length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        repeat_starts = np.flatnonzero(is_maximal & (repeat_lengths >= min_length))
        starts, ends = merge_overlapping_spans(
            repeat_starts, repeat_ends[repeat_starts]
        )
        text_starts = words.bounds[text_indices[starts]]
        return (
            starts - text_starts,
            ends - text_starts,
            np.searchsorted(starts, words.bounds),
        )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))

    short_starts, short_ends, short_offsets = get_repeat_spans(SHORT_REPEAT_WORDS)
    starts, ends, span_offsets = get_repeat_spans(min_repeat)
    longest_per_text = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_per_text, text_indices, repeat_lengths)
    continuation_bytes = count_bytes(words.data & 0xC0 == 0x80)
    return as_structs(
        n_words=words.counts,
        word_chars=row_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        n_symbols=count_bytes(np.isin(np.arange(256), list(SYMBOLS)).take(words.data)),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=row_sums(short_ends - short_starts, short_offsets),
        n_maximal_repeats=row_sums(
            is_maximal & (repeat_lengths >= min_repeat), words.bounds
        ),
        longest_repeat=longest_per_text,
        n_covered_words=row_sums(ends - starts, span_offsets),
        repeat_spans=as_lists(as_structs(start=starts, end=ends), span_offsets),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = (
        lines.value_parent_indices().filter(has_word).to_numpy().astype(np.int64)
    )
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    keys = np.sort(text_indices << 32 | line_ids)
    return np.bincount(keys[~run_starts(keys)] >> 32, minlength=len(texts))
