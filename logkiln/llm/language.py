"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
seen during training, plus an escape cost for each longer context. A text is assigned the language
that encodes it in the fewest bits. The model is static during scoring, so a byte's cost depends
only on the few preceding bytes, and each distinct n-gram is scored once.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.ragged import as_structs, to_bytes_and_offsets, row_sums
from logkiln.llm.texts import apply_text_kernel, sanitize_text, text_slices
from logkiln.schemas import unique_column_name
from logkiln.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Pads the context before the start of a text. This byte never occurs in UTF-8.
_START_PADDING_BYTE = 0xFF


class _ContextLevel(NamedTuple):
    """Statistics for one context length. An n-gram packs a context and its next byte into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count, in the next shorter context, of the bytes seen in this one. Excluded on escape.
    ruled_out: np.ndarray


class ContextTree:
    """A static PPM model for one language, built from counts of n-grams of `order` + 1 bytes.

    The escape count is the number of distinct bytes seen in the context (Moffat's method C, with
    exclusion).
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_ContextLevel] = []
        for length in range(1, order + 2):
            level_grams, gram_indices = np.unique(
                _last_bytes(grams, length), return_inverse=True
            )
            contexts, context_indices = np.unique(level_grams >> 8, return_inverse=True)
            level_counts, lower_order_counts = np.bincount(
                gram_indices, counts
            ), np.zeros(len(level_grams))
            if self._levels:
                lower_level = self._levels[-1]
                suffix_indices, _ = _find(
                    lower_level.grams, _last_bytes(level_grams, length - 1)
                )
                lower_order_counts = lower_level.counts[suffix_indices]
            sums = (
                np.bincount(context_indices, weights)
                for weights in (level_counts, None, lower_order_counts)
            )
            self._levels.append(
                _ContextLevel(level_grams, level_counts, contexts, *sums)
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        excluded_counts = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self._levels, 1))):
            suffixes = _last_bytes(grams[pending], length)
            context_indices, has_context = _find(level.contexts, suffixes >> 8)
            gram_indices, has_gram = _find(level.grams, suffixes)
            weight = np.where(
                has_gram, level.counts[gram_indices], level.distinct[context_indices]
            )
            total_weight = (
                level.totals[context_indices]
                - excluded_counts[pending]
                + level.distinct[context_indices]
            )
            bits[pending] += np.log2(np.where(has_context, total_weight / weight, 1))
            excluded_counts[pending] = np.where(
                has_context, level.ruled_out[context_indices], 0
            )
            pending = pending[~has_gram]
        bits[pending] += np.log2(256 - len(self._levels[0].grams))
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language."""

    order: int
    trees: Mapping[str, ContextTree]

    def best_code(self, text: Column | str) -> Column:
        """Return a struct of the most likely `lang`, its `bits` and posterior `score` (uniform prior)."""
        return apply_text_kernel(
            text, lambda: self._best_code, "lang string, bits double, score double"
        )

    def _best_code(self, texts: pa.Array) -> pa.Array:
        if not self.trees:
            zeros = np.zeros(len(texts))
            return as_structs(
                lang=pa.repeat(UNDETERMINED, len(texts)), bits=zeros, score=zeros
            )
        grams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(grams).dictionary_encode()
        languages = sorted(self.trees)
        unique_grams = encoded.dictionary.to_numpy()
        gram_indices = encoded.indices.to_numpy().astype(np.intp)
        costs = (
            self.trees[language].code_lengths(unique_grams) for language in languages
        )
        bits = np.stack([row_sums(cost[gram_indices], offsets) for cost in costs])
        min_bits = bits.min(axis=0)
        return as_structs(
            lang=pa.array(languages).take(bits.argmin(axis=0)),
            bits=min_bits,
            score=1 / np.exp2(min_bits - bits).sum(axis=0),
        )


def fit_languages(
    labelled: DataFrame,
    order: int = 3,
    texts_per_language: int = 1_000,
    max_grams: int = 1_000_000,
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on the rows that have a `text` and a `lang`.

    Each language is trained on about `texts_per_language` whole texts, or all if it has fewer.
    Texts are sampled by content hash and deduplicated. Across all trees, only the top `max_grams`
    n-grams by frequency per text are kept, which bounds the size of the model sent to executors.
    """
    if not 0 <= order <= 6 or texts_per_language < 1:
        raise ValueError(
            "order must be between 0 and 6, and a language needs at least one text"
        )
    training_df = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    training_df = training_df.filter("lang IS NOT NULL")
    row_counts = _rows_per_language(training_df)
    if not row_counts:
        return LanguageModel(order, {})

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for row_slice in text_slices(texts):
                    grams, counts = np.unique(
                        _extract_ngrams(texts[row_slice], order)[0], return_counts=True
                    )
                    labels = pa.repeat(language, len(grams))
                    yield pa.record_batch(
                        {"lang": labels, "gram": grams, "count": counts}
                    )

    sample = _sample_per_language(training_df, row_counts, texts_per_language)
    gram_counts = (
        sample.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .orderBy(
            F.desc(F.col("count") / _lookup_by_language(_rows_per_language(sample))),
            "lang",
            "gram",
        )
        .limit(max_grams)
        .toArrow()
    )
    trees = {}
    for language in gram_counts["lang"].unique().to_pylist():
        language_grams = gram_counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            language_grams["gram"].to_numpy(), language_grams["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Add `lang_pred`, `score`, `bits_per_byte` and `accepted`, based only on each row's full `text`.

    Null texts and texts without letters are labelled `und` with score 0 and rejected. A text is also
    rejected if its best language scores below `min_score` or exceeds `max_bits_per_byte`. Ties are
    broken by language name. A model with no languages predicts `und` for every row and accepts any
    text that contains a letter. Existing columns with these names are overwritten.
    """
    temp_column = unique_column_name("code", docs)
    text = sanitize_text("text")
    prediction = F.col(temp_column)
    has_letter = text.rlike(r"\p{L}")
    bits_per_byte = F.when(has_letter, prediction["bits"] / F.octet_length(text))
    is_confident = (prediction["score"] >= min_score) & (
        bits_per_byte <= max_bits_per_byte
    )
    columns = {
        "lang_pred": F.when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
        "score": F.when(has_letter, prediction["score"]).otherwise(0.0),
        "bits_per_byte": bits_per_byte,
        "accepted": has_letter & is_confident if model.trees else has_letter,
    }
    return (
        docs.withColumn(temp_column, model.best_code("text"))
        .withColumns(columns)
        .drop(temp_column)
    )


def _rows_per_language(texts: DataFrame) -> dict[str, int]:
    row_counts = dict(texts.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return row_counts


def _lookup_by_language(counts: Mapping[str, int]) -> Column:
    return F.create_map(*(F.lit(part) for item in counts.items() for part in item))[
        F.col("lang")
    ]


def _sample_per_language(
    texts: DataFrame, row_counts: Mapping[str, int], target_size: int
) -> DataFrame:
    """Sample about `target_size` distinct texts per language, at rates derived from `row_counts`.

    Duplicates inflate a language's row count, so a language that yields less than half the target
    is resampled using a count estimated from its actual sample size.
    """
    is_sampled = (
        F.pmod(F.xxhash64("text"), _lookup_by_language(row_counts)) < target_size
    )
    sample = materialize(texts.filter(is_sampled).distinct())
    sample_counts = Counter(_rows_per_language(sample))
    adjusted_counts = {
        language: max(
            target_size,
            row_count * max(1, 2 * sample_counts[language]) // (2 * target_size),
        )
        for language, row_count in row_counts.items()
        if 2 * sample_counts[language] < target_size < row_count
    }
    if not adjusted_counts:
        return sample
    needs_resample = F.col("lang").isin(*adjusted_counts)
    return sample.filter(~needs_resample).union(
        _sample_per_language(texts.filter(needs_resample), adjusted_counts, target_size)
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte (with its `order` preceding bytes) and the text offsets."""
    data, offsets = to_bytes_and_offsets(texts)
    grams = data.astype(np.int64)
    lengths = np.diff(offsets)
    preceding_bytes = data
    for lag in range(1, order + 1):
        preceding_bytes = np.roll(preceding_bytes, 1)
        preceding_bytes[offsets[:-1][lengths > 0]] = _START_PADDING_BYTE
        grams |= preceding_bytes.astype(np.int64) << 8 * lag
    return grams, offsets


def _last_bytes(grams: np.ndarray, num_bytes: int) -> np.ndarray:
    return grams & (256**num_bytes - 1)


def _find(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets
