"""Test that code lengths match a reference PPM implementation and distinguish languages."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from logkiln.llm import plans
from logkiln.llm.language import fit_languages, identify_languages
from tests.compare import assert_same_rows, collect_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)

TRAINING_TEXTS = [
    "abracadabra alakazam",
    "a cab, a café and a barracuda",
    "ab",
    "banana bandana",
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(doc: str):
        padded = b"\xff" * order + doc.encode()
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for doc in training_texts for pair in get_context_byte_pairs(doc)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if byte in counts:
                return escape_prob * counts[byte] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(compute_probability(*pair)) for pair in get_context_byte_pairs(text)
    )


def generate_text(syllables: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(30))


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference(spark, order):
    model = fit_languages(
        create_documents_df(spark, [(1, text, "xx") for text in TRAINING_TEXTS]), order
    )
    texts = [*EDGE_CASE_TEXTS, *TRAINING_TEXTS, "cabracadabrana"]
    actual = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.best_code("text")["bits"]
    )
    expected = [
        float(reference_code_length(TRAINING_TEXTS, text or "", order))
        for text in texts
    ]
    assert_same_rows(actual, enumerate(expected))
    context = int.from_bytes(b"adabra"[6 - order :]) << 8
    byte_code_lengths = model.trees["xx"].code_lengths(context + np.arange(256))
    assert np.exp2(-byte_code_lengths).sum() == pytest.approx(1)


def test_identifies_and_accepts_held_out_documents(spark, sample_dir):
    predictions = plans.language_predictions(spark, sample_dir).filter("held_out")
    joined = predictions.join(plans.read_corpus(spark, sample_dir), "doc_id")
    is_correct = (F.col("lang_pred") == F.col("lang")) & F.col("accepted")
    count, accuracy = joined.agg(F.count("*"), F.avg(is_correct.cast("int"))).first()
    assert count > 100 and accuracy > 0.98


def test_learns_rare_language_despite_heavily_duplicated_majority(spark):
    common = [(i, generate_text("ka lo mi", i % 20), "common") for i in range(600)]
    rare = [(600 + i, generate_text("zu ör pf", i), "rare") for i in range(3)]
    model = fit_languages(
        create_documents_df(spark, common + rare), texts_per_language=200, max_grams=200
    )
    texts = [
        generate_text("ka lo mi", 99) * 20_000,
        generate_text("zu ör pf", 99),
        "これは別の文字です",
    ]
    predictions = collect_records(
        identify_languages(create_documents_df(spark, enumerate(texts)), model).orderBy(
            "doc_id"
        )
    )
    assert [row["accepted"] and row["lang_pred"] for row in predictions] == [
        "common",
        "rare",
        False,
    ]


def test_duplicates_do_not_skew_training_sample(spark):
    distinct_docs = create_documents_df(
        spark, [(i, generate_text("ka lo mi", i), "xx") for i in range(8)]
    )
    duplicated_docs = distinct_docs.withColumn(
        "doc_id", F.explode(F.sequence(F.lit(1), F.lit(2_000)))
    )

    def compute_code_lengths(training_docs):
        model = fit_languages(training_docs, texts_per_language=20)
        return distinct_docs.select("doc_id", model.best_code("text")["bits"])

    assert_same_rows(
        compute_code_lengths(duplicated_docs), compute_code_lengths(distinct_docs)
    )


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    training_rows = [
        (1, "same", "b"),
        (1, "same", "a"),
        (None, None, "c"),
        (3, "", "d"),
        (4, "x", None),
    ]
    model = fit_languages(create_documents_df(spark, training_rows))
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate([None, "", "12 + 3", "same"])),
        "code score",
    )
    predictions = identify_languages(docs, model).orderBy("doc_id")
    expected = [("und", 0.0, False, "code")] * 3 + [("a", 0.5, False, "code")]
    assert (
        rows(predictions.select("lang_pred", "score", "accepted", "code")) == expected
    )
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


def test_model_without_labels_accepts_any_text_with_letters(spark):
    docs = create_documents_df(spark, [(1, "words"), (2, "42")])
    predictions = identify_languages(docs, fit_languages(docs)).orderBy("doc_id")
    assert rows(predictions.select("lang_pred", "accepted")) == [
        ("und", True),
        ("und", False),
    ]
