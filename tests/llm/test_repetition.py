"""Tests that suffix-array repeat detection matches brute-force n-gram comparison."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from logkiln.llm.repetition import (
    RepetitionRules,
    evaluate_repetition,
    longest_repeats,
    suffix_array,
)
from tests.compare import get_physical_plan, collect_records, rows
from tests.llm.brute_force import find_repeated_positions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_and_longest_repeats_match_brute_force(symbols):
    def get_common_prefix_length(i, j):
        return max(
            n for n in range(len(symbols) - max(i, j) + 1) if prefixes_match(i, j, n)
        )

    def prefixes_match(i, j, length):
        return symbols[i : i + length] == symbols[j : j + length]

    positions = range(len(symbols))
    array = np.array(symbols, np.int64)
    assert suffix_array(array).tolist() == sorted(positions, key=lambda i: symbols[i:])
    expected = [
        max((get_common_prefix_length(i, j) for j in positions if j != i), default=0)
        for i in positions
    ]
    assert longest_repeats(array).tolist() == expected


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é|\n", " "], k=length))
        for length in range(99)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *random_texts[:3]]
    result_df = evaluate_repetition(
        create_documents_df(spark, enumerate(texts)), RepetitionRules(min_repeat=5)
    )
    assert result_df.count() == len(texts)
    for row in collect_records(result_df):
        text, words = row["text"] or "", split_words(row["text"])
        lines = [line for line in text.split("\n") if split_words(line)]
        spans = [range(span["start"], span["end"]) for span in row["repeat_spans"]]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == sum(character in "#*$%&|<>" for character in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(find_repeated_positions(words, 3))
        assert [position for span in spans for position in span] == sorted(
            find_repeated_positions(words, 5)
        )
        assert row["n_covered_words"] == sum(map(len, spans))
        lengths = [n for n in range(1, len(words)) if find_repeated_positions(words, n)]
        assert row["longest_repeat"] == max(lengths, default=0)


def test_rule_threshold_boundaries(spark):
    def build_text(n_repeated, n_words):
        return " ".join(
            [
                *generate_words(1, n_repeated),
                *generate_words(2, n_words - 2 * n_repeated),
                *generate_words(1, n_repeated),
            ]
        )

    cases = {
        build_text(0, 49): (True, False, 0),
        build_text(0, 50): (False, True, 0),
        build_text(25, 200): (False, True, 2),
        build_text(26, 200): (False, False, 2),
        build_text(25, 100): (False, False, 2),
        build_text(26, 100): (True, False, 2),
        build_text(200, 5000): (False, True, 2),
        build_text(201, 5000): (False, False, 2),
    }
    result_df = evaluate_repetition(
        create_documents_df(spark, enumerate(cases))
    ).orderBy("doc_id")
    assert rows(result_df.select("base_failed", "kept", "n_maximal_repeats")) == list(
        cases.values()
    )


def test_handles_very_long_periodic_text(spark):
    result_df = evaluate_repetition(
        create_documents_df(spark, [(None, "to and fro " * 300_000)])
    )
    assert rows(result_df.select("longest_repeat", "covered_fraction")) == [
        (899_997, 1.0)
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a b")]), "profile Profile_ kept"
    )
    result_df = evaluate_repetition(docs_df)
    assert rows(result_df.select("profile", "Profile_", "kept")) == [
        ("profile", "Profile_", False)
    ]
    assert evaluate_repetition(create_documents_df(spark, [])).isEmpty()


def test_filtering_on_result_evaluates_udf_once(spark):
    plan = get_physical_plan(
        evaluate_repetition(create_documents_df(spark, [(1, "a b")])).filter("kept")
    )
    assert plan.count(") ArrowEvalPython") == 1
