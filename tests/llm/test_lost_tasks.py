"""Test that operator results are unchanged when tasks fail after emitting rows and are retried."""

import pytest

from logkiln.llm.near_dedup import near_duplicate_groups
from logkiln.llm.neighbours import nearest_neighbours
from logkiln.llm.packing import pack_sequences
from logkiln.llm.secret_scans import RULES, BlobLedger
from logkiln.llm.substring_dedup import remove_repeated_passages
from logkiln.llm.token_rollups import TokenRollup
from tests.builders import fail_first_task_attempt
from tests.compare import assert_same_rows
from tests.llm.corpora import apply_random_edits, generate_words, table

# Dummy secret for testing.
SECRET = "0123456789abcdef" * 2


def create_flaky_df(spark, schema_ddl, rows):
    return fail_first_task_attempt(table(spark, schema_ddl, rows).coalesce(2))


@pytest.fixture
def docs(spark):
    """Return a base text, exact and near duplicates, a 60-word overlap and an unrelated text."""
    base = generate_words(1, 200)
    near_duplicate = [*base[:190], *apply_random_edits(base[190:], 10, 2)]
    word_lists = [
        base,
        base,
        near_duplicate,
        [*generate_words(3, 200), *base[:60]],
        [*generate_words(4, 80), SECRET],
    ]
    return create_flaky_df(
        spark, "doc_id long, text string", enumerate(map(" ".join, word_lists))
    )


def test_near_duplicates(docs):
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_same_rows(groups, enumerate([0, 0, 0, 3, 4]))


def test_repeated_passages(docs):
    removed_counts = remove_repeated_passages(docs).select("doc_id", "n_removed")
    assert_same_rows(removed_counts, enumerate([0, 200, 190, 60, 0]))


def test_secret_scanning(spark, tmp_path, docs):
    ledger = BlobLedger(spark, str(tmp_path))
    finding_counts = ledger.scan(docs).selectExpr("doc_id", "size(findings)")
    assert_same_rows(finding_counts, enumerate([0, 0, 0, 0, 1]))
    assert ledger.scans().count() == 4 * len(RULES)


def test_token_totals(spark, tmp_path):
    schema_ddl = "doc_id long, tokenizer_version string, n_tokens long, source string, lang string"
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(
        "only",
        create_flaky_df(
            spark, schema_ddl, [(n, "v", 5, "s", "en") for n in (1, 2, None)]
        ),
    )
    assert_same_rows(rollup.totals(), [("s", "en", "v", 3, 15)])


def test_packing(spark):
    lengths = create_flaky_df(
        spark, "doc_id long, n_tokens long", [(1, 6), (2, 2), (2, 2)]
    )
    packed = pack_sequences(lengths, {10: 10}).select("doc_id", "sequence_id", "offset")
    assert_same_rows(packed, [(1, 0, 0), (2, 0, 6), (2, 0, 8)])


def test_nearest_neighbours(spark):
    vectors = create_flaky_df(
        spark, "vec_id long, embedding array<float>", enumerate([[1], [2], [4]])
    )
    neighbours = nearest_neighbours(vectors, vectors, k=1)
    assert_same_rows(neighbours, [(0, 1, 1, 1.0), (1, 1, 0, 1.0), (2, 1, 1, 2.0)])
