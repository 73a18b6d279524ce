"""Tests that token counts match tiktoken and rollup totals stay correct across upserts and deletes."""

import base64
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logkiln.llm import plans, token_rollups
from logkiln.llm.batch_log import BatchLog
from logkiln.llm.token_counts import TokenCounter
from logkiln.llm.token_rollups import TokenRollup, count_document_tokens
from tests.builders import session_settings
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
)

PUBLISHED_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TOKEN_COUNT_SCHEMA = (
    "doc_id long, tokenizer_version string, n_tokens long, source string, lang string"
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(plans.resolve_vocabulary_path(plans.BYTE_VOCABULARY))


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def test_counts_and_ids_match_tiktoken_on_full_texts(spark, counter):
    lines = (
        plans.resolve_vocabulary_path(plans.BYTE_VOCABULARY).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "'s",
        "'",
        "ll",
        "the",
        "é",
        "7",
        "..",
        "語",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    text_without_spaces = "".join(rng.choices(fragments[2:], k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        text_without_spaces,
        "many words " * 300_000,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "counts"
    )
    expected = [reference_encoding.encode_ordinary(text or "") for text in texts]
    counts_df = count_document_tokens(docs_df, counter).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, enumerate(map(len, expected)))
    assert dict(rows(docs_df.select("doc_id", counter.ids("text")))) == dict(
        enumerate(expected)
    )
    assert counter.end_id == len(ranks)


def test_long_newline_run_does_not_overflow_regex_engine(spark, counter):
    docs_df = create_documents_df(spark, [(1, "\n" * 1_200_001 + "x")])
    assert rows(docs_df.select(counter.count("text"))) == [(600_002,)]


def test_totals_reflect_random_upserts_and_deletes(spark, rollup):
    rng, state = random.Random(2), {}
    for batch in range(4):
        deleted_ids = rng.sample(range(40), 8)
        keys = rng.sample(
            [(doc_id, version) for doc_id in range(30) for version in "ab"], 25
        )
        upserts = [
            (*k, rng.randrange(4), rng.choice(["s", None]), rng.choice("xy"))
            for k in keys
        ]
        state = {key: row for key, row in state.items() if key[0] not in deleted_ids}
        state |= {row[:2]: row for row in upserts}

        deletes_df = table(
            spark,
            "doc_id long",
            [(doc_id,) for doc_id in [*deleted_ids, *deleted_ids, None]],
        )
        assert rollup.commit(
            f"day/{batch}", table(spark, TOKEN_COUNT_SCHEMA, upserts), deletes_df
        )
        doc_counts, token_counts = Counter(), Counter()
        for _, version, n_tokens, source, lang in state.values():
            doc_counts[source, lang, version] += 1
            token_counts[source, lang, version] += n_tokens
        assert_same_rows(
            rollup.totals(),
            [(*group, doc_counts[group], token_counts[group]) for group in doc_counts],
        )


def test_commit_is_idempotent_and_records_only_changes(spark, rollup):
    first_df = table(
        spark, TOKEN_COUNT_SCHEMA, [(1, "v", 5, "s", "en"), (2, "v", 7, "s", "en")]
    )
    second_df = table(
        spark, TOKEN_COUNT_SCHEMA, [(1, "v", 5, "s", "en"), (2, "v", 9, "s", "en")]
    )
    batches = [
        ("first", first_df),
        ("second", second_df),
        ("second", second_df),
        ("first", first_df),
    ]
    assert [rollup.commit(*batch) for batch in batches] == [True, True, False, False]
    entries_df = rollup.entries().select("doc_id", "sign", "n_tokens")
    assert_same_rows(entries_df, [(1, 1, 5), (2, 1, 7), (2, -1, 7), (2, 1, 9)])
    assert rows(rollup.totals()) == [("s", "en", "v", 2, 14)]


def test_small_batch_uses_broadcast_join_and_predicate_pushdown(spark, rollup):
    rollup.commit(
        "old",
        table(spark, TOKEN_COUNT_SCHEMA, [(n, "v", 5, "s", "en") for n in range(100)]),
    )
    counts_df = table(
        spark, TOKEN_COUNT_SCHEMA, [(99, "v", 6, "s", "en"), (120, "v", 6, "s", "en")]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(rollup._signed(counts_df, counts_df.limit(0)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "GreaterThanOrEqual(doc_id,99), LessThanOrEqual(doc_id,120)" in plan


@pytest.mark.usefixtures("as_if_large")
def test_compaction_drops_history_but_preserves_counts_and_batch_ids(spark, rollup):
    rollup.compact()
    first_df = table(
        spark,
        TOKEN_COUNT_SCHEMA,
        [(n, "v", 5, "s", None) for n in (1, 2, 3, None, None)],
    )
    second_df = table(spark, TOKEN_COUNT_SCHEMA, [(2, "v", 9, "s", None)])
    rollup.commit("first", first_df)
    rollup.commit("second", second_df, deleted=first_df.filter("doc_id = 3"))
    rollup.compact()
    entries_df = rollup.entries().select("doc_id", "sign", "n_tokens")
    assert_same_rows(entries_df, [(1, 1, 5), (2, 1, 9), (None, 1, 5), (None, 1, 5)])
    assert rows(rollup.totals()) == [("s", None, "v", 4, 24)]
    assert not rollup.commit("first", first_df)
    assert rollup.commit("third", deleted=second_df)
    assert rows(rollup.totals()) == [("s", None, "v", 3, 15)]


def test_failed_commit_leaves_no_partial_state(spark, rollup, monkeypatch):
    counts_df = table(spark, TOKEN_COUNT_SCHEMA, [(1, "v", 5, "s", "en")])
    with monkeypatch.context() as patcher, pytest.raises(PySparkException):
        failing_df = counts_df.filter(F.raise_error("disk full").isNull())
        patcher.setattr(token_rollups, "_add", lambda *_: failing_df)
        rollup.commit("only", counts_df)
    assert rollup.totals().isEmpty() and rollup.entries().isEmpty()
    assert rollup.commit("only", counts_df)
    assert rows(rollup.totals()) == [("s", "en", "v", 1, 5)]


def test_handles_nulls_duplicates_and_empty_batches(spark, rollup):
    assert rollup.commit("empty") and rollup.totals().isEmpty()
    counts = [
        (1, None, 3, None, None),
        (1, None, 8, None, None),
        (2, None, None, None, None),
    ]
    null_id_counts = [(None, None, 10, None, None)] * 2
    rollup.commit(
        "odd",
        with_conflicting_columns(
            table(spark, TOKEN_COUNT_SCHEMA, counts + null_id_counts), "sign old new"
        ),
    )
    assert rows(rollup.totals()) == [(None, None, None, 4, 28)]


def test_batch_log_rejects_conflicting_concurrent_write(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="another job"), log.writing(
        "slow"
    ), log.writing("fast"):
        pass
    assert "fast" in log and "slow" not in log
