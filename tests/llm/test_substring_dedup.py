"""Tests that anchor sampling finds every duplicate window at any offset in either document."""

import random
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from logkiln.llm import plans, substring_dedup
from logkiln.llm.substring_dedup import difference_cover, remove_repeated_passages
from logkiln.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan, collect_records, rows
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)


def check(spark, docs, window=50, period=31, partitions=3):
    records = collect_records(
        remove_repeated_passages(
            create_documents_df(spark, docs, partitions), window, period
        )
    )
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], split_words(r["text"]))
        for r in records
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(remaining_words),
            remaining_words,
        )
        for (doc_id, text), remaining_words in zip(
            docs, remove_duplicate_spans(docs, window), strict=True
        )
    ]
    assert_same_rows(actual, expected)
    return sum(row["n_removed"] for row in records)


def test_difference_cover_generates_all_residues():
    for period in range(1, 200):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5 + 1


def test_detects_single_window_duplicate_at_every_offset_pair(spark):
    docs = []
    for first_offset in range(31):
        passage = generate_words(first_offset, 50)
        for offset in [first_offset, *range(31)]:
            prefix = [f"b{len(docs)}"] * offset
            suffix = [f"a{len(docs)}"] * (offset % 3)
            docs.append((len(docs), " ".join(prefix + passage + suffix)))
        docs.append((len(docs), " ".join([*passage[:49], "other"])))
    assert check(spark, docs, partitions=8) == 31 * 31 * 50


@pytest.mark.parametrize(("window", "period"), [(1, 1), (7, 7), (8, 4), (9, 7)])
@pytest.mark.usefixtures("as_if_large")
def test_handles_dense_overlaps_duplicate_rows_and_null_ids(spark, window, period):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, rng.randrange(40), 2)) for seed in range(30)),
    ]
    docs = [
        (rng.choice([None, -(2**63), *range(30)]), rng.choice(texts)) for _ in range(80)
    ]
    assert check(spark, docs + docs[:9], window, period) > 0


def test_handles_high_frequency_passage_and_very_long_texts(spark):
    passage = generate_words(0, 70)
    long_passage = generate_words(1, 400_000)
    docs = [
        (i, " ".join([f"b{i}"] * (i % 40) + passage + [f"a{i}"])) for i in range(2, 400)
    ]
    docs += [
        (400, " ".join(long_passage)),
        (401, " ".join(["new", *long_passage[-200_000:]])),
        (402, "z " * 999),
    ]
    assert check(spark, docs) == 397 * 70 + 200_000


def test_preserves_remaining_text_and_passthrough_columns(spark):
    docs = [(1, " a  b\tc\n"), (2, "x\n\na b\nc  y z "), (3, None), (4, " a  b\tc\n")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, docs),
        "variant carried positions is_copy n_words a.b",
    )
    result_df = remove_repeated_passages(
        docs_df.withColumn("nothing", F.lit(None)), 3, 2
    ).orderBy("doc_id")
    assert rows(result_df.select("text")) == [
        (" a  b\tc\n",),
        ("x\n\ny z ",),
        (None,),
        (" ",),
    ]
    assert rows(result_df.select(F.inline("removed_spans"))) == [(1, 4), (0, 3)]
    assert set(rows(result_df.select("variant", "carried", "`a.b`"))) == {
        ("variant", "carried", "a.b")
    }
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()


def test_all_three_passes_reuse_one_text_shuffle(spark, sample_dir):
    result_df = remove_repeated_passages(plans.read_corpus(spark, sample_dir)).select(
        "n_removed"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput [^\n]*text#", get_physical_plan(result_df)))
        == 3
    )
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_removes_all_occurrences_of_window_from_later_documents(spark):
    docs = [
        (i, f"start{i} {'to and fro ' * 40} middle {'to and fro ' * 17}")
        for i in range(9)
    ]
    assert check(spark, docs) == 8 * (120 + 1 + 51)


def test_occurrence_routing_is_deterministic_for_task_retries(spark):
    docs = [
        (i, " ".join(generate_words(0, 60) + generate_words(i, 5)))
        for i in range(1, 20)
    ]
    docs_df = create_documents_df(spark, docs, partitions=1)

    def capture_occurrences(ordered_df):
        with patch.object(
            substring_dedup, "_positions", wraps=substring_dedup._positions
        ) as positions_spy:
            remove_repeated_passages(materialize(ordered_df))
        return [sorted(rows(call.args[0])) for call in positions_spy.call_args_list]

    assert capture_occurrences(docs_df.orderBy("doc_id")) == capture_occurrences(
        docs_df.orderBy(F.desc("doc_id"))
    )
