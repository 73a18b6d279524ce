"""Tests that packing places each token once, with little padding and minimal sequence capacities."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logkiln.llm import plans
from logkiln.llm.packing import SEQUENCE_COSTS, best_fit, fill_sequences, pack_sequences
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpora import table, with_conflicting_columns

COSTS = {8: 10, 16: 18, 32: 34}
LENGTH_SCHEMA = "doc_id long, n_tokens long"


def validate_and_get_fill_ratio(pieces: list[dict], costs) -> float:
    """Assert each sequence is contiguous and has the smallest capacity that fits; return the fill ratio."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sum(
            p["n_tokens"] for p in sequences[piece["sequence_id"]]
        )
        sequences[piece["sequence_id"]].append(piece)
    for sequence in sequences.values():
        n_tokens = sum(piece["n_tokens"] for piece in sequence)
        assert {piece["capacity"] for piece in sequence} == {
            min(c for c in costs if c >= n_tokens)
        }
    total_capacity = sum(sequence[0]["capacity"] for sequence in sequences.values())
    return sum(piece["n_tokens"] for piece in pieces) / total_capacity


@pytest.mark.parametrize(
    ("sizes", "costs", "bins", "capacities"),
    [
        ([20, 15, 14, 3], COSTS, [0, 1, 1, 1], [32, 32]),
        ([30, 5], COSTS, [0, 1], [32, 8]),
        ([6, 6, 6, 6], {8: 8, 32: 64}, [0, 1, 2, 3], [8, 8, 8, 8]),
        ([17, 17, 17], {20: 25, 32: 34}, [0, 1, 2], [20, 20, 20]),
        ([5, 4, 4], COSTS, [0, 0, 0], [16]),
    ],
    ids=[
        "tightest-bin",
        "small-last-bin",
        "long-is-dear",
        "downsized",
        "one-bin-beats-two",
    ],
)
def test_best_fit_returns_expected_bins_and_capacities(sizes, costs, bins, capacities):
    actual_bins, _, actual_capacities = best_fit(sizes, costs)
    assert (actual_bins, actual_capacities) == (bins, capacities)


def test_packs_every_token_exactly_once(spark):
    rng = random.Random(6)
    edge_cases = [
        (None, 40),
        (900, 0),
        (901, None),
        (902, -1),
        (903, 32),
        (904, 3_000),
        *[(905, 7)] * 333,
    ]
    lengths = [*((doc_id, rng.randrange(1, 50)) for doc_id in range(600)), *edge_cases]
    input_df = with_conflicting_columns(
        table(spark, LENGTH_SCHEMA, lengths), "shard copies turn offset"
    )
    plan_df = pack_sequences(input_df.repartition(5), COSTS, shard_pieces=200)
    pieces = collect_records(plan_df)
    expected = [
        (i, start, min(32, n - start))
        for i, n in lengths
        for start in range(0, n or 0, 32)
    ]
    assert_same_rows(
        [(p["doc_id"], p["token_start"], p["n_tokens"]) for p in pieces], expected
    )
    assert validate_and_get_fill_ratio(pieces, COSTS) > 0.96
    assert_same_rows(
        pack_sequences(input_df.orderBy(F.desc("n_tokens")), COSTS, shard_pieces=200),
        plan_df,
    )
    assert pack_sequences(table(spark, LENGTH_SCHEMA, [])).isEmpty()


def test_packs_sample_data_with_minimal_padding(spark, sample_dir):
    pieces = collect_records(plans.packing_plan(spark, sample_dir))
    assert (
        len({p["doc_id"] for p in pieces})
        == plans.read_corpus(spark, sample_dir).count()
    )
    assert validate_and_get_fill_ratio(pieces, SEQUENCE_COSTS) > 0.99


def test_fill_sequences_places_tokens_at_planned_offsets(spark):
    tokens = {doc_id: list(range(100 * doc_id, 107 * doc_id)) for doc_id in range(1, 9)}
    encoded_df = table(spark, "doc_id long, ids array<int>", tokens.items())
    plan_df = pack_sequences(encoded_df.withColumn("n_tokens", F.size("ids")), COSTS)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(fill_sequences(plan_df, encoded_df, pad_id=0))
    }
    for piece in collect_records(plan_df):
        sequence = sequences[piece["sequence_id"]]
        size = piece["n_tokens"]
        assert len(sequence["ids"]) == piece["capacity"]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )
        expected_ids = tokens[piece["doc_id"]][piece["token_start"] :][:size]
        assert sequence["ids"][piece["offset"] :][:size] == expected_ids


def test_fill_sequences_handles_null_ids_duplicates_and_missing_documents(spark):
    input_rows = [
        (None, [1, 2, 3, 4]),
        *[(7, [5, 6, 7])] * 2,
        (8, [8, 8]),
        (7, [9]),
        (9, None),
    ]
    encoded_df = with_conflicting_columns(
        table(spark, "doc_id long, ids array<int>", input_rows), "document offset"
    )
    plan_df = pack_sequences(encoded_df.withColumn("n_tokens", F.size("ids")), COSTS)
    (sequence,) = collect_records(
        fill_sequences(
            plan_df, encoded_df.filter("doc_id IS DISTINCT FROM 8"), pad_id=0
        )
    )
    assert sequence["ids"] == [1, 2, 3, 4, 5, 6, 7, 5, 6, 7, 0, 0, 9, 0, 0, 0]
    assert (sequence["doc_ids"], sequence["offsets"]) == (
        [None, 7, 7, 8, 7],
        [0, 4, 7, 10, 12],
    )
