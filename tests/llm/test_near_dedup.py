"""Test that near-duplicate groups match an all-pairs comparison, regardless of block size."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from logkiln.llm import near_dedup
from logkiln.llm.near_dedup import (
    MinHashIndex,
    drop_near_duplicates,
    hamming_clusters,
    near_duplicate_groups,
    shared_buckets,
)
from logkiln.llm.spanning_links import spanning_links
from logkiln.scratch import materialize
from tests.compare import assert_same_rows, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.test_lost_tasks import fail_first_task_attempt


def partition(labels: dict[int, int]) -> set[frozenset[int]]:
    groups = {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }
    return {group for group in groups if len(group) > 1}


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_radius_always_share_a_bucket(errors):
    index = MinHashIndex(chunk_errors=errors)
    rng = np.random.default_rng(errors)
    for _ in range(50):
        chunk_positions = rng.permuted(
            np.arange(index.values).reshape(index.chunks, -1), axis=1
        )
        flip_positions = rng.permutation(chunk_positions[:, : errors + 1].ravel())
        signatures = np.tile(rng.integers(2**16, size=index.values), (3, 1))
        signatures[1, flip_positions[: index.radius]] ^= 1
        signatures[2, flip_positions[: index.radius + 1]] ^= 1
        base_keys, near_keys, far_keys = map(set, index.bucket_keys(signatures))
        assert base_keys & near_keys and not base_keys & far_keys


def test_hamming_clusters_match_brute_force(spark):
    index = MinHashIndex(bits=2, chunks=3, chunk_values=4, block_bytes=100)
    signatures = (
        np.random.default_rng(8).integers(4, size=(90, index.values)).astype("<u2")
    )
    signatures_df = table(
        spark, "node long, signature binary", enumerate(map(bytes, signatures))
    )
    materialized_df = materialize(signatures_df.repartition(4))
    clusters = hamming_clusters(
        shared_buckets(materialized_df, index), materialized_df, index
    )
    actual = dict(rows(clusters.select("node", "group")))
    expected = brute_force.connected_components(
        list(range(90)),
        lambda a, b: (signatures[a] != signatures[b]).sum() <= index.radius,
    )
    assert partition(actual) == partition(expected) and len(partition(actual)) > 3


@pytest.mark.parametrize("block_weight", [7, 1000])
def test_spanning_links_connect_components_without_emitting_all_pairs(
    spark, block_weight
):
    rng = random.Random(9)
    positions = [0] * 150 + [rng.randrange(200) for _ in range(80)]

    def make_distance_predicate(tile):
        tile_positions = tile["place"].to_numpy()
        return (
            lambda i, candidates: abs(tile_positions[candidates] - tile_positions[i])
            <= 2
        )

    members = [(1, node, 1, -node) for node in range(len(positions))]
    edges = spanning_links(
        table(spark, "group long, node long, weight long, centrality long", members),
        table(spark, "node long, place long", enumerate(positions)),
        make_distance_predicate,
        block_weight,
    )
    pairs = {frozenset(edge) for edge in rows(edges)}
    nodes = list(range(len(positions)))
    actual = brute_force.connected_components(nodes, lambda a, b: {a, b} in pairs)
    assert actual == brute_force.connected_components(
        nodes, lambda a, b: abs(positions[a] - positions[b]) <= 2
    )
    assert len(pairs) < 2 * len(positions)


def build_mixed_corpus() -> list[tuple[int, str]]:
    base = generate_words(1, 150)
    chain = generate_words(2, 400)
    shared_prefix = generate_words(3, 60)
    word_lists = [
        *(apply_random_edits(base, seed % 9, seed) for seed in range(120)),
        *(chain[start : start + 100] for start in range(0, 300, 10)),
        *(shared_prefix + generate_words(100 + seed, 15) for seed in range(60)),
        generate_words(4, 104),
        generate_words(4, 79),
        generate_words(5, 104),
        generate_words(5, 78),
    ]
    short_texts = [
        "One  two",
        "one TWO\n",
        "one two three",
        "É",
        "é",
        "a " * 5,
        "a " * 99,
    ]
    texts = [
        *map(" ".join, word_lists),
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(
        zip(random.Random(10).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


def test_groups_match_brute_force(spark):
    long_doc = generate_words(6, 350_000)
    corpus = [
        *build_mixed_corpus()[::3],
        (900, " ".join(long_doc)),
        (901, " ".join(apply_random_edits(long_doc, 99, 1))),
    ]
    actual = near_duplicate_groups(create_documents_df(spark, corpus))
    assert_same_rows(actual, brute_force.find_near_duplicates(corpus))


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_when_buckets_and_clusters_are_split(spark):
    corpus = build_mixed_corpus()
    docs = with_conflicting_columns(
        create_documents_df(spark, corpus), "node group signature sketch component_id"
    )
    actual = near_duplicate_groups(docs, MinHashIndex(block_bytes=4_000))
    assert_same_rows(actual, brute_force.find_near_duplicates(corpus))


def test_shared_template_does_not_create_large_candidate_groups(spark):
    template = generate_words(0, 70)
    corpus = [(i, " ".join(template + generate_words(i, 30))) for i in range(1, 301)]
    corpus.append((301, f"{corpus[0][1]} more"))
    with patch.object(near_dedup, "spanning_links", wraps=spanning_links) as spy:
        actual = near_duplicate_groups(create_documents_df(spark, corpus))
    assert_same_rows(actual, brute_force.find_near_duplicates(corpus))
    assert (
        spy.call_args_list[0]
        .args[0]
        .groupBy("group")
        .count()
        .filter("count > 10")
        .isEmpty()
    )


def test_task_retries_do_not_change_groups(spark):
    corpus = build_mixed_corpus()[::4]
    actual = near_duplicate_groups(
        fail_first_task_attempt(create_documents_df(spark, corpus))
    )
    assert_same_rows(actual, brute_force.find_near_duplicates(corpus))


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    corpus = [
        *[(1, "repeated row")] * 3,
        (1, "Repeated Row"),
        (1, "same id"),
        (1, "same id again"),
        (None, "repeated row"),
        (None, "no id"),
        (None, "NO ID"),
        (2, None),
        (3, None),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, corpus), "key text_hash")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [corpus[0], *corpus[4:6], corpus[7], *corpus[9:]]
    assert_same_rows(deduplicated.selectExpr("doc_id", "lower(text)"), expected)
    assert near_duplicate_groups(docs).count() == len(corpus)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
