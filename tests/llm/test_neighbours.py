"""Tests that quantised nearest-neighbour search matches brute-force search exactly."""

import math

import numpy as np
import pytest

from logkiln.llm.neighbours import _distance_bounds, _quantise, nearest_neighbours
from tests.compare import assert_same_rows
from tests.llm.corpora import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_neighbours(queries: dict, candidates: dict, k: int) -> list[tuple]:
    neighbours = []
    for query_id, query in queries.items():
        candidate_ids = [
            i
            for i, vector in candidates.items()
            if i != query_id and len(vector) == len(query)
        ]
        nearest = sorted((math.dist(query, candidates[i]), i) for i in candidate_ids)[
            :k
        ]
        neighbours += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(nearest, 1)
        ]
    return neighbours


@pytest.mark.parametrize("length", [1, 64, 2_000])
def test_distance_bounds_are_valid_and_tight(length):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(60, length)) * 10.0 ** rng.integers(-9, 9, size=(60, 1))
    lower, upper = _distance_bounds(_quantise(vectors), _quantise(vectors))
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    norms = np.linalg.norm(vectors, axis=1)
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (upper - lower < 0.03 * (norms[:, None] + norms)).all()


@pytest.mark.parametrize("block_values", [200, 2**19])
def test_handles_duplicates_tight_clusters_and_outliers(spark, block_values):
    rng = np.random.default_rng(11)
    clusters = [
        rng.normal(size=(150, 8)),
        np.ones((150, 8)),
        5 + 1e-7 * rng.normal(size=(99, 8)),
    ]
    points = np.concatenate([*clusters, 1e6 * rng.normal(size=(3, 8))])
    vectors = dict(
        zip(rng.permutation(len(points)).tolist(), points.tolist(), strict=True)
    )
    queries = {i: vector for i, vector in vectors.items() if i % 7 == 0}
    input_dfs = (
        table(spark, VECTOR_SCHEMA, data.items()).repartition(3)
        for data in (queries, vectors)
    )
    result_df = nearest_neighbours(*input_dfs, block_values=block_values)
    assert_same_rows(result_df, reference_neighbours(queries, vectors, 10))


@pytest.mark.usefixtures("as_if_large")
def test_ignores_invalid_and_duplicate_rows(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0],
        5: [3.0],
        6: [1.0] * 3,
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    input_rows = [*valid.items(), (1, [1.0, 0.0]), (2, [9.0, 9.0]), (None, [1.0, 1.0])]
    vectors_df = table(spark, VECTOR_SCHEMA, [*input_rows, *enumerate(invalid, 10)])
    vectors_df = with_conflicting_columns(vectors_df, "length row tile score")
    assert_same_rows(
        nearest_neighbours(vectors_df, vectors_df),
        reference_neighbours(valid, valid, 10),
    )
    empty_df = table(spark, VECTOR_SCHEMA, [])
    assert nearest_neighbours(vectors_df, empty_df).isEmpty()
    assert nearest_neighbours(empty_df, vectors_df).isEmpty()
