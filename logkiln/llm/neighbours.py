"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile. A matrix
product of the int8 codes approximates every distance in a tile to within the sum of the two
vectors' quantisation errors. Pairs that these bounds cannot prune are rescored on the original
vectors, so no neighbour is missed. The per-tile top-k results are then merged using heaps.
"""

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.ragged import as_binaries, run_starts
from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import materialize, materialize_and_measure

_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)

# Maximum number of elements per intermediate matrix and of rows per output batch.
_MAX_MATRIX_CELLS = 2**20
_BATCH_ROWS = 10_000

# Widens the error bounds, relative to a vector's norm, to allow for float64 rounding.
_ROUNDING_TOLERANCE = 1e-6


class _QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_values: int = 2**21
) -> DataFrame:
    """Return the `k` nearest candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. `score` is the Euclidean
    distance in double precision. `rank` starts at 1, with ties broken by the smaller id. A query
    never matches its own id or a vector of another dimension, and gets fewer than `k` rows if
    there are too few candidates.

    Rows are dropped if the id is null or the vector is null, all zero, or has a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector. A block holds about
    `block_values` elements regardless of input size or skew. Each block is shuffled once per block
    of the other input, so larger blocks use more memory but shuffle less data.
    """
    if k < 1 or block_values < 1:
        raise ValueError("k and the block size must be positive")
    queries = materialize(_clean_vectors(queries))
    candidates = materialize(_clean_vectors(candidates))

    def count_blocks(vectors: DataFrame, output_col: str) -> DataFrame:
        return vectors.groupBy("length").agg(
            F.ceil(F.sum("length") / block_values).alias(output_col)
        )

    grid = materialize_and_measure(
        count_blocks(queries, "rows").join(
            count_blocks(candidates, "columns"), "length"
        )
    )

    def assign_tiles(
        vectors: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        coordinates = {
            partition_axis: F.pmod(F.xxhash64("vec_id"), F.col(f"{partition_axis}s")),
            replication_axis: F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{replication_axis}s") - 1)
            ),
        }
        tiled = skew_safe_join(vectors, grid, ["length"]).withColumns(coordinates)
        tile = F.struct("length", "row", "column").alias("tile")
        return tiled.select(tile, "vec_id", "embedding")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k)

    def merge_tile_results(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranked = _merge_top_k(batches, k)
        while rows := list(islice(ranked, _BATCH_ROWS)):
            yield pa.record_batch(
                list(zip(*rows, strict=True)), schema=_NEIGHBOUR_SCHEMA
            )

    return (
        assign_tiles(queries, "row", "column")
        .groupBy("tile")
        .cogroup(assign_tiles(candidates, "column", "row").groupBy("tile"))
        .applyInArrow(search_tile, "query_id long, score double, vec_id long")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            merge_tile_results, "query_id long, rank int, vec_id long, score double"
        )
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(F.col("vec_id").isNotNull() & is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    if len(queries) and len(candidates):
        ids, vectors = _limit_duplicate_vectors(
            *_unpack_vectors(candidates.sort_by("vec_id")), k + 1
        )
        centroid = vectors.mean(axis=0)
        quantised = _quantise(vectors - centroid)
        batch_size = max(1, _MAX_MATRIX_CELLS // len(ids))
        for start in range(0, len(queries), batch_size):
            query_ids, query_vectors = _unpack_vectors(
                queries[start : start + batch_size]
            )
            lower, upper = _distance_bounds(
                _quantise(query_vectors - centroid), quantised
            )

            # Prune against the (k + 1)th upper bound, since the query itself may be a candidate.
            cutoff_idx = min(k, len(ids) - 1)
            is_pruned = (
                lower > np.partition(upper, cutoff_idx, axis=1)[:, cutoff_idx, None]
            )
            query_idx, candidate_idx = np.nonzero(
                ~is_pruned & (query_ids[:, None] != ids)
            )
            scores = _distances(query_vectors, query_idx, vectors, candidate_idx)
            order = np.lexsort((candidate_idx, scores, query_idx))
            top_k = order[_offsets_within_runs(query_idx[order]) < k]
            results.append(
                (query_ids[query_idx[top_k]], scores[top_k], ids[candidate_idx[top_k]])
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "score", "vec_id"])


def _unpack_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the first `max_copies` of each vector, since later duplicates always lose the tie."""
    data = vectors.view(np.uint8)
    vector_bytes = as_binaries(data.ravel(), np.arange(len(ids) + 1) * data.shape[1])
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    keep_idx = np.sort(order[_offsets_within_runs(group_ids[order]) < max_copies])
    return ids[keep_idx], vectors[keep_idx]


def _offsets_within_runs(values: np.ndarray) -> np.ndarray:
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(np.where(run_starts(values), indices, 0))


def _quantise(vectors: np.ndarray) -> _QuantisedVectors:
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(np.float64).tiny)
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    dequantised = codes * scales[:, None]
    squared_norms = np.square(dequantised).sum(axis=1)
    errors = np.linalg.norm(
        vectors - dequantised, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
    return _QuantisedVectors(codes, scales, squared_norms, errors)


def _distance_bounds(
    left: _QuantisedVectors, right: _QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pairwise distance using the triangle inequality."""
    # NumPy matmul is only fast for floats, so pick a float type that holds the dot products exactly.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    squared_distances = dot_products * np.outer(-2 * left.scales, right.scales)
    squared_distances += left.squared_norms[:, None] + right.squared_norms
    distances = np.sqrt(np.maximum(squared_distances, 0))
    errors = left.errors[:, None] + right.errors
    return distances - errors, distances + errors


def _distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances, summing in dimension order so scores match across tiles."""
    squared_distances = np.zeros(len(left_idx))
    for left_values, right_values in zip(left.T, right.T, strict=True):
        squared_distances += np.square(left_values[left_idx] - right_values[right_idx])
    return np.sqrt(squared_distances)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Rank each query's matches using a heap of size `k`. Rows must arrive grouped by query."""
    matches = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for query_id, query_matches in groupby(matches, itemgetter(0)):
        for rank, (_, score, vec_id) in enumerate(heapq.nsmallest(k, query_matches), 1):
            yield query_id, rank, vec_id, score
