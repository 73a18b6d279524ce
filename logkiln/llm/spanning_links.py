"""Compute the connectivity of each group's similarity graph without enumerating all similar pairs.

Each task processes a block of bounded weight and returns only its spanning forest. A group that
exceeds the block weight is split into several blocks, and its most central member, the pivot, is
replicated to each. Members connected to the pivot within their block form the core and are never
compared with each other again, so a large group of duplicates takes linear time. Non-core members
are then compared against every block of the group, which keeps the result exact.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm.ragged import run_starts
from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import materialize, materialize_and_measure

# Given a row index and candidate row indices, returns a mask of the candidates similar to that row.
Test = Callable[[int, np.ndarray], np.ndarray]

# Builds the similarity predicate for the rows of one tile (a block or a pair of blocks).
Similarity = Callable[[pa.RecordBatch], Test]

_TILE_KEY = ["group", "block", "other_block"]


def spanning_links(
    members: DataFrame, features: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return similar pairs `a`, `b` with the same connected components as all in-group similar pairs.

    `members` has the long columns `group`, `node`, `weight` and `centrality`. Centrality estimates
    the node's degree and only affects performance. `features` has one row per `node` with the
    columns that `similarity` needs. Both are read repeatedly, so materialize them.
    """

    def compute_edges(tiles: DataFrame) -> DataFrame:
        return materialize(_build_tile_forests(tiles, features, similarity))

    oversized_groups = materialize_and_measure(
        members.groupBy("group")
        .agg(
            F.ceil(F.sum("weight") / block_weight).alias("blocks"),
            F.max_by("node", "centrality").alias("pivot"),
        )
        .filter("blocks > 1")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    is_pivot = F.col("node").eqNullSafe(F.col("pivot"))
    assigned_blocks = F.when(is_pivot, _index_range(n_blocks)).otherwise(
        F.array(_hash_to_block(n_blocks))
    )
    intra_block_edges = compute_edges(
        skew_safe_join(members, oversized_groups, ["group"], "left").withColumns(
            {
                "block": F.explode(assigned_blocks),
                "other_block": F.lit(0),
                "is_core": is_pivot,
            }
        )
    )
    if not oversized_groups.count:
        return intra_block_edges.select("a", "b")

    core_nodes = intra_block_edges.filter("is_core").select(
        "group", F.col("b").alias("node"), "is_core"
    )
    labeled_members = materialize(
        skew_safe_join(members, oversized_groups, ["group"])
        .join(core_nodes, ["group", "node"], "left")
        .withColumn("is_core", is_pivot | F.col("is_core").isNotNull())
    )
    cross_block_edges = compute_edges(
        _build_non_core_tiles(labeled_members, block_weight)
    )
    return intra_block_edges.union(cross_block_edges).select("a", "b")


def _build_non_core_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Split members into core and non-core blocks, and pair each non-core block with all others."""
    is_core = F.col("is_core")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, F.col("weight"))) / block_weight)

    block_counts = members.groupBy("group").agg(
        count_blocks(~is_core).alias("stray_blocks"),
        count_blocks(is_core).alias("core_blocks"),
    )
    n_non_core = F.col("stray_blocks")
    n_core = F.col("core_blocks")
    assigned_block = F.when(is_core, n_non_core + _hash_to_block(n_core)).otherwise(
        _hash_to_block(n_non_core)
    )
    paired_blocks = _index_range(
        F.when(is_core, n_non_core).otherwise(n_non_core + n_core)
    )
    return (
        skew_safe_join(members, block_counts.filter(n_non_core > 0), ["group"])
        .withColumns({"own": assigned_block, "partner": F.explode(paired_blocks)})
        .filter("own != partner")
        .withColumn("block", F.least("own", "partner"))
        .withColumn("other_block", F.greatest("own", "partner"))
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _build_tile_forests(
    tiles: DataFrame, features: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build a spanning forest for each tile. `is_core` flags edges that connect `b` to the core."""

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            parents = np.full(len(batch), -1)
            is_core = batch["is_core"].to_numpy(zero_copy_only=False, writable=True)
            for tile in map(slice, offsets[:-1], offsets[1:]):
                tile_parents, is_core[tile] = _spanning_forest(
                    is_core[tile], similarity(batch[tile])
                )
                parents[tile] = np.where(
                    tile_parents < 0, -1, tile_parents + tile.start
                )
            edges = {
                "group": batch["group"],
                "a": batch["node"].to_numpy()[parents],
                "b": batch["node"],
                "is_core": is_core,
            }
            yield pa.record_batch(edges).filter(parents >= 0)

    return (
        tiles.select(*_TILE_KEY, "node", "centrality", "is_core")
        .join(features, "node")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("centrality"), "node")
        .mapInArrow(build_forests, "group long, a long, b long, is_core boolean")
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so no tile spans two batches. Yield each batch with its tile offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            np.any([run_starts(rows[key].to_numpy()) for key in _TILE_KEY], axis=0)
        )
        yield rows[: starts[-1]], starts
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _spanning_forest(
    is_core: np.ndarray, is_similar: Test
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's breadth-first search parent (or -1) and whether it connects to the core.

    Core rows are treated as already connected. Two visited rows are never compared.
    """
    parents = np.full(len(is_core), -1)
    reaches_core = is_core.copy()
    frontier = np.flatnonzero(is_core)
    unvisited = np.flatnonzero(~is_core)
    while len(unvisited):
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
        if len(frontier) <= len(unvisited):
            candidates = unvisited
            for row in frontier:
                match_mask = is_similar(row, candidates)
                parents[candidates[match_mask]] = row
                candidates = candidates[~match_mask]
        else:
            for row in unvisited:
                parents[row] = next(iter(frontier[is_similar(row, frontier)]), -1)
        frontier = unvisited[parents[unvisited] >= 0]
        unvisited = unvisited[parents[unvisited] < 0]
        reaches_core[frontier] = reaches_core[parents[frontier]]
    return parents, reaches_core
