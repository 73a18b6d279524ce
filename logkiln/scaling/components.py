"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import MeasuredDataFrame, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` with an edge to another node to its `component`, a representative node id.

    `edges` has the bigint columns `a` and `b`. Each iteration merges every node into the node with
    the smallest hash among itself and its neighbours. Reseeding the hash each time shrinks even a
    long chain by a constant factor, so a single task can finish after O(log n) iterations.
    """
    mappings: list[MeasuredDataFrame] = []
    graph = materialize_and_measure(_normalize_edges(edges))
    while graph.count and not graph.fits_task:
        mappings.append(
            materialize_and_measure(_merge_neighbours(graph.rows, seed=len(mappings)))
        )
        contracted = _relabel(
            _relabel(graph.rows, "a", mappings[-1]), "b", mappings[-1]
        )
        graph = materialize_and_measure(_normalize_edges(contracted))

    components = _run_single_task_union_find(graph.rows)
    for mapping in reversed(mappings):
        components = _relabel(
            mapping.rows, "component", materialize_and_measure(components)
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    return (
        edges.withColumn(
            "winner", F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b"))
        )
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min_by("winner", F.xxhash64(F.lit(seed), "winner")).alias("component"))
    )


def _relabel(df: DataFrame, column: str, components: MeasuredDataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component ids. Unmatched nodes are unchanged."""
    labels = components.rows.select("node", "component").toDF(column, "_to")
    joined = skew_safe_join(df, replace(components, rows=labels), [column], "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_to")


def _run_single_task_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict[int, int] = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for batch in batches:
            for a, b in zip(
                batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
            ):
                parents[find_root(a)] = find_root(b)
        if parents:
            nodes = list(parents)
            yield pa.record_batch(
                {"node": nodes, "component": [find_root(node) for node in nodes]}
            )

    return edges.coalesce(1).mapInArrow(union_find, "node bigint, component bigint")
