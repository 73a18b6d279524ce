"""Best-fit packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length (Ding et al., ICML 2024). The
pieces are hash-partitioned into fixed-size shards, so every shard has the same length distribution
and can be packed independently.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.scratch import materialize

# Cost of each allowed length: its token count, including padding, plus a fixed per-sequence overhead.
SEQUENCE_COSTS = MappingProxyType(
    {length: length + 64 for length in (512, 1024, 2048, 4096, 8192)}
)

# (bin index per item, offset per item, capacity per bin)
Packing = tuple[list[int], list[int], list[int]]

_PLACEMENT_SCHEMA = (
    "sequence_id long, capacity int, offset int, "
    "doc_id long, token_start long, n_tokens int, doc_tokens long"
)


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 4_096,
) -> DataFrame:
    """Assign every document's tokens to sequences, given `doc_id` and `n_tokens` in `doc_lengths`.

    Returns one row per piece. A piece covers `n_tokens` of the `doc_tokens` tokens in `doc_id`,
    starting at `token_start`, and is placed at `offset` in sequence `sequence_id` of length
    `capacity`. Sequence ids are unique but not consecutive. The result does not depend on input
    order or partitioning.

    Duplicate rows and rows with null ids are packed too. Rows with a null or non-positive length
    are dropped. Pieces of equal length are placed in ascending id order. Other columns are ignored.
    """
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError("sequence lengths and the shard size must be positive")
    costs, max_length = dict(costs), max(costs)
    doc_tokens = F.col("doc_tokens")
    copies = F.col("copies")
    documents = materialize(
        doc_lengths.select(F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"))
        .filter("n_tokens > 0")
        .groupBy("doc_id", F.col("n_tokens").alias("doc_tokens"))
        .agg(F.count("*").alias("copies"))
    )
    total_pieces = (
        documents.agg(F.sum(copies * F.ceil(doc_tokens / max_length))).first()[0] or 1
    )
    n_shards = -(-total_pieces // shard_pieces)

    # Distribute duplicate rows round-robin across shards, starting at the shard they hash to.
    base_shard = F.pmod(F.xxhash64("doc_id", doc_tokens, "token_start"), n_shards)
    piece_starts = F.sequence(F.lit(0), doc_tokens - 1, F.lit(max_length))
    pieces = (
        documents.withColumn("token_start", F.explode(piece_starts))
        .withColumn(
            "turn",
            F.explode(F.sequence(F.lit(0), F.least(copies, F.lit(n_shards)) - 1)),
        )
        .select(
            ((base_shard + F.col("turn")) % n_shards).alias("shard"),
            F.ceil((copies - F.col("turn")) / n_shards).alias("copies"),
            "doc_id",
            "token_start",
            F.least(doc_tokens - F.col("token_start"), F.lit(max_length))
            .cast("int")
            .alias("n_tokens"),
            doc_tokens,
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = [
            (name, "ascending") for name in ("doc_id", "doc_tokens", "token_start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        shard = shard.take(np.repeat(np.arange(len(shard)), shard["copies"].to_numpy()))
        bins, offsets, capacities = best_fit(shard["n_tokens"].to_pylist(), costs)
        placements = {
            "sequence_id": np.array(bins) * n_shards + shard["shard"].to_numpy(),
            "capacity": np.array(capacities, np.int32)[bins],
            "offset": np.array(offsets, np.int32),
        }
        passthrough_cols = ("doc_id", "token_start", "n_tokens", "doc_tokens")
        return pa.table(placements | {name: shard[name] for name in passthrough_cols})

    return pieces.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def best_fit(sizes: list[int], costs: Mapping[int, float]) -> Packing:
    """Pack items, already sorted by descending size, into bins with the capacities in `costs`.

    Each item goes into the open bin, of any capacity, that it fits most tightly. If none has room,
    a new bin is opened with the capacity that has the lowest cost per token the remaining items
    could fill. Finally, each bin is resized to the cheapest capacity that holds its load.

    This can produce two small bins where one larger bin would cost less, so a second pass assumes
    that more items will follow, and the cheaper packing is returned.
    """
    packings = (
        _assign_bins(sizes, costs, sum(sizes) + extra_tokens)
        for extra_tokens in (0, max(costs))
    )
    return min(
        packings, key=lambda packing: sum(costs[capacity] for capacity in packing[-1])
    )


def _assign_bins(
    sizes: list[int], costs: Mapping[int, float], remaining_tokens: int
) -> Packing:
    bins, offsets, loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = _cheapest_capacity(costs, size, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets, [_cheapest_capacity(costs, load, load) for load in loads]


def _cheapest_capacity(costs: Mapping[int, float], min_load: int, max_load: int) -> int:
    """Return the smallest capacity that minimises cost per token for a load in the given range."""
    feasible_capacities = (
        capacity for capacity in sorted(costs) if capacity >= min_load
    )
    return min(
        feasible_capacities,
        key=lambda capacity: costs[capacity] / min(capacity, max_load),
    )


def fill_sequences(
    placements: DataFrame, encoded_docs: DataFrame, pad_id: int
) -> DataFrame:
    """Build sequences from `pack_sequences` output and the `doc_id` and `ids` in `encoded_docs`.

    Returns each sequence's `ids`, padded to its capacity, with the `doc_ids` and `offsets` of its
    pieces for the attention mask.

    The join key is the document's id, which may be null, and its length. For duplicate keys, the
    lexicographically smallest `ids` are used for every placement. Placements with no match in
    `encoded_docs` are filled with `pad_id`.
    """

    def build_join_key(length: Column) -> Column:
        return F.concat_ws(":", F.col("doc_id").cast("long"), length).alias("document")

    tokens = encoded_docs.groupBy(build_join_key(F.size("ids"))).agg(
        F.min("ids").alias("ids")
    )
    token_slice = F.slice(
        "ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens")
    )
    piece_tokens = F.coalesce(
        token_slice, F.array_repeat(F.lit(pad_id), F.col("n_tokens"))
    ).alias("ids")
    sequences = (
        placements.withColumn("document", build_join_key(F.col("doc_tokens")))
        .join(tokens.hint("merge"), "document", "left")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("offset", "doc_id", piece_tokens))
            ).alias("pieces")
        )
        .withColumn("ids", F.flatten("pieces.ids"))
    )
    padding = F.array_repeat(F.lit(pad_id), F.col("capacity") - F.size("ids"))
    return sequences.select(
        "sequence_id",
        F.concat("ids", padding).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
