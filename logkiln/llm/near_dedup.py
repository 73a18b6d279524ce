"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Collapse documents with identical shingle sets into a single node.
2. Split each signature into chunks. By the pigeonhole principle, two signatures within Hamming
   distance `radius` have a chunk with at most `chunk_errors` mismatches (Norouzi, Punjani and
   Fleet, CVPR 2012). Each chunk is indexed once per combination of `chunk_errors` masked
   positions, so such signatures always share a bucket.
3. Within each bucket, link signatures inside the radius to form candidate clusters.
4. Within each cluster, verify edges on the full shingle sets and return the connected components.

Texts with too many unique shingles to match any other are pruned before step 3. Steps 3 and 4 build
spanning forests (see `spanning_links`), which avoids listing all pairs or capping group sizes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.llm import ragged
from logkiln.llm.spanning_links import Test, spanning_links
from logkiln.llm.texts import (
    PhraseHashes,
    Words,
    apply_text_kernel,
    sanitize_text,
    text_slices,
)
from logkiln.scaling.components import connected_components
from logkiln.scaling.joins import broadcast_if_small, skew_safe_join
from logkiln.schemas import unique_column_name
from logkiln.scratch import materialize, materialize_and_measure

_SKETCH_SCHEMA = "n_shingles long, set_digest binary, signature binary"


@dataclass(frozen=True)
class MinHashIndex:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    By default, signatures have 160 16-bit values and the Hamming radius is 63. The false negative
    rate is 1 in 46,000 at 75% Jaccard similarity and 1 in 180 million at 80%. `block_bytes` limits
    the total size of the signatures or texts compared in one block.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bits: int = 16
    chunks: int = 32
    chunk_values: int = 5
    chunk_errors: int = 1
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_values):
            raise ValueError(
                "values have 1 to 16 bits, and a chunk has more values than errors"
            )
        if min(self.shingle_words, self.min_percent, self.chunks, self.block_bytes) < 1:
            raise ValueError("sizes and the threshold must be positive")

    @property
    def values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_values

    @property
    def signature_bytes(self) -> int:
        """The size of a serialized signature in bytes."""
        return 2 * self.values

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def bucket_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bucket key per signature, chunk and combination of masked positions."""
        chunks = signatures.reshape(-1, self.chunks, self.chunk_values).astype(
            np.uint64
        )
        position_sets = combinations(
            range(self.chunk_values), self.chunk_values - self.chunk_errors
        )
        keys = []
        for seed, positions in enumerate(position_sets, 1):
            multipliers = _random_odd_multipliers(
                self.chunks * len(positions), seed
            ).reshape(self.chunks, -1)
            keys.append(((chunks[:, :, positions] + 1) * multipliers).sum(axis=2))
        return np.concatenate(keys, axis=1).astype(np.int64)


def near_duplicate_groups(
    docs: DataFrame, index: MinHashIndex = MinHashIndex()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Each text is represented by its distinct shingles of `shingle_words` words after ASCII
    lowercasing; a shorter text forms a single shingle. Two texts are linked if the Jaccard
    similarity of their 64-bit shingle hashes is at least `min_percent`. `component_id` is the
    minimum id in the connected component, and `kept` is true for the row with that id.

    Texts that are null or contain no words are never linked. Rows with duplicate ids are evaluated
    independently by their text. Rows with null ids are included, but `component_id` is null only if
    the component has no other id. Other columns are ignored.
    """
    return _assign_components(docs, index).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, index: MinHashIndex = MinHashIndex()
) -> DataFrame:
    """Keep one row per group, as selected by `near_duplicate_groups`, preserving all columns.

    If several rows share a group's minimum id, only one of them is kept.
    """
    representatives = (
        _assign_components(docs, index)
        .filter("doc_id <=> component_id")
        .groupBy(
            "doc_id",
            "component",
            F.when(F.col("component").isNull(), F.col("text_hash")),
        )
        .agg(F.min("text_hash").alias("text_hash"))
    )
    join_key = unique_column_name("key", docs)
    distinct_docs = docs.withColumn(
        join_key, F.concat_ws(":", *_doc_key_columns())
    ).dropDuplicates([join_key])
    representative_keys = representatives.select(
        F.concat_ws(":", "doc_id", "text_hash").alias(join_key)
    )
    return distinct_docs.join(
        representative_keys.hint("shuffle_hash"), join_key, "left_semi"
    ).drop(join_key)


def _doc_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _assign_components(docs: DataFrame, index: MinHashIndex) -> DataFrame:
    """Return each row's key, `n_shingles`, `component_id` and `component` (null for singletons)."""
    sketch = apply_text_kernel(
        "text", lambda: partial(_compute_sketches, index), _SKETCH_SCHEMA
    ).alias("sketch")
    sketches = materialize(
        docs.select(*_doc_key_columns(), sketch).select("*", "sketch.*").drop("sketch")
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "signature", "n_shingles")
        .agg(
            F.min(F.struct("doc_id", "text_hash")).alias("example"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_find_verified_edges(docs, nodes, index))

    duplicate_nodes = materialize(
        nodes.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(
            "set_digest", "first_id", F.coalesce("component", "node").alias("component")
        )
    )
    component_ids = duplicate_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = skew_safe_join(
        duplicate_nodes.drop("first_id"), component_ids, ["component"]
    )
    labelled_docs = skew_safe_join(
        sketches.drop("signature"), labels, ["set_digest"], "left"
    )
    return labelled_docs.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, index: MinHashIndex
) -> DataFrame:
    """Cluster nodes by signature, then link those in each cluster that meet the Jaccard threshold."""
    signatures = nodes.select("node", "signature")
    buckets = shared_buckets(signatures, index)
    candidates = nodes.select("node", "example", "n_shingles").join(
        buckets, "node", "left_semi"
    )
    texts = materialize(
        docs.select(
            F.struct(*_doc_key_columns()).alias("example"),
            sanitize_text("text").alias("text"),
        )
        .join(broadcast_if_small(materialize_and_measure(candidates)), "example")
        .dropDuplicates(["node"])
        .select("node", "n_shingles", "text")
    )
    clusters = hamming_clusters(
        _prune_isolated_nodes(buckets, texts, index), signatures, index
    )
    weights = texts.select("node", F.octet_length("text").alias("weight"))
    members = materialize(clusters.join(weights, "node"))
    features = texts.join(signatures, "node")
    return spanning_links(
        members, features, partial(_jaccard_test, index), index.block_bytes
    )


def shared_buckets(signatures: DataFrame, index: MinHashIndex) -> DataFrame:
    """Return one row per `node` and bucket (`group`), for buckets with `size` greater than one.

    `signatures` must be materialized and contain a unique `node` and its `signature`, encoded as
    little-endian 16-bit values. Similar signatures share most of their buckets, so buckets with
    identical members are deduplicated. `twins` counts the buckets each remaining one represents.
    """

    def extract_bucket_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = index.bucket_keys(_signature_matrix(batch["signature"], index))
        yield keys.ravel(), np.repeat(batch["node"].to_numpy(), keys.shape[1])

    memberships = materialize(_shared_keys(signatures, extract_bucket_keys))
    membership_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "node")).alias(f"roster_{seed}")
        for seed in (0, 1)
    ]
    distinct_buckets = (
        memberships.groupBy("group")
        .agg(F.count("*").alias("size"), *membership_hashes)
        .groupBy("size", "roster_0", "roster_1")
        .agg(F.min("group").alias("group"), F.count("*").alias("twins"))
    )
    return materialize(
        skew_safe_join(
            memberships, distinct_buckets.select("group", "size", "twins"), ["group"]
        )
    )


def hamming_clusters(
    buckets: DataFrame, signatures: DataFrame, index: MinHashIndex
) -> DataFrame:
    """Find the connected components of the `shared_buckets` pairs within the Hamming radius.

    Returns each non-isolated node with its `group` and `centrality` (total size of its buckets).
    """
    centrality = F.sum(F.col("size") * F.col("twins")).over(Window.partitionBy("node"))
    weight = F.lit(index.signature_bytes).alias("weight")
    members = materialize(
        buckets.select("group", "node", centrality.alias("centrality"), weight)
    )
    edges = spanning_links(
        members, signatures, partial(_hamming_test, index), index.block_bytes
    )
    clusters = connected_components(edges).withColumnRenamed("component", "group")
    return clusters.join(members.select("node", "centrality").distinct(), "node")


def _prune_isolated_nodes(
    buckets: DataFrame, texts: DataFrame, index: MinHashIndex
) -> DataFrame:
    """Remove nodes from buckets in which they cannot reach the Jaccard threshold.

    Templates and partial copies inflate buckets with texts that would take quadratic time to
    compare. An edge requires most of a text's shingles to occur in another row of `texts`, which
    can be checked with a single shuffle of the shingles.
    """

    def extract_shingles(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows in text_slices(batch["text"]):
            shingles, offsets = _shingle_sets(batch["text"][rows], index)
            yield shingles, np.repeat(batch["node"][rows].to_numpy(), np.diff(offsets))

    def can_reach_threshold(min_other_size: Column) -> Column:
        """Check the best case: one set of at least `min_other_size` has every shared shingle."""
        intersection = F.col("count")
        union = (
            F.col("n_shingles")
            + F.greatest(min_other_size, intersection)
            - intersection
        )
        return 100 * intersection >= index.min_percent * union

    shared_counts = _shared_keys(texts, extract_shingles).groupBy("node").count()
    candidates = (
        texts.select("node", "n_shingles")
        .join(shared_counts, "node")
        .filter(can_reach_threshold(F.lit(0)))
    )
    candidate_buckets = materialize(buckets.join(candidates, "node"))
    min_sizes = candidate_buckets.groupBy("group").agg(
        F.min("n_shingles").alias("smallest")
    )
    pruned = skew_safe_join(candidate_buckets, min_sizes, ["group"]).filter(
        can_reach_threshold(F.col("smallest"))
    )
    return pruned.select(buckets.columns)


def _shared_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
) -> DataFrame:
    """Return the (key, node) pairs from `extract_keys` with a duplicate key, as `group` and `node`.

    A key that repeats within a batch is already known to be shared, so only one of its rows is
    shuffled to the key's partition and the rest are salted to avoid skew. Materialize `rows` to
    keep this deterministic.
    """

    def emit_salted_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, nodes in chain.from_iterable(map(extract_keys, batches)):
            order = np.argsort(keys)
            is_first, is_unique = np.empty((2, len(keys)), bool)
            is_first[order] = is_run_start = ragged.run_starts(keys[order])
            is_unique[order] = is_run_start & np.roll(is_run_start, -1)
            salts = np.where(is_first, -1, nodes)
            columns = {
                "group": keys,
                "node": nodes,
                "salt": salts,
                "repeats": ~is_unique,
            }
            yield pa.record_batch(columns)

    has_duplicate_key = F.count("*").over(Window.partitionBy("group", "salt")) > 1
    return (
        rows.mapInArrow(
            emit_salted_keys, "group long, node long, salt long, repeats boolean"
        )
        .withColumn("is_shared", F.col("repeats") | has_duplicate_key)
        .filter("is_shared")
        .select("group", "node")
    )


def _random_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Return `count` pseudo-random odd multipliers, deterministic for a given seed."""
    multipliers = [xxhash.xxh64_intdigest(b"%d" % i, seed) | 1 for i in range(count)]
    return np.array(multipliers, np.uint64)


def _shingle_sets(
    texts: pa.Array, index: MinHashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
    words = Words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, index.shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = ragged.concat_ranges(words.bounds[:-1], words.bounds[:-1] + counts)
    hashes = PhraseHashes(words).of(starts, np.repeat(lengths, counts))
    offsets = ragged.lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first = ragged.run_starts(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], ragged.lengths_to_offsets(is_first)[offsets]


def _minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, index: MinHashIndex
) -> np.ndarray:
    """Return the low `index.bits` bits of each set's minimum hash under each permutation."""
    is_nonempty = np.diff(offsets) > 0
    hashes32 = (shingles >> 32).astype(np.uint32)
    starts = offsets[:-1][is_nonempty]
    multipliers = _random_odd_multipliers(index.values, 0).astype(np.uint32)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    signatures = np.zeros((len(is_nonempty), index.values), "<u2")
    signatures[is_nonempty] = min_hashes & (2**index.bits - 1)
    return signatures


def _compute_sketches(index: MinHashIndex, texts: pa.Array) -> pa.Array:
    shingles, offsets = _shingle_sets(texts, index)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    signatures = [
        row.tobytes() for row in _minhash_signatures(shingles, offsets, index)
    ]
    return ragged.as_structs(
        n_shingles=np.diff(offsets),
        set_digest=pa.array(digests),
        signature=pa.array(signatures),
    )


def _signature_matrix(signatures: pa.Array, index: MinHashIndex) -> np.ndarray:
    return (
        ragged.to_bytes_and_offsets(signatures)[0].view("<u2").reshape(-1, index.values)
    )


def _hamming_test(index: MinHashIndex, rows: pa.RecordBatch) -> Test:
    signatures = _signature_matrix(rows["signature"], index)
    return (
        lambda query, candidates: (signatures[candidates] != signatures[query]).sum(
            axis=1
        )
        <= index.radius
    )


def _jaccard_test(index: MinHashIndex, rows: pa.RecordBatch) -> Test:
    """Build a predicate that checks exact Jaccard similarity for pairs within the Hamming radius."""
    within_radius = _hamming_test(index, rows)
    shingles, offsets = _shingle_sets(rows["text"], index)
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    last_seen_in = np.full(len(shingle_ids), -1, np.int32)

    def meets_threshold(query: int, candidates: np.ndarray) -> np.ndarray:
        is_similar = within_radius(query, candidates)
        matches = candidates[is_similar]
        last_seen_in[shingle_ids[offsets[query] : offsets[query + 1]]] = query
        is_shared = (
            last_seen_in[
                shingle_ids[
                    ragged.concat_ranges(offsets[matches], offsets[matches + 1])
                ]
            ]
            == query
        )
        overlap = ragged.row_sums(is_shared, ragged.lengths_to_offsets(sizes[matches]))
        is_similar[is_similar] = 100 * overlap >= index.min_percent * (
            sizes[query] + sizes[matches] - overlap
        )
        return is_similar

    return meets_threshold
