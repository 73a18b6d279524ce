"""Incrementally maintained token totals for a changing corpus.

Every change is recorded as signed changelog entries: an insert as +1, a delete as -1 with the
previously recorded count, and an update as both. Totals are sums of entries, so each batch only
needs to add its own entries to the previous totals.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.llm.batch_log import BatchLog
from logkiln.llm.token_counts import TokenCounter, count_tokens
from logkiln.scaling.joins import broadcast_if_small
from logkiln.scratch import materialize, materialize_and_measure

_GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]
_KEY_COLUMNS = ["doc_id", "tokenizer_version"]
_VALUE_COLUMNS = ["n_tokens", "source", "lang"]
_COUNTS_SCHEMA = (
    "doc_id long, tokenizer_version string, n_tokens long, source string, lang string"
)
_ENTRIES_SCHEMA = f"{_COUNTS_SCHEMA}, sign int"
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer_version string, n_docs long, n_tokens long"
)


def count_document_tokens(docs: DataFrame, *counters: TokenCounter) -> DataFrame:
    """Count tokens, returning one row per document and counter.

    The output columns are `doc_id`, `tokenizer_version`, `n_tokens`, `source` and `lang`.
    """
    counts = count_tokens("text", counters).alias("counts")
    by_version = F.map_from_arrays(
        F.lit([counter.version for counter in counters]), "counts"
    )
    return docs.select("doc_id", counts, "source", "lang").select(
        "doc_id",
        F.explode(by_version).alias("tokenizer_version", "n_tokens"),
        "source",
        "lang",
    )


class TokenRollup:
    """Document and token totals by source, language and tokenizer version, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._log = BatchLog(spark, path)

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for each non-empty group. Null is a valid grouping key."""
        return self._log.read("totals", _TOTALS_SCHEMA, only_last=True)

    def entries(self) -> DataFrame:
        """Return the entries from the last compaction and all later batches, with their `sign`."""
        return self._log.read("entries", _ENTRIES_SCHEMA)

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes atomically. Return False if `batch_id` was already committed.

        `deleted` holds the `doc_id` values to delete across all tokenizer versions; unknown IDs
        are ignored. Each row of `counts` (see `count_document_tokens`) then upserts its document's
        count, source and language. If a document and version has several rows, the one with the
        most tokens is used. A null count is treated as 0. A row with a null ID is always an
        insert. Other columns are ignored, and an empty batch changes nothing.

        History outside the batch's ID range is pruned, and a small batch is broadcast to avoid
        shuffling the history.
        """
        if batch_id in self._log:
            return False
        empty_df = self.entries().limit(0)
        counts, deleted = (empty_df if df is None else df for df in (counts, deleted))
        with self._log.writing(batch_id) as batch_dir:
            self._signed(_cast_counts(counts), deleted).write.parquet(
                f"{batch_dir}/entries"
            )
            entries_df = self._spark.read.schema(_ENTRIES_SCHEMA).parquet(
                f"{batch_dir}/entries"
            )
            _add(self.totals(), entries_df).write.parquet(f"{batch_dir}/totals")
        return True

    def compact(self) -> None:
        """Compact the changelog to one entry per current count, range-partitioned by `doc_id`.

        Totals and committed batch IDs are preserved. Old directories remain but are no longer read.
        """
        with self._log.writing(
            f"compaction-{uuid.uuid4().hex}", as_base=True
        ) as batch_dir:
            entries_df = self.entries()
            has_id = F.col("doc_id").isNotNull()
            active_df = _active_entries(entries_df.filter(has_id)).withColumn(
                "sign", F.lit(1)
            )
            partitioned_df = active_df.repartitionByRange(
                "doc_id"
            ).sortWithinPartitions("doc_id")
            partitioned_df.union(entries_df.filter(~has_id)).write.parquet(
                f"{batch_dir}/entries"
            )
            self.totals().write.parquet(f"{batch_dir}/totals")

    def _signed(self, counts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Build the signed entries that update the affected documents to their new counts."""
        counts = materialize(counts)
        keyed_df = counts.filter(F.col("doc_id").isNotNull())
        affected_ids = materialize_and_measure(
            keyed_df.select("doc_id", F.lit(False).alias("is_deleted"))
            .union(deleted.select(F.col("doc_id").cast("long"), F.lit(True)))
            .groupBy("doc_id")
            .agg(F.max("is_deleted").alias("is_deleted"))
        )
        id_range = affected_ids.rows.agg(F.min("doc_id"), F.max("doc_id")).first()
        history_df = self.entries().filter(F.col("doc_id").between(*id_range))
        current_df = _active_entries(
            history_df.join(broadcast_if_small(affected_ids), "doc_id")
        ).select(*_KEY_COLUMNS, "is_deleted", F.struct(*_VALUE_COLUMNS).alias("old"))
        upserts_df = keyed_df.select(
            *_KEY_COLUMNS, F.struct(*_VALUE_COLUMNS).alias("new")
        )
        changed_df = (
            current_df.unionByName(upserts_df, allowMissingColumns=True)
            .groupBy(*_KEY_COLUMNS)
            .agg(*(F.max(name).alias(name) for name in ("old", "new", "is_deleted")))
            .filter("(new IS NOT NULL OR is_deleted) AND old IS DISTINCT FROM new")
        )
        signed_df = changed_df.selectExpr(
            *_KEY_COLUMNS, "explode(map(-1, old, 1, new)) AS (sign, entry)"
        )
        null_id_df = counts.filter(F.col("doc_id").isNull()).withColumn(
            "sign", F.lit(1)
        )
        return (
            signed_df.filter("entry IS NOT NULL")
            .select(*_KEY_COLUMNS, "entry.*", "sign")
            .union(null_id_df)
        )


def _active_entries(entries_df: DataFrame) -> DataFrame:
    """Return the entries that have not been retracted, without the `sign` column."""
    net_df = entries_df.groupBy(entries_df.drop("sign").columns).agg(
        F.sum("sign").alias("balance")
    )
    return net_df.filter("balance > 0").drop("balance")


def _cast_counts(counts: DataFrame) -> DataFrame:
    columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(_COUNTS_SCHEMA)
    )
    return counts.select(*columns).fillna({"n_tokens": 0})


def _add(totals_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    deltas_df = entries_df.select(
        *_GROUP_COLUMNS, "sign", F.col("sign") * F.col("n_tokens")
    )
    sums = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    return (
        totals_df.union(deltas_df)
        .groupBy(*_GROUP_COLUMNS)
        .agg(*sums)
        .filter("n_docs > 0")
    )
