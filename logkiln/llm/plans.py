"""Predefined reports over the `documents`, `pages` and `embeddings` tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm import (
    language,
    near_dedup,
    neighbours,
    packing,
    repetition,
    substring_dedup,
)
from logkiln.llm.secret_scans import BASE_RULES, BlobLedger
from logkiln.llm.sentence_pieces import PieceTokenizer
from logkiln.llm.token_counts import TokenCounter
from logkiln.llm.url_filters import ALLOW, BLOCK, evaluate_urls, site_rule
from logkiln.scratch import new_scratch_path
from logkiln.sources.datasets import table_path

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

SITE_RULES = (
    site_rule(ALLOW, "org", "/"),
    site_rule(BLOCK, "example.org", "/es/"),
    site_rule(BLOCK, "example.org", "/en/1"),
    site_rule(ALLOW, "com", "/fr/"),
    site_rule(BLOCK, "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory, filename)


def is_held_out() -> Column:
    """Flag the deterministic 20% holdout split that is excluded from all model training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return repetition.evaluate_repetition(read_corpus(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "n_maximal_repeats",
            "longest_repeat",
            "covered_fraction",
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained without the holdout split."""
    docs = read_corpus(spark, data_dir)
    model = language.fit_languages(docs.filter(~is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
        "accepted",
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = PieceTokenizer(resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    round_trips = read_corpus(spark, data_dir).withColumn(
        "trip", tokenizer.round_trip("text")
    )
    token_ids = F.col("trip.ids")
    return round_trips.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each document's tokens, plus an end-of-text token, to training sequences."""
    counter = TokenCounter(resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return packing.pack_sequences(
        docs.select("doc_id", (counter.count("text") + 1).alias("n_tokens"))
    )


def build_training_sequences(
    placements: DataFrame, docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences planned by `pack_documents`, padding with the end-of-text token."""
    counter = TokenCounter(resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    token_ids = F.array_append(counter.ids("text"), counter.end_id).alias("ids")
    return packing.fill_sequences(
        placements, docs.select("doc_id", token_ids), counter.end_id
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of every document piece in sequences of the allowed lengths."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `SITE_RULES`, falling back to the general blocklist."""
    verdicts = evaluate_urls(read_corpus(spark, data_dir, "pages"), SITE_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "glob_rule")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Count and locate secrets per document. Pass an existing ledger to scan incrementally."""
    ledger = BlobLedger(spark, ledger_path or new_scratch_path(spark, "secret-ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return substring_dedup.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label documents with the minimum id in their near-duplicate group, flagging that id as kept."""
    return near_dedup.near_duplicate_groups(read_corpus(spark, data_dir))


def probe_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each id divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors
    )
