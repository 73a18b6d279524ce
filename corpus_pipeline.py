"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage. Every
stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm import language, near_dedup, plans, secret_scans, substring_dedup
from logkiln.llm.batch_log import BatchLog
from logkiln.llm.texts import apply_preserving_columns
from logkiln.scratch import new_scratch_path
from logkiln.session import build_session
from logkiln.streaming.control import pin_checkpoint_setting


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language labelled in `docs`."""
    model = language.fit_languages(docs.filter(~plans.is_held_out()))

    def filter_accepted(df: DataFrame) -> DataFrame:
        return language.identify_languages(df, model).filter("accepted")

    return apply_preserving_columns(docs, filter_accepted)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that lose all their words."""

    def remove_passages(df: DataFrame) -> DataFrame:
        deduped_df = substring_dedup.remove_repeated_passages(df)
        return _update_char_counts(
            deduped_df.filter("n_removed = 0 OR n_removed < n_words"), "n_removed > 0"
        )

    return apply_preserving_columns(docs, remove_passages)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No documents are dropped, and clean ones are unchanged."""
    ledger = secret_scans.BlobLedger(spark, new_scratch_path(spark, "secret-ledger"))

    def redact(df: DataFrame) -> DataFrame:
        redacted_df = ledger.scan(df).withColumn(
            "text", secret_scans.redacted("text", "findings")
        )
        return _update_char_counts(redacted_df, "size(findings) > 0")

    return apply_preserving_columns(docs, redact)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null text becomes one end token."""
    return plans.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing each result to shared scratch storage."""
    *_, final_df = run_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus-pipeline")
    ).values()
    return final_df


def run_stages(spark: SparkSession, sf_dir: str, progress: str) -> dict[str, DataFrame]:
    """Run the stages, checkpointing under `progress`, and return their results by stage name.

    Stages completed by a previous run are skipped, and partially written stages are rerun. The
    checkpoint directory is tied to one corpus, which must not change between runs.
    """
    docs = plans.read_corpus(spark, sf_dir)
    batch_log = BatchLog(spark, progress)
    results = {}
    pin_checkpoint_setting(spark, progress, "corpus", sf_dir)
    for name, stage in STAGES:
        if name not in batch_log:
            with batch_log.writing(name) as stage_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{batch_log.folder_of(name)}/{name}")
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    """Clean a corpus, write its tokens as packed sequences, and print each stage's row count."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--progress", help="where to keep finished stages, and resume from"
    )
    args = parser.parse_args(arguments)

    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    results = run_stages(
        spark, args.data, args.progress or new_scratch_path(spark, "corpus-pipeline")
    )
    *_, cleaned_df, placements_df = results.values()
    plans.build_training_sequences(placements_df, cleaned_df).write.parquet(args.output)
    for name, stage_df in results.items():
        print(f"{name}: {stage_df.count()} rows")


def _update_char_counts(docs: DataFrame, changed_predicate: str) -> DataFrame:
    """Recompute `n_chars`, if the column exists, for rows matching `changed_predicate`."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn(
        "n_chars", F.coalesce(F.when(F.expr(changed_predicate), length), "n_chars")
    )


if __name__ == "__main__":
    main()
