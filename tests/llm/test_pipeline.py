"""Tests that each pipeline stage applies its filters and edits and leaves clean documents unchanged."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, main, run, run_stages
from logkiln.llm import plans
from logkiln.llm.token_counts import TokenCounter
from logkiln.scratch import materialize
from tests.compare import collect_records, rows
from tests.llm.corpora import create_documents_df, with_conflicting_columns

# Fake credential used only for testing.
SECRET = "0123456789abcdef0123456789abcdef"
CONFLICTING_COLUMNS = (
    "accepted score findings n_words n_removed key kept other_0 n_tokens _join_key"
)


def generate_text(seed: int, n_words: int = 120) -> str:
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def test_each_stage_produces_expected_output(spark):
    passage = generate_text(100, 60)
    texts = {doc_id: generate_text(doc_id) for doc_id in range(20)}
    texts |= {20: None, 21: "", 22: "12 34", 23: "これは別の文字で書かれた文です"}
    texts |= {24: texts[1], 25: f"{texts[2]} kalomi"}
    texts |= {
        26: f"{generate_text(26)}\n{passage}",
        27: f"{passage}\n{generate_text(27)}",
        28: passage,
    }
    texts |= {
        29: f'{generate_text(29)} token = "{SECRET}" end',
        30: generate_text(30, 20_000),
    }
    input_rows = [
        (doc_id, text, "xx" if doc_id < 20 else None) for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*input_rows, input_rows[3]]), CONFLICTING_COLUMNS
    )

    expected_changes = [
        ({20, 21, 22, 23}, {}),
        ({24, 25}, {}),
        ({28}, {27: generate_text(27)}),
        (set(), {29: texts[29].replace(SECRET, "<SECRET>")}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        STAGES, expected_changes, strict=False
    ):
        result_df = materialize(stage(spark, docs_df, ""))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert result_df.dtypes == docs_df.dtypes
        records, docs_df = collect_records(result_df), result_df
        assert {row["doc_id"]: row["text"] for row in records} == texts
        assert all(row["n_chars"] == len(row["text"]) for row in records)
        assert all(
            row[name] == name for row in records for name in CONFLICTING_COLUMNS.split()
        )
    assert docs_df.count() == len(texts)

    pieces = collect_records(STAGES[-1][1](spark, docs_df, ""))
    assert sorted(
        piece["doc_id"] for piece in pieces if not piece["token_start"]
    ) == sorted(texts)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_from_checkpoint_and_writes_sequences(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    checkpoint_dir = str(tmp_path / "progress")
    output_dir = str(tmp_path / "sequences")
    create_documents_df(spark, [(1, f"key {SECRET}"), (2, None)]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    redaction, packing = STAGES[-2:]

    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter(F.raise_error("disk full").isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [redaction, (packing[0], failing_stage)]
    )
    with pytest.raises(PySparkException):
        run_stages(spark, data_dir, checkpoint_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(redaction[0], failing_stage), packing]
    )
    main(["--data", data_dir, "--progress", checkpoint_dir, "--output", output_dir])

    counter = TokenCounter(plans.resolve_vocabulary_path(plans.BYTE_VOCABULARY))
    ((ids,),) = rows(
        create_documents_df(spark, [(1, "key <SECRET>")]).select(counter.ids("text"))
    )
    (sequence,) = collect_records(spark.read.parquet(output_dir))
    assert sequence["ids"] == ids + [counter.end_id] * (512 - len(ids))
    assert (sequence["doc_ids"], sequence["offsets"]) == ([1, 2], [0, len(ids) + 1])

    create_documents_df(spark, []).write.parquet(f"{data_dir}/other/documents.parquet")
    with pytest.raises(ValueError, match="corpus"):
        run_stages(spark, f"{data_dir}/other", checkpoint_dir)
