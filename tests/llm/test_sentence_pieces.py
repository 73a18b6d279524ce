"""Tests that encoding and decoding match the sentencepiece library."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from logkiln.llm import plans
from logkiln.llm.sentence_pieces import PieceTokenizer
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, table

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "-",
    ".",
    "é",
    "語",
    "🙂",
    "\U0010ffff",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(plans.resolve_vocabulary_path(plans.PIECE_VOCABULARY))
    )


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer(plans.resolve_vocabulary_path(plans.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def codec(tokenizer):
    return tokenizer._checked()


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=9,
    )
)
def test_codec_matches_sentencepiece_on_arbitrary_batches(library, codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist())


def test_round_trip_handles_edge_case_long_and_whitespace_free_texts(
    spark, library, tokenizer
):
    rng = random.Random(4)
    repetitive_texts = [
        fragment * length
        for fragment in TEXT_FRAGMENTS
        for length in (23, 46, 47, 48, 49, 1000)
    ]
    text_without_spaces = "".join(
        rng.choices(["the", "re", "in", "at", "ion"], k=30_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        text_without_spaces,
        "a long text, " * 200_000,
    ]
    result_df = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", tokenizer.round_trip("text")
    )
    encoded_texts = library.encode([text or "" for text in texts], add_eos=True)
    expected = [{"ids": ids, "decoded": library.decode(ids)} for ids in encoded_texts]
    assert [
        round_trip for _, round_trip in rows(result_df.orderBy("doc_id"))
    ] == expected


def test_decode_matches_sentencepiece_on_random_ids(spark, library, tokenizer):
    rng = random.Random(5)
    candidate_ids = [0, 1, 2, 35, 259, 28705, 272, *range(3 + 0x80, 3 + 0x100, 3)]
    id_lists = [
        rng.choices(candidate_ids[: rng.choice([7, 99])], k=rng.randrange(1, 7))
        for _ in range(999)
    ]
    ids_df = table(
        spark, "n long, ids array<int>", enumerate([*id_lists, None, [], [None, 272]])
    )
    expected = [*map(library.decode, id_lists), "", "", "the"]
    assert_same_rows(ids_df.select("n", tokenizer.decode("ids")), enumerate(expected))
    with pytest.raises(PythonException, match="outside the vocabulary"):
        table(spark, "ids array<int>", [([32_000],)]).select(
            tokenizer.decode("ids")
        ).collect()


def test_encode_raises_on_sentencepiece_mismatch(codec, monkeypatch):
    monkeypatch.setattr(codec.encoder._merges, "apply", lambda *_: None)
    with pytest.raises(ValueError, match="another result"):
        codec.encode(pa.array(["unmerged"]))


def test_round_trip_matches_sentencepiece_on_sample_data(
    spark, sample_dir, library, tokenizer
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in rows(
        plans.read_corpus(spark, sample_dir).select("doc_id", "text")
    ):
        ids = library.encode(text or "", add_eos=True)
        digests = hash_text(" ".join(map(str, ids))), hash_text(library.decode(ids))
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(plans.piece_round_trips(spark, sample_dir), expected)
    assert (
        create_documents_df(spark, [])
        .select(tokenizer.decode(tokenizer.encode("text")))
        .isEmpty()
    )
