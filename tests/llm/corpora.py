"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "  two\twords\n",
    "no\xa0break\u2003spaces\x85 and \x00 a nul",
    "Ünïcödé 日本語のテキスト 🙂🙃 ▁marks▁ \ufffd \ufeff İ",
    "1234 5678 #*$%&|<>",
    "line one\nline one\n\n\n \n \nline one\r\nline one",
    "<s> </s> <unk> <|endoftext|> <0x41> it's we'll",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed: int, length: int, vocab_size: int = 100_000) -> list[str]:
    """Generate random words. With the default vocabulary size, different seeds share no phrases."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    rng, edited = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), num_edits):
        edited[position] = f"edit{seed}x{position}"
    return edited


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return create_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from `(doc_id, text[, lang[, source]])` tuples."""
    padded_rows = ((*(*row, None, None)[:4], len(row[1] or "")) for row in rows)
    return table(spark, DOCUMENT_SCHEMA, padded_rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns that may collide with an operator's internal ones, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in column_names.split()})
