"""Joins between a large, skewed table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.functions.evaluation import is_in
from logkiln.scaling.fan_in import limit_partitions
from logkiln.schemas import unique_column_name
from logkiln.scratch import (
    MeasuredDataFrame,
    max_broadcast_rows,
    materialize_and_measure,
)
from logkiln.session import get_shuffle_partitions

_HOT_KEY_SHARE = 0.001
_KEYS_PER_WORD = 4


def broadcast_if_small(table: MeasuredDataFrame) -> DataFrame:
    """Hint a broadcast join if the table is small enough, and a sort-merge join otherwise."""
    return F.broadcast(table.rows) if table.fits_broadcast else table.rows.hint("merge")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal."""
    key_col = unique_column_name("_join_key", left, right)
    join_key = F.struct(*keys)
    keyed_right = right.withColumn(key_col, join_key).drop(*keys)
    return (
        left.withColumn(key_col, join_key).join(keyed_right, key_col, how).drop(key_col)
    )


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame | MeasuredDataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a `null_safe_join` that handles skewed join keys in `df`.

    `lookup` is materialized and measured. If it is small, it is broadcast. Otherwise both sides
    are shuffled, with the hot keys of `df` salted across all tasks. A stream cannot be scanned
    for hot keys in advance, so its skew is left to adaptive query execution.
    """
    lookup = materialize_and_measure(lookup)
    if lookup.fits_broadcast or df.isStreaming:
        return null_safe_join(df, broadcast_if_small(lookup), keys, how)
    return _salted_join(df, lookup.rows, keys, how)


def bloom_prefilter(
    df: DataFrame, lookup: MeasuredDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is in `lookup`, at a false positive rate of about 1%.

    Use before a selective join; `df` is not shuffled. The keys must have the same types on both
    sides and are broadcast as a Bloom filter, each setting three bits in one 64-bit word. The
    filter size is capped at the broadcast limit, beyond which the false positive rate rises.
    """
    num_words = max(
        1, min(lookup.count // _KEYS_PER_WORD, max_broadcast_rows(df.sparkSession, 2))
    )
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 18) % num_words
    mask = F.lit(0)
    for shift in (0, 6, 12):
        bit_index = F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    word_col, bits_col = (
        unique_column_name(name, df, lookup.rows) for name in ("_word", "_bits")
    )
    bloom = lookup.rows.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    might_contain = (word_index == F.col(word_col)) & (
        mask.bitwiseAND(F.col(bits_col)) == mask
    )
    return df.join(F.broadcast(bloom), might_contain, "left_semi")


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    hash_col, salt_col = (
        unique_column_name(name, df, lookup) for name in ("_key_hash", "_salt")
    )
    df, lookup = (side.withColumn(hash_col, F.xxhash64(*keys)) for side in (df, lookup))

    # freqItems returns at most `1 / _HOT_KEY_SHARE` hashes, covering every key above that share.
    is_hot = is_in(
        hash_col, limit_partitions(df).freqItems([hash_col], _HOT_KEY_SHARE).first()[0]
    )

    num_salts = get_shuffle_partitions(df.sparkSession)
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_df = df.withColumn(salt_col, row_salt).drop(hash_col)
    replicated_df = lookup.withColumn(salt_col, all_salts).drop(hash_col)
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, salt_col], how
    ).drop(salt_col)
