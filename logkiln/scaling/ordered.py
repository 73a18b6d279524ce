"""Skew-safe running aggregates and ranks per key.

A window partitioned by service or file would sort all of a key's rows in a single task. These
functions split each key into blocks, process the blocks in parallel, and combine the results
using only one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import MeasuredDataFrame, materialize, materialize_and_measure
from logkiln.session import get_shuffle_partitions

Fold = Callable[[str], Column]
Order = Sequence[Column | str]

_TOP_N_BUCKETS = 256

# Blocks up to this size are never treated as skewed, regardless of their share of the table.
_LARGE_BLOCK_ROWS = 50_000


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Order, block: Column, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return `df` with a `block` column, and the given aggregates per key and block.

    `block` is a cheap bucketing expression, such as a timestamp truncated to the minute, and must
    be non-decreasing along `order`. If the blocks are skewed, evenly sized ranges are used instead.
    """

    def summarize(blocked_df: DataFrame) -> DataFrame:
        return blocked_df.groupBy(*keys, "block").agg(
            F.count("*").alias("_rows"), *aggregates
        )

    blocked_df = df.withColumn("block", block)
    summaries = materialize(summarize(blocked_df))
    max_rows, total_rows = summaries.agg(F.max("_rows"), F.sum("_rows")).first()
    if total_rows and max_rows > max(
        _LARGE_BLOCK_ROWS, total_rows / get_shuffle_partitions(df.sparkSession)
    ):
        blocked_df = materialize(
            _with_range_slices(df, keys, order).withColumnRenamed("_slice", "block")
        )
        summaries = summarize(blocked_df)
    return blocked_df, summaries.drop("_rows")


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    block: Column,
    folds: Mapping[str, Fold],
    include_current: bool = True,
) -> DataFrame:
    """Replace each column in `folds` with its running `F.sum`, `F.min` or `F.max` per key.

    Each key is split by `split_into_blocks`, and each block starts from a seed row holding the
    aggregate of all preceding blocks. `df` is read twice.
    """
    aggregates = (agg_func(name).alias(name) for name, agg_func in folds.items())
    blocked_df, summaries = split_into_blocks(df, keys, order, block, *aggregates)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = summaries.select(
        *keys,
        "block",
        *(
            agg_func(name).over(preceding_window).alias(name)
            for name, agg_func in folds.items()
        ),
        (F.count("*").over(preceding_window) > 0).alias("_is_seed"),
    ).filter("_is_seed")
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.desc("_is_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        blocked_df.withColumn("_is_seed", F.lit(False))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, agg_func in folds.items()
            }
        )
        .filter(~F.col("_is_seed"))
        .drop("block", "_is_seed")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    *value_cols: str,
) -> DataFrame:
    """Add `previous`, a struct of the `order` and `value_cols` columns of the key's previous row.

    This is a skew-safe `lag`. `order` must uniquely identify the rows within a key.
    """
    struct_df = df.withColumn("previous", F.struct(*order, *value_cols))
    return compute_running_aggregates(
        struct_df, keys, order, block, {"previous": F.max}, include_current=False
    )


def numbered(
    df: DataFrame, keys: Sequence[str], order: Order, block: Column | None = None
) -> DataFrame:
    """Add `position`, the 1-based row number within each key in the given order.

    Passing `block` (see `split_into_blocks`) avoids materializing the rows again in sorted ranges.
    """
    measured = materialize_and_measure(df)
    if measured.fits_task:
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return measured.rows.coalesce(1).withColumn("position", position.cast("long"))
    if block is not None:
        ones_df = measured.rows.withColumn("position", F.lit(1).cast("long"))
        return compute_running_aggregates(
            ones_df, keys, order, block, {"position": F.sum}
        )
    sorted_df = _with_range_slices(measured.rows, keys, order).sortWithinPartitions(
        *keys, *order
    )
    return with_input_position(sorted_df, keys, "_slice").drop("_slice")


def with_input_position(
    df: DataFrame, keys: Sequence[str], block_col: str
) -> DataFrame:
    """Add `position` to already sorted rows, without sorting them again.

    `block_col` orders the blocks of a key, each of which must be contiguous within one partition.
    Rows are numbered within their partition, then offset by the row counts of preceding blocks.
    """
    indexed_df = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(block_col))
    offsets = (
        indexed_df.groupBy(*keys, block_col)
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(*keys, block_col, (running_count - F.col("_last")).alias("_shift"))
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return skew_safe_join(indexed_df, offsets, [*keys, block_col]).select(
        *df.columns, position
    )


def with_cumulative_weight(
    df: DataFrame | MeasuredDataFrame, keys: Sequence[str], order: Order, weight: Column
) -> DataFrame:
    """Add `cumulative`, the inclusive running sum of `weight` per key, and the key's `total`."""

    def running_weight(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))

    measured = materialize_and_measure(df)
    if measured.fits_task:
        total = F.sum(weight).over(Window.partitionBy(*keys))
        sums = {"cumulative": running_weight(*keys), "total": total}
        return measured.rows.coalesce(1).withColumns(sums)

    # Range bounds are sampled, so materialize the slices to keep them stable across reads.
    sliced_df = materialize(_with_range_slices(measured.rows, keys, order))
    blocked_df = sliced_df.withColumn("_piece", F.struct(*keys, "_slice"))
    key_window = Window.partitionBy(*(F.col("_piece")[name] for name in keys))
    offsets = (
        blocked_df.groupBy("_piece")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            "_piece",
            (
                F.sum("_weight").over(key_window.orderBy("_piece._slice"))
                - F.col("_weight")
            ).alias("_base"),
            F.sum("_weight").over(key_window).alias("total"),
        )
    )
    return (
        blocked_df.join(offsets.hint("shuffle_hash"), "_piece")
        .withColumn("cumulative", F.col("_base") + running_weight("_piece"))
        .drop("_piece", "_slice", "_base")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Order, size: int
) -> DataFrame:
    """Return the first `size` rows of each key, numbered by `position`.

    Rows are first ranked within buckets, so at most `size` per bucket reach a key's final ranking.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("position", position).filter(
            F.col("position") <= size
        )

    bucketed_df = df.withColumn("_lane", F.spark_partition_id() % _TOP_N_BUCKETS)
    return take_top_n(take_top_n(bucketed_df, *keys, "_lane").drop("_lane"), *keys)


def _with_range_slices(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition evenly and add the partition id as `_slice`. Ties can span partitions."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order, "_origin"
        )
        .withColumn("_slice", F.spark_partition_id())
        .drop("_origin")
    )
