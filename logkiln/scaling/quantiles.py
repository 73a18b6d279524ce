"""Exact medians and percentiles per key.

Spark's `percentile` collects all distinct values of a key in a single task. This module instead
builds a histogram of `value` and `weight` and ranks it across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.numbers import floor_div
from logkiln.scaling.fan_in import limit_partitions
from logkiln.scaling.joins import null_safe_join, skew_safe_join
from logkiln.scaling.ordered import with_cumulative_weight
from logkiln.scratch import MeasuredDataFrame, materialize_and_measure

# The sketch's relative rank error is at most 1 / accuracy. Brackets use five times that as a margin.
_SKETCH_ACCURACY = 2000
_BRACKET_MARGIN = 5 / _SKETCH_ACCURACY


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a histogram of each key's distinct values (`value`) and their counts (`weight`)."""
    return df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))


def with_cumulative_counts(
    histogram: DataFrame | MeasuredDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each key's running count in value order (`cumulative`) and its overall count (`total`)."""
    return with_cumulative_weight(histogram, keys, ["value"], F.col("weight"))


def compute_medians(
    histogram: DataFrame | MeasuredDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the exact `median` per key, averaging the two middle values for an even count."""
    lower = _value_at_rank(_nearest_rank(50))
    upper = _value_at_rank(floor_div(F.col("total"), 2) + 1)
    return (
        with_cumulative_counts(histogram, keys)
        .groupBy(*keys)
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute the exact nearest-rank `percentiles` and any additional aggregates per key.

    Intended for non-null, high-cardinality values, whose histogram would be as large as the table.
    The first pass brackets each percentile with a quantile sketch. The second collapses all values
    between two brackets into one bin, which preserves ranks, so only the values inside the
    brackets are shuffled individually.
    """
    margins = (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    quantiles = [
        min(max(p / 100 + margin, 0.0), 1.0)
        for p in percentiles.values()
        for margin in margins
    ]
    double_value = value.cast("double")
    bounds = [F.col("_bounds")[i] for i in range(len(quantiles))]
    sketch = F.percentile_approx(double_value, quantiles, _SKETCH_ACCURACY).alias(
        "_bounds"
    )
    summary = materialize_and_measure(
        limit_partitions(df).groupBy(*keys).agg(sketch, *aggregates)
    )

    is_bracketed = F.lit(False)
    for low, high in zip(bounds[::2], bounds[1::2], strict=True):
        is_bracketed |= double_value.between(low, high)
    histogram = (
        skew_safe_join(df, summary, keys)
        .groupBy(
            *keys,
            F.when(is_bracketed, value),
            *(double_value > high for high in bounds[1::2]),
        )
        .agg(F.min(value).alias("value"), F.count("*").alias("weight"))
        .select(*keys, "value", "weight")
    )
    percentile_exprs = (
        _value_at_rank(_nearest_rank(p)).alias(name) for name, p in percentiles.items()
    )
    percentiles_df = (
        with_cumulative_counts(histogram, keys).groupBy(*keys).agg(*percentile_exprs)
    )
    return null_safe_join(summary.rows.drop("_bounds"), percentiles_df, keys)


def _nearest_rank(percentile: int) -> Column:
    return floor_div(F.col("total") * percentile + 99, 100)


def _value_at_rank(rank: Column) -> Column:
    """Return an aggregate for the value at a 1-based ascending rank in a cumulative histogram."""
    return F.min(F.when(F.col("cumulative") >= rank, F.col("value")))
