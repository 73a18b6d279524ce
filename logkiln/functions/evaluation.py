"""Faster alternatives to `withColumn` and `isin`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it once for downstream filters and columns.

    For predicate pushdown, the optimizer inlines a projected expression into every filter that
    references it. Generator output is not inlined, so `explode` acts as an optimization barrier.
    """
    return df.withColumn(col_name, F.explode(F.array(value)))


def is_in(col_name: str, values: Sequence[int] | Sequence[str]) -> Column:
    """Build an IN predicate without `isin`'s per-value JVM calls, which are slow for large lists."""
    if not values:
        return F.lit(False)
    return F.expr(f"`{col_name}` IN ({', '.join(map(_sql_literal, values))})")


def _sql_literal(value: int | str) -> str:
    """Format a value as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"{value}L"
        if isinstance(value, int)
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )
