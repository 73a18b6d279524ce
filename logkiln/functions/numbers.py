"""Numeric parsing and arithmetic helpers that never raise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)"
_REAL_TEXT = rf"\A\s*+[+-]?(?:{_DECIMAL}(?:[eE][+-]?\d++)?|NaN|Infinity)\s*+\z"
_DECIMAL_TEXT = r"\A\s*+([+-]?\d*+(?:\.\d?)?)\d*+\s*+\z"


def to_double(text: Column) -> Column:
    """Parse a decimal with an optional exponent, NaN or Infinity. Return null for anything else.

    A plain cast would also accept Java literals, parsing '5d' (five days) as 5.
    """
    return F.regexp_extract(text, _REAL_TEXT, 0).try_cast("double")


def to_int(text: Column) -> Column:
    """Parse a decimal with no exponent, truncating toward zero. Null if invalid or over 32 bits."""
    # Keep one decimal place: enough for '-.5' to parse, but too few for the cast to round up.
    return F.regexp_extract(text, _DECIMAL_TEXT, 1).try_cast("double").try_cast("int")


def finite(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(F.col(col_name).cast("double")) < float("inf"), F.col(col_name))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to double."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))
