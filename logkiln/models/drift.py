"""Feature drift detection between a model's training data and live events.

Each classifier input is binned in both datasets and compared using the population stability
index (PSI): the sum over bins of (current - baseline) * ln(current / baseline), where each term
is the bin's share of its dataset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null
from logkiln.scaling.joins import skew_safe_join
from logkiln.schemas import FACETS, METRICS
from logkiln.scratch import materialize

# Additive smoothing keeps the logarithm defined when a bin is empty in one dataset.
_SMOOTHING = 0.5


def input_drift(
    baseline: DataFrame, current: DataFrame, threshold: float = 0.25
) -> DataFrame:
    """Return one row per `input`, with its `stability_index` and the bin whose share changed most.

    `drifted` is true if the PSI exceeds `threshold`, which defaults to the conventional cutoff for
    a major shift.
    """
    is_current = F.col("is_current")
    counts_df = materialize(
        _bin_inputs(baseline, is_current=False)
        .unionByName(_bin_inputs(current, is_current=True))
        .unpivot("is_current", None, "input", "bin")
        .groupBy("input", "bin")
        .agg(
            (F.count_if(~is_current) + _SMOOTHING).alias("old"),
            (F.count_if(is_current) + _SMOOTHING).alias("new"),
        )
    )
    totals_df = (
        counts_df.groupBy("input").sum("old", "new").toDF("input", "all_old", "all_new")
    )

    baseline_share = F.col("old") / F.col("all_old")
    current_share = F.col("new") / F.col("all_new")
    psi = F.sum(
        (current_share - baseline_share) * F.log(current_share / baseline_share)
    )
    bin_shift = F.struct(
        F.abs(current_share - baseline_share).alias("distance"),
        F.col("bin").alias("most_moved_bin"),
        baseline_share.alias("baseline_share"),
        current_share.alias("current_share"),
    )
    return (
        skew_safe_join(counts_df, totals_df, ["input"])
        .groupBy("input")
        .agg(
            psi.alias("stability_index"),
            (psi > threshold).alias("drifted"),
            F.max(bin_shift).alias("move"),
        )
        .select("*", "move.*")
        .drop("move", "distance")
    )


def _bin_inputs(events: DataFrame, is_current: bool) -> DataFrame:
    bins = (_metric_bin(metric).alias(metric) for metric in METRICS)
    return events.select(F.lit(is_current).alias("is_current"), *FACETS, *bins)


def _metric_bin(metric: str) -> Column:
    """Bin a value by rounding down to its leading digit, e.g. '80' or '4000'. Needs no fitting."""
    digits = F.when(F.col(metric) >= 0, F.col(metric).try_cast("long")).cast("string")
    rounded = F.rpad(F.substring(digits, 1, 1), F.length(digits), "0")
    return F.when(all_not_null(metric), F.coalesce(rounded, F.lit("invalid")))
