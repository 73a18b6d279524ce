"""Compute a baseline for each service and metric using sigma clipping.

Events are scanned once to build a histogram per series. If all histograms are small, each is
clipped within a single task. Otherwise, each pass runs as a distributed aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logkiln.operators.metrics import SERIES_KEYS, unpivot_metrics
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.quantiles import value_counts
from logkiln.scratch import materialize, materialize_and_measure

MAX_SHORT_SERIES_VALUES = 250_000

# Prevents floating-point error from clipping a reading that lies exactly on the limit.
_LIMIT_TOLERANCE_FACTOR = 1 + 1e-12

_BASELINE_SCHEMA = (
    "service_name string, metric string, reading_count bigint, kept_count bigint, "
    "mean double, stddev double, rounds int"
)


def clipped_baselines(
    events: DataFrame,
    sigmas: float = 3.0,
    max_passes: int = 10,
    short_series: int = MAX_SHORT_SERIES_VALUES,
) -> DataFrame:
    """Return each series' mean and standard deviation after iterative clipping at `sigmas`.

    The `rounds` column counts the passes that removed readings. `short_series` is the maximum
    number of distinct values per series for single-task clipping. It affects only performance.
    """
    if sigmas < 1:
        raise ValueError("below one deviation, a pass could discard every reading")
    histogram = materialize(
        value_counts(unpivot_metrics(events), SERIES_KEYS, F.col("reading"))
    )
    all_series_short = (
        histogram.groupBy(*SERIES_KEYS)
        .count()
        .filter(F.col("count") > short_series)
        .isEmpty()
    )
    clip = _clip_within_tasks if all_series_short else _clip_across_tasks
    return clip(histogram, sigmas * _LIMIT_TOLERANCE_FACTOR, max_passes)


def _clip_within_tasks(
    histogram: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    def clip_series(series: pa.Table) -> pa.Table:
        values = series["value"].to_numpy()
        weights = series["weight"].to_numpy()
        reading_count = weights.sum()
        for passes in range(max_passes + 1):
            normalized_weights = weights / weights.sum()
            mean = np.sum(normalized_weights * values)
            stddev = np.sqrt(np.sum(normalized_weights * (values - mean) ** 2))
            is_inlier = np.abs(values - mean) <= sigmas * stddev
            if passes == max_passes or is_inlier.all():
                break
            values = values[is_inlier]
            weights = weights[is_inlier]
        baseline = {
            "reading_count": [reading_count],
            "kept_count": [weights.sum()],
            "mean": [mean],
            "stddev": [stddev],
            "rounds": np.int32([passes]),
        }
        return pa.table({name: series[name][:1] for name in SERIES_KEYS} | baseline)

    return histogram.groupBy(*SERIES_KEYS).applyInArrow(clip_series, _BASELINE_SCHEMA)


def _clip_across_tasks(
    histogram: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Run distributed sigma clipping. Inliers form one range, so each series needs one state row."""
    initial_state = histogram.groupBy(*SERIES_KEYS).agg(
        F.sum("weight").alias("reading_count"),
        F.percentile_approx("value", 0.5).alias("pivot"),
        F.sum("weight").alias("kept_count"),
        F.lit(0).alias("rounds"),
    )
    state = materialize_and_measure(
        _update_series_stats(skew_safe_join(histogram, initial_state, SERIES_KEYS))
    )

    value = F.col("value")
    mean = F.col("mean")
    max_deviation = F.col("stddev") * sigmas
    is_inlier = value.between(F.col("low"), F.col("high")) & (
        F.abs(value - mean) <= max_deviation
    )
    has_outliers = F.greatest(F.col("high") - mean, mean - F.col("low")) > max_deviation
    for _ in range(max_passes):
        if state.rows.filter(has_outliers).isEmpty():
            break
        clipped = _update_series_stats(
            skew_safe_join(histogram, state, SERIES_KEYS).filter(
                has_outliers & is_inlier
            )
        )
        state = materialize_and_measure(
            state.rows.filter(~has_outliers).unionByName(clipped)
        )
    return state.rows.select(
        *SERIES_KEYS, "reading_count", "kept_count", "mean", "stddev", "rounds"
    )


def _update_series_stats(inliers: DataFrame) -> DataFrame:
    """Compute the next state of each series from its inliers joined to its current state.

    Values are centered on an approximate median before summing. This avoids catastrophic
    cancellation in the variance when readings are large and nearly equal.
    """
    weight = F.col("weight")
    offset = F.col("value") - F.col("pivot")
    count = F.sum(weight)
    mean_offset = F.sum(weight * offset) / count
    variance = F.sum(weight * offset * offset) / count - mean_offset * mean_offset
    return inliers.groupBy(*SERIES_KEYS, "reading_count").agg(
        count.alias("kept_count"),
        (F.max("pivot") + mean_offset).alias("mean"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("stddev"),
        (F.max("rounds") + (count < F.max("kept_count")).cast("int")).alias("rounds"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.percentile_approx("value", 0.5, 100).alias("pivot"),
    )
