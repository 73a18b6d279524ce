"""Unsupervised anomaly scoring based on how rare an event is in the archive.

This is a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature of an event
contributes the negative logarithm of its frequency in the archive.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import mask_numbers
from logkiln.operators.metrics import profile_metrics
from logkiln.scaling.fan_in import limit_partitions
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import numbered
from logkiln.schemas import FACETS
from logkiln.scratch import MeasuredDataFrame, materialize, materialize_and_measure

# Each quantile level has half the upper-tail probability of the previous one.
_TAIL_LEVELS = [1 - 0.5**exponent for exponent in range(1, 13)]

# Patterns are down-weighted because names in a message can make a normal event's pattern rare.
_PATTERN_WEIGHT = 0.5


@dataclass(frozen=True)
class RarityModel:
    """Archive frequencies of facet combinations and message patterns, plus metric tail quantiles."""

    event_count: int
    kinds: MeasuredDataFrame
    patterns: MeasuredDataFrame
    tails: dict[str, list[float]]

    @classmethod
    def fit(cls, events: DataFrame) -> "RarityModel":
        """Compute feature frequencies and metric quantiles from the given events."""
        count, tail_quantiles = profile_metrics(events, _TAIL_LEVELS)
        facet_counts = events.groupBy(*FACETS).agg(F.count("*").alias("_kind_count"))
        pattern_counts = events.groupBy(_pattern_hash()).agg(
            F.count("*").alias("_pattern_count")
        )
        return cls(
            count,
            materialize_and_measure(facet_counts),
            materialize_and_measure(pattern_counts),
            tail_quantiles,
        )

    def score(self, events: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Add `anomaly_score`, which is finite and higher for more unusual events.

        `keep` selects the input columns to return (all by default). Events are materialized with
        unused columns pruned, because joins against a large model rescan them to detect hot keys.
        """
        keep = events.columns if keep is None else keep
        score = self._surprise("_kind_count") + _PATTERN_WEIGHT * self._surprise(
            "_pattern_count"
        )
        for metric, thresholds in self.tails.items():
            score += _count_exceeded_thresholds(metric, thresholds) * math.log(2)
        required_columns = dict.fromkeys([*keep, *FACETS, *self.tails])
        features = materialize(events.select(*required_columns, _pattern_hash()))
        with_counts = skew_safe_join(features, self.kinds, FACETS, "left")
        with_counts = skew_safe_join(with_counts, self.patterns, ["_pattern"], "left")
        return with_counts.select(*keep, score.alias("anomaly_score"))

    def _surprise(self, count_column: str) -> Column:
        return math.log1p(self.event_count) - F.log1p(
            F.coalesce(count_column, F.lit(0))
        )


def flag_top_anomalies(scored: DataFrame, one_in_n: int = 100) -> DataFrame:
    """Set `flagged` on exactly the top ceil(row count / `one_in_n`) rows by `anomaly_score`.

    Ties go to the smaller `record_id`. An approximate quantile, lowered by more than its error
    bound, excludes most rows so that only the remaining candidates need ranking.
    """
    scored = materialize(scored)
    score = F.col("anomaly_score")
    cutoff_level = max(0.0, 1 - 1 / one_in_n - 0.001)
    approx_quantile = F.percentile_approx(score, cutoff_level, 10_000)
    count, cutoff = limit_partitions(scored).agg(F.count("*"), approx_quantile).first()
    candidates = numbered(
        scored.filter(score >= cutoff), [], [score.desc(), "record_id"]
    )
    is_flagged = F.col("position") <= -(-count // one_in_n)
    below_cutoff = scored.filter(score < cutoff).withColumn("flagged", F.lit(False))
    return (
        candidates.withColumn("flagged", is_flagged)
        .drop("position")
        .unionByName(below_cutoff)
    )


def _count_exceeded_thresholds(metric: str, thresholds: list[float]) -> Column:
    exceeded = F.filter(
        F.lit(thresholds).cast("array<double>"),
        lambda threshold: F.col(metric) > threshold,
    )
    return F.when(F.isnull(metric), 0).otherwise(F.size(exceeded))


def _pattern_hash() -> Column:
    return F.xxhash64(mask_numbers("message")).alias("_pattern")
