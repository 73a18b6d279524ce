"""The default classifier: interpretable, rule-based scoring of severity, metrics and message."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.evaluation import with_column_once
from logkiln.vocabulary import ANOMALY, CRITICAL_ANOMALY, NORMAL

# A row-wise transform that sets `ai_score` and `ai_category` and preserves all other columns.
Classifier = Callable[[DataFrame], DataFrame]

_SEVERITY_POINTS = {"INFO": 10, "WARNING": 40, "ERROR": 60, "CRITICAL": 80}
_METRIC_THRESHOLDS = {
    "cpu_usage": 90,
    "memory_usage_mb": 8192,
    "disk_io_rate": 150,
    "network_latency_ms": 1000,
}


@dataclass(frozen=True)
class ScoringRule:
    """Score events as points / 100, using severity points plus a conditional bonus.

    `distress_points` is added once if any metric reaches its threshold or the message contains the
    keyword. Integer points avoid floating-point error at the category thresholds.
    """

    severity_points: Mapping[str, int] = field(default_factory=_SEVERITY_POINTS.copy)
    other_severity_points: int = 20
    metric_limits: Mapping[str, float] = field(default_factory=_METRIC_THRESHOLDS.copy)
    keyword: str = "fail"
    distress_points: int = 20
    max_points: int = 90
    anomaly_from: int = 60
    critical_from: int = 80

    def __call__(self, events: DataFrame) -> DataFrame:
        points = F.col("_points")
        category = (
            F.when(points >= self.critical_from, CRITICAL_ANOMALY)
            .when(points >= self.anomaly_from, ANOMALY)
            .otherwise(NORMAL)
        )
        return (
            with_column_once(events, "_points", self._points())
            .withColumns({"ai_score": points / 100, "ai_category": category})
            .drop("_points")
        )

    def _points(self) -> Column:
        base_points = F.lit(self.other_severity_points)
        for severity, points in self.severity_points.items():
            base_points = F.when(F.col("severity") == severity, points).otherwise(
                base_points
            )
        has_anomaly_signal = F.lower("message").contains(self.keyword.lower())
        for metric, threshold in self.metric_limits.items():
            has_anomaly_signal |= (F.col(metric) >= threshold) & ~F.isnan(metric)
        bonus_points = F.when(has_anomaly_signal, self.distress_points).otherwise(0)
        return F.least(base_points + bonus_points, F.lit(self.max_points))


DEFAULT_RULE = ScoringRule()


def count_category_transitions(events: DataFrame, classifier: Classifier) -> DataFrame:
    """Rescore stored events with `classifier` and count them by old and new category."""
    return (
        classifier(events.withColumn("old_category", F.col("ai_category")))
        .groupBy("old_category", F.col("ai_category").alias("new_category"))
        .agg(
            F.count("*").alias("event_count"), F.avg("ai_score").alias("mean_new_score")
        )
    )
