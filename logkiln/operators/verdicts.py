"""Evaluate scores, categories and alerts against analyst labels."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logkiln.functions.events import is_alert, all_not_null
from logkiln.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    time_bucket_index,
    utc_date,
)
from logkiln.operators.duplicates import get_latest_writes
from logkiln.scaling.joins import broadcast_if_small, skew_safe_join, bloom_prefilter
from logkiln.scaling.ordered import compute_running_aggregates
from logkiln.schemas import EVENT_COLUMNS
from logkiln.scratch import materialize, materialize_and_measure
from logkiln.vocabulary import NORMAL

# Each row in an event's history is either an alert (null label) or an analyst label.
CASE_HISTORY_SCHEMA = "event_id string, at timestamp, label_id bigint, label string"

_OUTCOMES = ("confirmed", "dismissed", "unreviewed")


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest non-null label per event id as `verdict`, with its `labelled_at`."""
    return (
        labels.filter(all_not_null("label"))
        .groupBy("event_id")
        .agg(F.max(F.struct("labelled_at", "label_id", "label")).alias("last"))
        .select("event_id", F.col("last.label").alias("verdict"), "last.labelled_at")
    )


def labelled_events(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the most recently written row of each labelled event id to its verdict."""
    verdicts = materialize_and_measure(get_latest_verdicts(labels))
    # Both sides are deduplicated by id before the join, so duplicate ids cannot fan out.
    candidates = get_latest_writes(bloom_prefilter(events, verdicts, ["event_id"]))
    labelled = candidates.join(broadcast_if_small(verdicts), "event_id")
    return labelled.select(*EVENT_COLUMNS, "verdict", "labelled_at")


def compute_confusion_matrix(labelled: DataFrame) -> DataFrame:
    """Count events by `verdict` and `ai_category`. Diagonal shares are recall and precision."""
    count = F.col("event_count")
    return (
        labelled.groupBy("verdict", F.col("ai_category").alias("predicted"))
        .agg(F.count("*").alias("event_count"))
        .withColumns(
            {
                f"share_of_{axis}": count / F.sum(count).over(Window.partitionBy(axis))
                for axis in ("verdict", "predicted")
            }
        )
    )


def threshold_sweep(
    events: DataFrame, labels: DataFrame, percents: Sequence[int] = range(10, 95, 5)
) -> DataFrame:
    """Count true positives, false positives and false negatives at each score threshold.

    All thresholds are evaluated in one aggregation, using the maximum score of each event id.
    """
    verdicts = materialize_and_measure(
        get_latest_verdicts(labels).select("event_id", "verdict")
    )
    candidates = bloom_prefilter(
        events.select("event_id", "ai_score"), verdicts, ["event_id"]
    )
    scores = (
        skew_safe_join(candidates, verdicts, ["event_id"])
        .groupBy("event_id", (F.col("verdict") != NORMAL).alias("positive"))
        .agg(F.max("ai_score").alias("score"))
    )
    is_positive, outcomes = F.col("positive"), []
    for percent in percents:
        is_flagged = F.col("score") >= percent / 100
        outcomes.append(
            F.struct(
                F.lit(percent).alias("threshold_percent"),
                F.count_if(is_flagged & is_positive).alias("true_alerts"),
                F.count_if(is_flagged & ~is_positive).alias("false_alerts"),
                F.count_if(~is_flagged & is_positive).alias("missed"),
            )
        )
    true_positives = F.col("true_alerts")
    return (
        scores.agg(F.array(*outcomes).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn(
            "precision",
            F.try_divide(true_positives, true_positives + F.col("false_alerts")),
        )
        .withColumn(
            "recall", F.try_divide(true_positives, true_positives + F.col("missed"))
        )
    )


def build_case_history(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Union alerts and non-null labels into `CASE_HISTORY_SCHEMA` rows. Supports streaming."""
    alerts = events.filter(is_alert() & all_not_null("event_id")).select(
        "event_id", F.col("processing_time").alias("at")
    )
    reviews = labels.filter(all_not_null("label")).select(
        "event_id", F.col("labelled_at").alias("at"), "label_id", "label"
    )
    return alerts.unionByName(reviews, allowMissingColumns=True)


def compute_alert_outcomes(history: DataFrame, deadline: timedelta = DAY) -> DataFrame:
    """Classify each alert as confirmed, dismissed or unreviewed as of its deadline.

    `history` is the output of `build_case_history`. The first label at or after an alert sets
    the outcome. A running minimum in descending time order finds that label for each event
    without joining alerts to labels.
    """
    review = F.col("review")
    history_by_time = history.groupBy("at", "event_id").agg(
        F.bool_or(~all_not_null("label")).alias("alerted"),
        F.min(F.when(all_not_null("label"), F.struct("at", "label_id", "label"))).alias(
            "review"
        ),
    )
    with_next_review = compute_running_aggregates(
        materialize(history_by_time),
        keys=["event_id"],
        order=[F.desc("at")],
        block=-time_bucket_index("at", 10 * MINUTE),
        folds={"review": F.min},
    )
    within_deadline = micros_between("at", review["at"]) <= to_micros(deadline)
    verdict = F.when(review["label"] == NORMAL, "dismissed").otherwise("confirmed")
    return with_next_review.filter("alerted").select(
        "event_id",
        F.col("at").alias("raised_at"),
        F.when(within_deadline, review["at"]).alias("reviewed_at"),
        F.when(within_deadline, verdict).otherwise("unreviewed").alias("outcome"),
    )


def compute_daily_turnaround(outcomes: DataFrame) -> DataFrame:
    """Aggregate `compute_alert_outcomes` results by UTC alert date, with mean time to review."""
    counts = {name: F.count_if(F.col("outcome") == name) for name in _OUTCOMES}
    wait_minutes = micros_between("raised_at", "reviewed_at") / to_micros(MINUTE)
    return outcomes.groupBy(utc_date("raised_at").alias("raised_date")).agg(
        F.count("*").alias("alert_count"),
        *(count.alias(name) for name, count in counts.items()),
        F.try_divide(counts["confirmed"], F.count("reviewed_at")).alias(
            "confirmed_share"
        ),
        F.avg(wait_minutes).alias("mean_wait_minutes"),
    )
