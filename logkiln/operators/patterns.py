"""Message pattern analysis. A pattern is the message text with its numbers masked."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import is_failure, all_not_null, time_range
from logkiln.functions.text import mask_numbers, words
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import numbered, top_n_per_key
from logkiln.scratch import materialize


def with_pattern(events: DataFrame) -> DataFrame:
    """Filter to events with a non-null message and add its `pattern`."""
    return events.filter(all_not_null("message")).withColumn(
        "pattern", mask_numbers("message")
    )


def get_distinct_patterns(events: DataFrame) -> DataFrame:
    """Return the distinct `pattern` values."""
    return with_pattern(events).select("pattern").distinct()


def rank_patterns(events: DataFrame) -> DataFrame:
    """Rank each service's patterns by descending frequency, with their counts and time ranges."""
    pattern_counts = _count_patterns(events, *time_range())
    return numbered(
        pattern_counts, ["service_name"], [F.desc("event_count"), "pattern"]
    )


def rank_failure_words(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the `size` words most strongly associated with failures in each service.

    Words overrepresented in failures are ranked by Pearson's `chi_square`, which favors a word
    seen in many failures over one that occurs once and happens to be in a failure. Only distinct
    patterns are tokenized, since there are far fewer patterns than events.
    """
    pattern_counts = materialize(_count_patterns(events))
    service_totals = pattern_counts.groupBy("service_name").agg(
        F.sum("event_count").cast("double").alias("all_events"),
        F.sum("error_count").cast("double").alias("all_errors"),
    )
    word_counts = (
        pattern_counts.withColumn("word", F.explode(words("pattern")))
        .groupBy("service_name", "word")
        .agg(*(F.sum(name).alias(name) for name in ("event_count", "error_count")))
    )

    event_count = F.col("event_count")
    error_count = F.col("error_count")
    total_events = F.col("all_events")
    total_errors = F.col("all_errors")
    association = error_count * total_events - event_count * total_errors
    marginal_product = (
        event_count
        * (total_events - event_count)
        * total_errors
        * (total_events - total_errors)
    )
    chi_square = F.try_divide(
        total_events * association * association, marginal_product
    ).alias("chi_square")
    failure_words = skew_safe_join(
        word_counts, service_totals, ["service_name"]
    ).filter(association > 0)
    scored_words = failure_words.select(*word_counts.columns, chi_square)
    return top_n_per_key(
        scored_words, ["service_name"], [F.desc("chi_square"), "word"], size
    )


def _count_patterns(events: DataFrame, *aggregates: Column) -> DataFrame:
    counts = [
        F.count("*").alias("event_count"),
        F.count_if(is_failure()).alias("error_count"),
    ]
    return (
        with_pattern(events)
        .groupBy("service_name", "pattern")
        .agg(*counts, *aggregates)
    )
