"""Full-text search: a message matches if it contains every query word, ignoring order and case."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.text import words
from logkiln.functions.times import MINUTE, time_bucket_index
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import numbered

# Sorts hits with a null timestamp after every minute bucket.
_NULL_TIME_SENTINEL = 2**62


def contains_query_words(query_text: str) -> Column:
    """Build the filter predicate for one ad hoc search. A query with no words matches nothing."""
    query_words = words(F.lit(query_text))
    return (F.size(query_words) > 0) & _contains_all(words("message"), query_words)


def match_searches(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Return one row per matching (event, search) pair. Supports streaming; ignores time bounds.

    Each search is indexed by its longest word, which tends to be the most selective. Messages are
    tokenized once and joined only to the searches indexed by one of their words.
    """
    words_with_length = F.transform(
        "query_words", lambda word: F.struct(F.length(word), word.alias("word"))
    )
    search_index = (
        searches.withColumn("query_words", words("query_text"))
        .filter(F.size("query_words") > 0)
        .withColumn("anchor", F.array_max(words_with_length)["word"])
        .drop("query_text")
    )
    tokenized = events.withColumn("message_words", words("message"))
    return (
        skew_safe_join(
            tokenized.withColumn("anchor", F.explode_outer("message_words")),
            search_index,
            ["anchor"],
        )
        .filter(_contains_all(F.col("message_words"), F.col("query_words")))
        .drop("anchor", "message_words", "query_words")
    )


def run_searches(events: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each search's hits within its time bounds, with `position` ranking them newest first."""
    time = F.col("timestamp")
    since = F.col("from_time")
    until = F.col("to_time")
    output_cols = ["event_id", "timestamp", "message"]
    hits = (
        match_searches(events.select(*output_cols), searches)
        .filter((since.isNull() | (time >= since)) & (until.isNull() | (time < until)))
        .select("search_id", *output_cols)
    )
    sort_keys = [
        F.desc_nulls_last(name) for name in ("timestamp", "event_id", "message")
    ]
    recency_bucket = F.coalesce(
        -time_bucket_index("timestamp", MINUTE), F.lit(_NULL_TIME_SENTINEL)
    )
    return numbered(hits, ["search_id"], sort_keys, recency_bucket).select(
        "search_id", "position", *output_cols
    )


def _contains_all(message_words: Column, query_words: Column) -> Column:
    return F.size(F.array_except(query_words, message_words)) == 0
