"""Log template mining: keep a message's constant tokens and replace variable ones with wildcards.

Masking numbers is not enough, since names and paths vary too. A token is treated as variable if
several lines differ only in that token. Generalized lines can reveal further variable tokens, so
this repeats until convergence. Mining runs on the distinct lines, which are relatively few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.functions.events import all_not_null
from logkiln.functions.text import mask_numbers
from logkiln.scaling.joins import skew_safe_join
from logkiln.scratch import MeasuredDataFrame, materialize, materialize_and_measure

WILDCARD = "<*>"

# Matches the tail of a list: four or more single tokens, each preceded by a comma or semicolon.
_LIST_TAIL = r"(?:[,;] [^\s,;]++){4,}+"


def assign_templates(events: DataFrame, min_variants: int = 3) -> DataFrame:
    """Add `template_id`, `template` and `template_events`; all are null for a null message."""
    masked = events.withColumn("pattern", mask_numbers("message"))
    patterns = materialize(
        masked.filter(all_not_null("pattern")).groupBy("pattern").count()
    )
    templates = materialize(learn_templates(patterns, min_variants))
    template_counts = templates.groupBy("template").agg(
        F.sum("count").alias("template_events")
    )
    template_lookup = skew_safe_join(templates, template_counts, ["template"]).select(
        "pattern",
        F.xxhash64("template").alias("template_id"),
        "template",
        "template_events",
    )
    return skew_safe_join(masked, template_lookup, ["pattern"], "left").drop("pattern")


def learn_templates(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Add a `template` to each distinct `pattern`.

    Messages are mined line by line. Consecutive lines with the same template are collapsed, so
    stack traces of different depths share a template, as do lists of different lengths.
    """
    shortened_line = F.regexp_replace("line", _LIST_TAIL, " ...")
    hashed_patterns = patterns.withColumn("digest", F.md5("pattern"))
    lines = hashed_patterns.select(
        "digest", F.posexplode(F.split("pattern", "\n")).alias("index", "line")
    )
    tokenized = materialize(
        lines.select("line")
        .distinct()
        .withColumn("words", F.regexp_extract_all(shortened_line, F.lit(r"\S++"), 0))
    )
    while (
        variable_contexts := materialize_and_measure(
            _find_variable_contexts(tokenized, min_variants)
        )
    ).count:
        tokenized = materialize(_generalize(tokenized, variable_contexts))
        if tokenized.filter("is_changed").isEmpty():
            break

    line_templates = tokenized.select("line", F.array_join("words", " ").alias("text"))
    ordered_lines = F.col("texts")
    collapsed_lines = F.filter(
        ordered_lines, lambda text, i: ~text.eqNullSafe(F.get(ordered_lines, i - 1))
    )
    templates = (
        skew_safe_join(lines, line_templates, ["line"])
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct("index", "text")))["text"].alias(
                "texts"
            )
        )
        .select("digest", F.array_join(collapsed_lines, "\n").alias("template"))
    )
    return hashed_patterns.join(templates, "digest").drop("digest")


def _explode_word_contexts(tokenized: DataFrame) -> DataFrame:
    """Return one row per token, with a `context` hash of its position and the line's other tokens."""
    hashes = F.transform("words", lambda token, position: F.xxhash64(position, token))
    line_hash = F.aggregate(
        hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    other_tokens_hash = F.col("whole").bitwiseXOR(F.xxhash64("position", "word"))
    return (
        tokenized.select(
            F.md5("line").alias("digest"), line_hash.alias("whole"), "words"
        )
        .select("digest", "whole", F.posexplode("words").alias("position", "word"))
        .select(
            "digest",
            "position",
            "word",
            F.xxhash64("position", other_tokens_hash).alias("context"),
        )
    )


def _find_variable_contexts(tokenized: DataFrame, min_variants: int) -> DataFrame:
    """Find contexts with at least `min_variants` distinct tokens, or a wildcard and a constant."""
    variant_count = F.col("variants")
    return (
        _explode_word_contexts(tokenized)
        .select("context", "word")
        .distinct()
        .groupBy("context")
        .agg(
            F.count("*").alias("variants"),
            F.bool_or(F.col("word") == WILDCARD).alias("is_open"),
        )
        .filter(
            (variant_count >= min_variants) | (F.col("is_open") & (variant_count > 1))
        )
        .drop("is_open")
    )


def _generalize(
    tokenized: DataFrame, variable_contexts: MeasuredDataFrame
) -> DataFrame:
    """Mask variable tokens, highest cardinality first, keeping at least half of a line's tokens."""
    ranked = F.sort_array(F.collect_list(F.struct("variants", "position")), asc=False)
    variable_positions = (
        skew_safe_join(
            _explode_word_contexts(tokenized).filter(F.col("word") != WILDCARD),
            variable_contexts,
            ["context"],
        )
        .groupBy("digest")
        .agg(ranked["position"].alias("positions"))
    )
    constant_count = F.size(F.array_remove("words", WILDCARD))
    max_replacements = F.greatest(
        constant_count - F.ceil(F.size("words") / 2), F.lit(0)
    ).cast("int")

    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("positions", position), WILDCARD).otherwise(
            token
        )

    return (
        tokenized.withColumn("digest", F.md5("line"))
        .join(variable_positions, "digest", "left")
        .withColumn("positions", F.slice("positions", 1, max_replacements))
        .withColumn(
            "is_changed", F.col("positions").isNotNull() & (F.size("positions") > 0)
        )
        .select("line", F.transform("words", mask_token).alias("words"), "is_changed")
    )
