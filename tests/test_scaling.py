"""Check that the skew-handling helpers match naive implementations and distribute work across tasks."""

import random
import statistics
from collections import Counter
from itertools import accumulate, zip_longest

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.functions.evaluation import is_in
from logkiln.functions.numbers import floor_div
from logkiln.scaling.components import connected_components
from logkiln.scaling.fan_in import limit_partitions
from logkiln.scaling.joins import skew_safe_join
from logkiln.scaling.ordered import numbered, compute_running_aggregates, top_n_per_key
from logkiln.scaling.quantiles import compute_medians, compute_percentiles, value_counts
from logkiln.scratch import (
    BROADCAST_LIMIT_SETTING,
    TASK_LIMIT_SETTING,
    materialize_and_measure,
)
from tests.brute_force import find_connected_components
from tests.builders import create_df, session_settings
from tests.compare import assert_same_rows, rows

SKEWED_KEYS = ["hot", "hot", "hot", "a", "", None]


def table(spark, tuples, ddl):
    schema = StructType.fromDDL(ddl)
    return create_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in tuples], schema
    )


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in rows(df.select("*", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def values():
    rng = random.Random(1)
    return [(rng.choice(SKEWED_KEYS), rng.randint(-40, 40)) for _ in range(300)] + [
        ("single", 5)
    ]


def group_by_key(pairs):
    return {key: sorted(v for k, v in pairs if k == key) for key in dict(pairs)}


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, values, include_current):
    data = [(key, step - 150, value, value) for step, (key, value) in enumerate(values)]
    result_df = compute_running_aggregates(
        table(spark, data, "key string, step long, total long, peak long"),
        ["key"],
        ["step"],
        floor_div(F.col("step"), 7),
        {"total": F.sum, "peak": F.max},
        include_current,
    )
    expected = []
    for key in group_by_key(values):
        steps, group_values = zip(
            *((step, v) for k, step, v, _ in data if k == key), strict=True
        )
        aggregates = [(None, None)] * (not include_current)
        aggregates += zip(
            accumulate(group_values), accumulate(group_values, max), strict=True
        )
        expected += [
            (key, step, *agg) for step, agg in zip(steps, aggregates, strict=False)
        ]
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_aggregates_distribute_hot_key_in_single_block(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "'hot' AS key", "id AS step", "1 AS total"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        result_df = compute_running_aggregates(
            skewed_df, ["key"], ["step"], F.lit(0), {"total": F.sum}
        )
        assert largest_task_share(result_df) < 0.5
    assert result_df.filter("total = step + 1").count() == 60_000


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_and_top_n_per_key(spark, values):
    df = table(spark, values, "key string, value long").repartition(5)
    expected = [
        (k, v, n)
        for k, group in group_by_key(values).items()
        for n, v in enumerate(group, 1)
    ]
    assert_same_rows(numbered(df, ["key"], ["value"]), expected)
    assert_same_rows(
        top_n_per_key(df, ["key"], ["value"], 4),
        [row for row in expected if row[2] <= 4],
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbering_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(6000, numPartitions=12).selectExpr(
        "'hot' AS key", "1 AS v"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        result_df = numbered(duplicates_df, ["key"], ["v"])
        assert largest_task_share(result_df) < 0.5
    assert sorted(row[-1] for row in rows(result_df)) == list(range(1, 6001))


@pytest.mark.usefixtures("as_if_large")
def test_exact_medians(spark, values):
    histogram = value_counts(
        table(spark, values, "key string, v long"), ["key"], F.col("v")
    )
    expected = [
        (key, float(statistics.median(group)))
        for key, group in group_by_key(values).items()
    ]
    assert_same_rows(compute_medians(histogram, ["key"]), expected)


def test_bracketed_percentiles_are_exact(spark, values):
    rng = random.Random(5)
    data = values + [("wide", rng.randrange(-(10**12), 10**12)) for _ in range(120_000)]
    data += [("finer than doubles", 2**60 + rng.randrange(2000)) for _ in range(3000)]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    df = table(spark, data, "key string, v long").repartition(7)
    expected = [
        (
            key,
            len(group),
            *(group[-(-len(group) * p // 100) - 1] for p in percentiles.values()),
        )
        for key, group in group_by_key(data).items()
    ]
    count_expr = F.count("*").alias("n")
    assert_same_rows(
        compute_percentiles(df, ["key"], F.col("v"), percentiles, count_expr), expected
    )


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_skew_safe_join_is_null_safe(spark, values, limit):
    names = {"hot": "H", None: "N", "unused": "U"}
    left = table(spark, values, "key string, value long").repartition(4)
    right = table(spark, names.items(), "key string, name string")
    expected = {
        "inner": [(k, v, names[k]) for k, v in values if k in names],
        "left": [(k, v, names.get(k)) for k, v in values],
        "left_semi": [(k, v) for k, v in values if k in names],
        "left_anti": [(k, v) for k, v in values if k not in names],
    }
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        for join_type, expected_rows in expected.items():
            assert_same_rows(
                skew_safe_join(left, right, ["key"], join_type), expected_rows
            )


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_skew_safe_join_preserves_columns_colliding_with_internal_names(spark, limit):
    left = spark.range(2).selectExpr("id", "'a' AS _join_key", "'b' AS _SALT")
    right = spark.range(1, 3).selectExpr("id", "'c' AS _key_hash", "'d' AS _salt_")
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert rows(skew_safe_join(left, right, ["id"])) == [(1, "a", "b", "c", "d")]


@pytest.mark.usefixtures("as_if_large")
def test_skew_safe_join_salts_hot_key_when_too_large_to_broadcast(spark):
    left = spark.range(6000, numPartitions=12).select(
        F.greatest("id", F.lit(5900)).alias("id")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        assert largest_task_share(skew_safe_join(left, spark.range(6000), ["id"])) < 0.5


def test_limit_partitions_caps_partition_count(spark):
    def count_partitions(num_splits):
        return limit_partitions(
            spark.range(num_splits, numPartitions=num_splits)
        ).rdd.getNumPartitions()

    assert (
        count_partitions(2) == 2
        and count_partitions(5000) == count_partitions(50_000) < 5000
    )


def test_is_in_matches_values_exactly(spark):
    texts = ["", "it's", "back\\slash", "${env:HOME}", "é"]
    numbers = [-(2**63), 0, 2**63 - 1]
    df = table(
        spark, [*zip_longest(texts, numbers), ("other", 1)], "text string, number long"
    )
    for column, filter_values in (("text", texts), ("number", numbers), ("text", [])):
        assert_same_rows(
            df.filter(is_in(column, filter_values)).select(column), zip(filter_values)
        )


def test_broadcast_size_check_includes_nested_values(spark):
    nested_df = spark.range(1).select(
        F.struct(F.array(F.repeat(F.lit("x"), 5000))).alias("deep")
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "4000"}):
        assert (
            materialize_and_measure(spark.range(10)).fits_broadcast
            and not materialize_and_measure(nested_df).fits_broadcast
        )


@pytest.mark.parametrize("task_bytes", ["-1", "5000", "1000000"])
def test_connected_components_on_chain_star_and_random_edges(spark, task_bytes):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(1001, 1100)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(150)
    ]
    actual = {}
    with session_settings(spark, {TASK_LIMIT_SETTING: task_bytes}):
        for node, component in rows(
            connected_components(table(spark, edges, "a long, b long"))
        ):
            actual.setdefault(component, set()).add(node)
    nodes = {node for edge in edges for node in edge}
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, find_connected_components(nodes, edges))
    )
