"""Tests for the ML models, including evaluation on held-out data."""

import math
import random
import statistics
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from logkiln.functions.times import HOUR, utc
from logkiln.jobs.training import train_and_test
from logkiln.models.classifier import EventClassifier
from logkiln.models.drift import input_drift
from logkiln.models.forecast import forecast_hourly
from logkiln.models.load_states import cluster_profiles, hourly_profiles
from logkiln.models.rarity import RarityModel, flag_top_anomalies
from logkiln.models.templates import assign_templates
from logkiln.operators.enrichment import enrich
from logkiln.operators.verdicts import labelled_events
from logkiln.plans import learning
from logkiln.schemas import MESSAGE_SCHEMA, METRICS
from logkiln.sources.datasets import read_table
from logkiln.sources.topics import FolderTopic
from logkiln.streaming.control import await_all
from logkiln.streaming.scoring import score_with_model, open_scored_events
from logkiln.vocabulary import CATEGORIES
from tests import awkward_data
from tests.brute_force import area_under_roc
from tests.builders import FileStreamSource, make_event, create_df
from tests.compare import (
    assert_same_rows,
    create_duckdb_connection,
    collect_records,
    rows,
    run_sql,
)

CUTOFF_TIME = utc(2024, 3, 8)


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    tables = (
        read_table(spark, sample_dir, name) for name in ("cold_events", "event_labels")
    )
    return labelled_events(*tables)


@pytest.fixture(scope="module")
def trained(labelled, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("classifier")
    return output_dir, collect_records(
        train_and_test(labelled, CUTOFF_TIME, str(output_dir))
    )


def test_classifier_predicts_held_out_labels_and_reports_metrics(spark, trained):
    output_dir, predictions = trained
    normal_scores = [
        row["ai_score"] for row in predictions if row["verdict"] == "NORMAL"
    ]
    anomaly_scores = [
        row["ai_score"] for row in predictions if row["verdict"] != "NORMAL"
    ]
    accuracy = statistics.mean(
        row["verdict"] == row["ai_category"] for row in predictions
    )
    auc = area_under_roc(anomaly_scores, normal_scores)
    assert auc >= 0.8 and accuracy > len(normal_scores) / len(predictions)

    report = spark.read.json(str(output_dir / "quality")).first()
    assert (report["auc"], report["accuracy"]) == pytest.approx(
        (auc, accuracy), abs=1e-3
    )


def test_held_out_labels_do_not_leak_into_training(labelled, trained, tmp_path):
    altered_label = F.when(
        F.col("labelled_at") < CUTOFF_TIME, F.col("verdict")
    ).otherwise("ANOMALY")
    predictions_df = train_and_test(
        labelled.withColumn("verdict", altered_label), CUTOFF_TIME, str(tmp_path)
    )
    expected_scores = {row["event_id"]: row["ai_score"] for row in trained[1]}
    assert dict(rows(predictions_df.select("event_id", "ai_score"))) == pytest.approx(
        expected_scores, abs=1e-6
    )


def test_stream_scoring_matches_batch_and_rejects_model_change(
    spark, trained, tmp_path
):
    messages = awkward_data.generate_tables()["topic_messages"]
    model_path = str(trained[0] / "model")
    source = FileStreamSource(spark, tmp_path / "topic", MESSAGE_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")
    topic = FolderTopic(spark, str(source.folder))
    sink = open_scored_events(spark, str(tmp_path / "out"))
    for message_batch in (messages[:100], messages[100:]):
        source.deliver(message_batch)
        await_all(score_with_model(topic, model_path, sink, checkpoint))

    batch_df = enrich(
        topic.read(), EventClassifier.load(spark, model_path), keep=["record_id"]
    )
    assert_same_rows(
        sink.read().drop("processing_time"), batch_df.drop("processing_time")
    )
    for row in collect_records(sink.read()):
        assert 0 <= row["ai_score"] <= 1 and row["ai_category"] in CATEGORIES

    training_df = create_df(spark, [make_event()]).withColumn(
        "verdict", F.lit("NORMAL")
    )
    EventClassifier.train(training_df).save(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="was started with the model"):
        score_with_model(topic, str(tmp_path / "other"), sink, checkpoint)


def test_stream_scoring_mean_score_increases_with_severity(spark, sample_dir):
    scored_df = learning.stream_model_scoring(spark, sample_dir)
    mean_scores = dict(rows(scored_df.groupBy("severity").avg("ai_score")))
    assert mean_scores["CRITICAL"] > mean_scores["ERROR"] > mean_scores["INFO"]
    assert scored_df.count() == read_table(spark, sample_dir, "topic_messages").count()


def test_drift_is_reported_only_for_shifted_feature(spark):
    baseline = [
        make_event(cpu_usage=20 + n % 20, memory_usage_mb=1000 + n) for n in range(100)
    ]
    shifted = [row | {"cpu_usage": 97.5} for row in baseline]
    drift_df = input_drift(create_df(spark, baseline), create_df(spark, shifted))
    assert rows(drift_df.filter("drifted").select("input", "most_moved_bin")) == [
        ("cpu_usage", "90")
    ]
    assert (
        rows(drift_df.filter("NOT drifted").select("stability_index")) == [(0.0,)] * 6
    )


def test_rarity_scores_are_higher_for_critical_events_and_extreme_metrics(
    spark, sample_dir
):
    extreme_predicate = " OR ".join(
        f"(isfinite({m}) AND {m} > (SELECT quantile({m}, 0.99) FROM cold_events))"
        for m in METRICS
    )
    flags_sql = f"SELECT record_id, severity = 'CRITICAL', {extreme_predicate} FROM {{{{decoded}}}}"
    flag_rows = rows(run_sql(create_duckdb_connection(sample_dir), flags_sql))
    result_rows = collect_records(
        learning.unsupervised_anomaly_scores(spark, sample_dir)
    )
    scores = {row["record_id"]: row["anomaly_score"] for row in result_rows}
    assert len(result_rows) == len(flag_rows)
    for flag_index in (1, 2):
        flagged_median = statistics.median(
            scores[row[0]] for row in flag_rows if row[flag_index]
        )
        assert (
            flagged_median
            > statistics.median(
                scores[row[0]] for row in flag_rows if not row[flag_index]
            )
            + 1
        )


@pytest.mark.usefixtures("as_if_large")
def test_rarity_scores_are_finite_and_top_one_percent_is_flagged(spark, awkward_dir):
    result_rows = collect_records(
        learning.unsupervised_anomaly_scores(spark, awkward_dir)
    )
    result_rows.sort(key=lambda row: (-row["anomaly_score"], row["record_id"]))
    assert all(math.isfinite(row["anomaly_score"]) for row in result_rows)
    assert [row["flagged"] for row in result_rows] == [True] * 3 + [False] * 297


@pytest.mark.usefixtures("as_if_large")
def test_large_rarity_model_evaluates_input_once(spark):
    events_df = create_df(spark, [make_event("a"), make_event("b")])
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    scored_df = RarityModel.fit(events_df).score(
        events_df.mapInArrow(count_rows, events_df.schema)
    )
    assert len(collect_records(scored_df)) == row_counter.value == 2


def test_anomaly_flagging_breaks_ties_by_lowest_record_id(spark):
    tied_df = spark.range(201).selectExpr("id AS record_id", "1D AS anomaly_score")
    assert_same_rows(
        flag_top_anomalies(tied_df).filter("flagged").select("record_id"),
        [(0,), (1,), (2,)],
    )


def test_forecast_outperforms_weekly_seasonal_naive_baseline(spark, sample_dir):
    hourly_counts_sql = """
        SELECT service_name, date_trunc('hour', timestamp), count(*)
        FROM cold_events GROUP BY ALL"""
    counts = {
        row[:2]: row[2]
        for row in rows(
            run_sql(create_duckdb_connection(sample_dir), hourly_counts_sql)
        )
    }
    result_rows = rows(learning.forecast_hourly_events(spark, sample_dir))
    services = {
        s
        for s, h in counts
        if s is not None and h and utc(2024, 2, 15) <= h < CUTOFF_TIME
    }
    forecast_hours = [CUTOFF_TIME + n * HOUR for n in range(168)]
    assert_same_rows(
        [row[:3] for row in result_rows],
        [(s, h, counts.get((s, h), 0)) for s in services for h in forecast_hours],
    )
    model_sse = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in result_rows
    )
    baseline_sse = sum(
        (actual - counts.get((s, h - 168 * HOUR), 0)) ** 2
        for s, h, actual, _ in result_rows
    )
    assert model_sse < baseline_sse


def test_forecast_learns_seasonality_and_ignores_events_after_training_window(spark):
    monday, week = utc(2024, 2, 19), timedelta(days=7)
    noons = [monday + timedelta(days=day, hours=12) for day in range(5)]
    holdout_events = [
        make_event(timestamp=monday + week, service_name=name)
        for name in ["CBS"] * 50 + ["new"]
    ]
    events_df = create_df(
        spark, [make_event(timestamp=noon) for noon in noons * 3] + holdout_events
    )
    result_df = forecast_hourly(events_df, monday, monday + week).filter(
        "expected_count > 0"
    )
    assert_same_rows(result_df, [("CBS", noon + week, 0, 3.0) for noon in noons])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_resource_profiles_use_exact_medians_and_form_compact_clusters(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    median_exprs = ", ".join(
        f"median(reading) FILTER (metric = '{metric}')" for metric in METRICS
    )
    expected_sql = f"""
        SELECT service_name, date_trunc('hour', timestamp), {median_exprs} FROM {{{{readings}}}}
        WHERE service_name IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY 1, 2 HAVING count(DISTINCT metric) = 4"""
    result_rows = rows(learning.cluster_resource_profiles(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in result_rows],
        run_sql(create_duckdb_connection(data_dir), expected_sql),
    )

    medians = np.array([row[2:-1] for row in result_rows])
    points = (medians[None, :, :] <= medians[:, None, :]).mean(axis=1)
    cluster_ids, assignments = np.unique(
        [row[-1] for row in result_rows], return_inverse=True
    )
    centroids = np.array(
        [points[assignments == index].mean(axis=0) for index in range(len(cluster_ids))]
    )
    sq_distances = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), assignments]
    assert set(cluster_ids) <= set(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    events = [
        make_event(service_name=name, **dict.fromkeys(METRICS, 1)) for name in "ab"
    ]
    clustered_df = cluster_profiles(hourly_profiles(create_df(spark, events)))
    assert rows(clustered_df.select("cluster")) == [(0,), (0,)]


def test_extracts_templates_from_messages(spark):
    rng = random.Random(4)
    names = ["ash", "birch", "cedar", "elm", "fir"]
    templates = {
        "Bundle {} found, revision 3.7": "Bundle <*> found, revision #.#",
        "User {} opened /srv/{}/notes for reading": "User <*> opened <*> for reading",
        "Skipped these: oak; yew; box; {}; {}": "Skipped these: oak ...",
        "Skipped these: oak" + "; yew" * 5000: "Skipped these: oak ...",
        "Shelf lock taken": "Shelf lock taken",
        "Shelf lock released": "Shelf lock released",
        "Worker 7 crashed\n  in {}": "Worker # crashed\nin <*>",
        "Worker 12 crashed\n  in {}\n  in {}": "Worker # crashed\nin <*>",
        **{word: word for word in ("ready", "busy", "done", "")},
    }
    expected = [
        (fmt.format(*rng.choices(names, k=2)), templates[fmt])
        for fmt in list(templates) * 30
    ]
    expected.append((None, None))
    result_df = assign_templates(
        create_df(spark, [make_event(message=message) for message, _ in expected])
    )
    assert_same_rows(result_df.select("message", "template"), expected)


def test_template_mining_reduces_cardinality_and_preserves_all_events(
    spark, sample_dir
):
    result_df = learning.mine_log_templates(spark, sample_dir)
    archived_df = read_table(spark, sample_dir, "cold_events")
    assert_same_rows(
        result_df.select("event_id", "message"),
        archived_df.select("event_id", "message"),
    )
    template_counts = rows(
        result_df.dropna(subset="message")
        .groupBy("template_id", "template_events")
        .count()
    )
    assert all(reported == actual for _, reported, actual in template_counts)
    assert len(template_counts) < archived_df.select("message").distinct().count() / 10
