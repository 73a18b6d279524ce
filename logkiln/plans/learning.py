"""Model training on the archive, and classifier evaluation against analyst labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from logkiln.functions.times import in_period, utc
from logkiln.jobs.training import train_and_test
from logkiln.models import drift, forecast, load_states, rarity, templates
from logkiln.models.classifier import EventClassifier
from logkiln.operators import verdicts
from logkiln.operators.codec import decode
from logkiln.schemas import FACETS
from logkiln.scratch import materialize, new_scratch_path
from logkiln.sources.datasets import open_topic, read_table
from logkiln.streaming import scoring
from logkiln.streaming.control import await_all

# Models are trained on data available before this time and evaluated on later data.
_TRAINING_CUTOFF = utc(2024, 3, 8)


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored categories to analyst labels, with precision and recall per category."""
    return verdicts.compute_confusion_matrix(_read_labelled_events(spark, data_dir))


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives at each score threshold, for tuning alerts."""
    return verdicts.threshold_sweep(
        read_table(spark, data_dir, "cold_events"),
        read_table(spark, data_dir, "event_labels"),
    )


def train_event_classifier(
    spark: SparkSession, data_dir: str, learn_until: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a classifier on labels before the cutoff, and return test set predictions."""
    return train_and_test(
        _read_labelled_events(spark, data_dir),
        learn_until,
        new_scratch_path(spark, "classifier"),
    )


def stream_model_scoring(
    spark: SparkSession, data_dir: str, learn_until: datetime = _TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a classifier, then load it in a streaming query to score the topic."""
    scratch_dir = new_scratch_path(spark, "model-scoring")
    train_df = _read_labelled_events(spark, data_dir).filter(
        in_period("labelled_at", None, learn_until)
    )
    EventClassifier.train(materialize(train_df)).save(f"{scratch_dir}/model")
    topic = open_topic(spark, data_dir)
    store = scoring.open_scored_events(spark, f"{scratch_dir}/events")
    await_all(
        scoring.score_with_model(
            topic, f"{scratch_dir}/model", store, f"{scratch_dir}/checkpoint"
        )
    )
    return store.read().select(
        "record_id", "event_id", "severity", "ai_score", "ai_category"
    )


def classifier_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the archive and the topic, to decide when to retrain."""
    live_events = decode(
        read_table(spark, data_dir, "topic_messages"), [*FACETS, "details"]
    )
    return drift.input_drift(read_table(spark, data_dir, "cold_events"), live_events)


def unsupervised_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with a rarity model fitted on the archive, and flag the top 1%."""
    model = rarity.RarityModel.fit(read_table(spark, data_dir, "cold_events"))
    messages = read_table(spark, data_dir, "topic_messages")
    events = decode(messages, ["event_id", *FACETS, "message", "details"])
    return rarity.flag_top_anomalies(
        model.score(events, keep=["record_id", "event_id"])
    )


def forecast_hourly_events(
    spark: SparkSession,
    data_dir: str,
    learn_from: datetime = utc(2024, 2, 15),
    learn_until: datetime = _TRAINING_CUTOFF,
) -> DataFrame:
    """Return forecast and actual hourly volume per service for the week after the cutoff."""
    events = read_table(spark, data_dir, "cold_events")
    return forecast.forecast_hourly(events, learn_from, learn_until)


def cluster_resource_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resource profiles to assign a load state to each service and hour."""
    profiles = load_states.hourly_profiles(read_table(spark, data_dir, "cold_events"))
    return load_states.cluster_profiles(profiles)


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a message template to every archived event."""
    columns = ["event_id", "timestamp", "service_name", "message"]
    return templates.assign_templates(
        read_table(spark, data_dir, "cold_events").select(*columns)
    )


def _read_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.labelled_events(
        read_table(spark, data_dir, "cold_events"),
        read_table(spark, data_dir, "event_labels"),
    )
