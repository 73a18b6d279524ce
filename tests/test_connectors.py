"""Kafka and Elasticsearch connector tests that need no running services. All addresses are fake."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logkiln.schemas import MESSAGE_SCHEMA
from logkiln.sources.tiers import from_documents, hot_tier_at, to_documents
from logkiln.sources.topics import FolderTopic, from_kafka_records, topic_from_address
from tests.builders import START, at, make_event, create_df
from tests.compare import assert_same_rows, collect_records, rows


def test_kafka_topic_defaults_to_acks_all_with_retries(spark):
    topic = topic_from_address(spark, "kafka://a.invalid:9092,b.invalid:9092")
    server_options = {"kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092"}
    delivery_options = {"kafka.acks": "all", "kafka.retries": "5"}
    assert (
        topic.producer_options()
        == {"topic": "monitoring_logs"} | server_options | delivery_options
    )
    subscription_options = {"subscribe": "monitoring_logs", "startingOffsets": "latest"}
    assert topic.consumer_options("latest") == subscription_options | server_options


def test_resolves_kafka_directory_and_elasticsearch_addresses(spark, tmp_path):
    assert topic_from_address(spark, "kafka://a.invalid:9092/audit").name == "audit"
    assert isinstance(topic_from_address(spark, str(tmp_path)), FolderTopic)
    index = hot_tier_at(spark, "es://search.invalid:9200")
    assert index.options == {
        "es.nodes": "search.invalid:9200",
        "es.resource": "monitoring_data",
    }


def test_parses_connector_options_from_query_string(spark):
    topic = topic_from_address(
        spark, "kafka://a.invalid:9092/audit?maxOffsetsPerTrigger=5000"
    )
    assert (topic.name, topic.consumer_options()["maxOffsetsPerTrigger"]) == (
        "audit",
        "5000",
    )
    index = hot_tier_at(spark, "es://search.invalid:9200/events?es.mapping.id=event_id")
    assert (index.options["es.resource"], index.options["es.mapping.id"]) == (
        "events",
        "event_id",
    )


def test_kafka_records_map_to_message_schema_with_unique_ids(spark):
    kafka_schema = StructType.fromDDL(
        "value binary, partition int, offset bigint, timestamp timestamp"
    )
    positions = [
        {"partition": p, "offset": o} for p in (0, 1, 999) for o in (0, 1, 2**47)
    ]
    kafka_df = create_df(
        spark, [position | {"timestamp": START} for position in positions], kafka_schema
    )
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.dtypes == create_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert len({row[0] for row in rows(messages_df)}) == len(positions)


def test_documents_have_iso_timestamps_finite_metrics_and_valid_ids(spark):
    event_ids = ["a", "a", "", "x" * 600, None, None]
    events_df = create_df(
        spark,
        [
            make_event(event_id, at(0, 250), cpu_usage=float("nan"))
            for event_id in event_ids
        ],
    )
    documents = collect_records(to_documents(events_df))
    assert {(d["timestamp"], d["cpu_usage"]) for d in documents} == {
        ("2024-03-01T08:00:00.000250Z", None)
    }
    doc_ids = {document["document_id"] for document in documents}
    assert len(doc_ids) == len(event_ids) - 1 and all(
        0 < len(doc_id) <= 512 for doc_id in doc_ids
    )


def test_from_documents_accepts_timestamps_iso_strings_and_epoch_millis(spark):
    events_df = create_df(
        spark, [make_event("a", at(0, 250_000)), make_event(None, None)]
    )
    millis_columns = {
        name: F.unix_millis(name) for name in ("timestamp", "processing_time")
    }
    for documents_df in (
        events_df,
        to_documents(events_df),
        events_df.withColumns(millis_columns).drop("user_id"),
    ):
        assert_same_rows(from_documents(documents_df), events_df)
