"""End-to-end pipeline from log files through the topic and both tiers to the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from logkiln.jobs.publishing import publish_log_path, publish_log_table
from logkiln.jobs.serving import refresh_from_hot_tier
from logkiln.operators.dashboard import SNAPSHOT_SIZE, Dashboard
from logkiln.operators.filters import DEFAULT_VIEW, EventFilter
from logkiln.operators.scoring import DEFAULT_RULE, Classifier
from logkiln.sources.tiers import archive, hot_tier
from logkiln.sources.topics import FolderTopic, Topic
from logkiln.streaming.ingest import TwoTierIngest


def build_ingest_job(
    spark: SparkSession,
    base_dir: str,
    topic: Topic | None = None,
    classifier: Classifier = DEFAULT_RULE,
) -> TwoTierIngest:
    """Build an ingest job with its tiers, checkpoints and default topic under `base_dir`."""
    return TwoTierIngest(
        topic=topic or FolderTopic(spark, f"{base_dir}/topic"),
        hot=hot_tier(spark, f"{base_dir}/hot"),
        cold=archive(spark, f"{base_dir}/archive"),
        hot_checkpoint=f"{base_dir}/checkpoints/hot",
        cold_checkpoint=f"{base_dir}/checkpoints/cold",
        classifier=classifier,
    )


def run_end_to_end(
    logs: str | DataFrame,
    ingest_job: TwoTierIngest,
    event_filter: EventFilter = DEFAULT_VIEW,
    size: int = SNAPSHOT_SIZE,
) -> Dashboard:
    """Publish logs from a path or table, drain the topic, and refresh the dashboard from the hot tier.

    Log timestamps have second precision, so ties are common. They are broken by severity and
    message so that the dashboard does not depend on file names.
    """
    if isinstance(logs, str):
        publish_log_path(logs, ingest_job.topic)
    else:
        publish_log_table(logs, ingest_job.topic)
    ingest_job.drain()
    return refresh_from_hot_tier(
        ingest_job.hot, event_filter, size, ties=("severity", "message")
    )
