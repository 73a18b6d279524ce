"""CLI tests covering log ingestion through archive maintenance, using synthetic log lines."""

from pathlib import Path

import pytest

from logkiln.cli import main
from logkiln.plans.catalog import all_queries
from logkiln.sources.tiers import archive, hot_tier
from logkiln.sources.topics import FolderTopic
from logkiln.streaming.dashboard import LiveDashboard
from logkiln.streaming.notices import open_alert_destinations, open_search_notices
from tests.builders import make_event, create_df

SAMPLE_LOG = """\
2024-03-01 08:00:00, Info CBS Package staged
2024-03-01 08:00:30, Warning CSI Commit failed
    at frame 3
2024-03-01 08:02:00, Critical CBS Store damaged
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with `@` expanded to `tmp_path` and return stdout with spaces removed."""
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text(SAMPLE_LOG)

    def run_command(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_run_executes_pipeline_end_to_end(run):
    output = run("run --logs @logs --output @system")
    assert "|summary|total|1|2|" in output and "|summary|anomaly|4|2|" in output
    assert "|minute|2024-03-0108:01|2|0|" in output


def test_pipeline_stages_run_as_separate_commands(spark, tmp_path, run):
    run("publish --logs @logs --topic @topic")
    run(
        "ingest --topic @topic --hot @hot --archive @archive --checkpoint @ingest --drain"
    )
    assert "|summary|total|1|4|" in run(
        "dashboard --hot @hot --severities --event-types"
    )
    search_output = run("search --hot @hot --words DAMAGED")
    assert "Storedamaged" in search_output and "Commitfailed" not in search_output

    (tmp_path / "b.log").write_text(SAMPLE_LOG)
    run("publish --logs @b.log --topic @topic")
    assert "|4|1|0|2|" in run(
        "backfill --topic @topic --archive @archive --quarantine @aside"
    )
    assert "|hot|4|" in run("repair --hot @hot --archive @archive")
    assert "6filesbefore,3after" in run("compact --archive @archive")
    run("expire --hot @hot --archive @archive --retention-days 0")
    assert hot_tier(spark, f"{tmp_path}/hot").read().count() == 4
    assert archive(spark, f"{tmp_path}/archive").read().count() == 8

    run("republish --archive @archive --topic @replay --services CSI")
    assert FolderTopic(spark, f"{tmp_path}/replay").read().count() == 2


def test_streams_from_watched_directory(spark, tmp_path, run):
    for name in ("b.log", "c.log"):
        (tmp_path / "logs" / name).write_text(SAMPLE_LOG)
        run("watch --logs @logs --topic @topic --checkpoint @watch --drain")
    run("route-alerts --topic @topic --output @alerts --checkpoint @routing --drain")
    run(
        "live-dashboard --topic @topic --output @live --checkpoint @refreshing --size 5 --drain"
    )
    assert open_alert_destinations(spark, f"{tmp_path}/alerts").read().count() == 6
    assert LiveDashboard(spark, f"{tmp_path}/live").read().events.count() == 5
    assert "|summary|total|1|5|" in run("show --what panels --table @live")


def test_commands_deduplicate_logs_published_twice(spark, tmp_path, run):
    for _ in range(2):
        run("publish --logs @logs --topic @topic")
    run(
        "ingest --topic @topic --hot @hot --archive @archive --checkpoint @ingest --drain"
    )
    assert "|8|4|" in run("dedupe --archive @archive --output @unique")
    assert "|NORMAL|NORMAL|2|" in run("rescore --archive @unique --output @rescored")
    assert run("history --archive @rescored --services CSI").count("Commitfailed") == 1
    with pytest.raises(FileExistsError):
        run("rescore --archive @unique --output @archive")

    run("drop-retries --topic @topic --output @firsts --checkpoint @dropping --drain")
    run("upsert --topic @topic --output @keyed --checkpoint @upserting --drain")
    assert run("show --what first-deliveries --table @firsts").count("winlog_") == 4
    assert run("show --what upserts --table @keyed").count("winlog_") == 4
    assert "|summary|total|1|2|" in run("dashboard --hot @keyed")
    assert "Storedamaged" in run("search --hot @keyed --words damaged")
    assert "|4|0|0|" in run("expire --hot @keyed --archive @archive")


def test_erase_reports_location_of_superseded_files(spark, tmp_path, run):
    events_df = create_df(spark, [make_event(user_id="u1"), make_event(user_id="u2")])
    hot_tier(spark, f"{tmp_path}/hot").load(events_df)
    archive(spark, f"{tmp_path}/archive").load(events_df)
    output = run("erase --hot @hot --archive @archive --users u1")
    assert (
        output.count("|CBS|WINDOWS_LOG|2|1|1|1|")
        == output.count(".upkeep/superseded")
        == 2
    )


def test_topic_monitoring_and_validation_commands(spark, tmp_path, run, awkward_dir):
    run("publish --logs @logs --topic @topic")
    run(
        "monitor --kind status --topic @topic --output @board --checkpoint @counting --drain"
    )
    assert "|CBS|2|1|0|1|" in run("show --what status --table @board")

    searches_option = f"--searches {awkward_dir}/saved_searches.parquet"
    run(
        f"watch-searches --topic @topic {searches_option} --output @hits --checkpoint @watching --drain"
    )
    assert open_search_notices(spark, f"{tmp_path}/hits").read().count() == 1

    messages_path = f"{awkward_dir}/topic_messages.parquet"
    for _ in range(2):
        run(
            f"validate --topic {messages_path} --output @screened --checkpoint @screening --drain"
        )
    validated_df = spark.read.parquet(f"{tmp_path}/screened")
    assert (
        validated_df.count() == 300
        and not validated_df.filter("status = 'malformed'").isEmpty()
    )


def test_streaming_ingest_resumes_after_superseded_files_are_deleted(
    spark, tmp_path, run
):
    ingest_command = "ingest --topic @topic --hot @hot --archive @none --checkpoint @c --tiers hot --drain"
    for _ in range(2):
        run("publish --logs @logs --topic @topic")
        run(ingest_command)
    assert "2filesbefore,1after" in run("compact-hot --hot @hot")
    superseded_dir, size_bytes = run("superseded --table @hot").split()
    superseded_files = list(
        Path(superseded_dir.removeprefix("file:")).rglob("*.parquet")
    )
    assert sum(path.stat().st_size for path in superseded_files) == int(size_bytes)
    for path in superseded_files:
        path.unlink()
    run("publish --logs @logs --topic @topic")
    run(ingest_command)
    assert (
        len(superseded_files) == 2
        and hot_tier(spark, f"{tmp_path}/hot").read().count() == 12
    )


def test_dashboard_raises_on_missing_tier_path(run):
    with pytest.raises(FileNotFoundError):
        run("dashboard --hot @typo")


def test_lists_and_runs_catalog_queries(spark, tmp_path, run, awkward_dir):
    assert len(run("list").splitlines()) == len(all_queries())
    run(f"query --name health_summary --data {awkward_dir} --save @result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_query_applies_parameters_and_rejects_unknown_names(run, awkward_dir):
    trend_command = f"query --name service_trend_dense --data {awkward_dir} --set"
    output = run(f"{trend_command} since=2024-03-01 until=2024-03-01T02:00+01:00")
    assert output.count("|CBS|") == 1
    with pytest.raises(ValueError, match="'since', 'until'"):
        run(f"{trend_command} typo=1")
