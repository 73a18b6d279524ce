"""Tests for the storage layer and its maintenance jobs."""

from datetime import timedelta
from itertools import count

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from logkiln.jobs import maintenance
from logkiln.jobs.screening import quarantine, screen, screened_messages
from logkiln.operators.filters import EventFilter
from logkiln.plans import ingestion, storage
from logkiln.plans.storage import compact_archive
from logkiln.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from logkiln.sources import parquet_table
from logkiln.sources.filesystem import Location
from logkiln.sources.live_table import LiveTable, upsert_by_key
from logkiln.sources.tiers import archive, hot_tier
from logkiln.streaming.control import await_all
from tests.builders import (
    FileStreamSource,
    at,
    build_message_rows,
    make_event,
    remove_last_commit,
    create_df,
    create_message_df,
    write_data_folder,
)
from tests.compare import (
    assert_same_rows,
    create_duckdb_connection,
    collect_records,
    rows,
    run_sql,
)

VALID_PARTITION_VALUES = [
    "007",
    "edge/cache v2",
    "Répertoire",
    "{a,b}*%20?#",
    " x ",
    "a=b:c'\\",
    "..",
    "y" * 200,
]
INVALID_PARTITION_VALUES = [
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "nul\0",
    "/" * 100,
    "*" * 100,
    "z" * 300,
]
DAY_IN_MINUTES = 24 * 60


def ids(table):
    """Return the table's sorted event IDs, asserting that logkiln, plain Spark and DuckDB all agree."""
    path = str(table.root).removeprefix("file:")
    ids_df = table.read().select("event_id")
    assert_same_rows(
        table.spark.read.schema(EVENT_SCHEMA).parquet(path).select("event_id"), ids_df
    )
    assert_same_rows(
        duckdb.sql(f"SELECT event_id FROM '{path}/**/*.parquet'").fetchall(), ids_df
    )
    return sorted(event_id for (event_id,) in rows(ids_df))


def count_active_files(table):
    return maintenance.file_inventory(table).count()


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


def fail_after_moves(patcher, max_moves):
    """Patch ``Location.move`` to raise ``OSError`` on every call after the first ``max_moves``."""
    original_move, attempts = Location.move, count()

    def failing_move(source, target):
        if next(attempts) >= max_moves:
            raise OSError("stopped")
        original_move(source, target)

    patcher.setattr(Location, "move", failing_move)


@pytest.fixture
def hot(spark, tmp_path):
    return hot_tier(spark, str(tmp_path / "hot tier"))


@pytest.fixture
def cold(spark, tmp_path):
    return archive(spark, str(tmp_path / "archive"))


def test_service_names_round_trip_through_load_and_compaction(spark, cold):
    events = create_df(
        spark,
        [
            make_event(service_name=name)
            for name in [*VALID_PARTITION_VALUES, *INVALID_PARTITION_VALUES, None]
        ],
    )
    cold.load(events)
    cold.load(events)
    maintenance.compact(cold)
    assert_same_rows(cold.read(exact=True), events.union(events))
    names = {name for (name,) in rows(cold.read().select("service_name"))}
    assert names == {*VALID_PARTITION_VALUES, *INVALID_PARTITION_VALUES, None} - {""}
    assert count_active_files(cold) == len(VALID_PARTITION_VALUES) + 1


def test_archive_queries_preserve_long_partition_values(spark, tmp_path):
    names = ["ж" * 50, "z" * 300]
    data_dir = write_data_folder(
        tmp_path,
        cold_events=[
            make_event(name, service_name=name, event_type=name) for name in names
        ],
        topic_messages=build_message_rows(
            {"service_name": name, "event_type": name} for name in names
        ),
    )
    results = [
        ingestion.stream_two_tiers(spark, data_dir).filter("tier = 'cold'"),
        storage.dedupe_archive(spark, data_dir),
        storage.archive_backfill(spark, data_dir),
        storage.compact_archive(spark, data_dir),
        storage.archive_scan(
            spark, data_dir, EventFilter(services=names, event_types=names)
        ),
    ]
    for result_df in results:
        assert_same_rows(
            result_df.select("service_name", "event_type"), [(n, n) for n in names]
        )


@pytest.mark.parametrize(
    ("wanted", "folder"), [("CBS", "=CBS/"), ("z" * 300, "name=__HIVE")]
)
def test_scan_prunes_partitions_by_service(spark, tmp_path, wanted, folder):
    cold = archive(spark, str(tmp_path))
    cold.load(
        create_df(
            spark,
            [make_event(service_name=name) for name in ("CBS", "z" * 300, None, "CSI")],
        )
    )
    for file in list_data_files(tmp_path):
        if folder not in str(file):
            # Deliberately corrupt the file so that reading it fails the test.
            file.write_bytes(b"no longer Parquet")
    event_filter = EventFilter(services=[wanted])
    assert rows(
        event_filter.apply(cold.read(among=event_filter.choices)).select("service_name")
    ) == [(wanted,)]


def test_archive_uses_hive_partitioned_parquet_layout(spark, tmp_path, cold):
    cold.load(create_df(spark, [make_event()]))
    archive(spark, str(tmp_path / "dated"), by_date=True).load(
        create_df(spark, [make_event()])
    )
    assert {
        str(file.parent.relative_to(tmp_path)) for file in list_data_files(tmp_path)
    } == {
        "archive/service_name=CBS/event_type=WINDOWS_LOG",
        "dated/event_date=2024-03-01/service_name=CBS/event_type=WINDOWS_LOG",
    }


def test_compaction_interleaves_with_streaming_and_batch_writes(spark, tmp_path, cold):
    source = FileStreamSource(spark, tmp_path / "feed", EVENT_SCHEMA)

    def stream_events(*event_ids):
        source.deliver(
            *(
                [make_event(event_id, service_name=VALID_PARTITION_VALUES[1])]
                for event_id in event_ids
            )
        )
        await_all(cold.append_stream(source.stream(), str(tmp_path / "checkpoint")))

    stream_events("a", "b")
    cold.load(
        create_df(spark, [make_event("c", service_name=VALID_PARTITION_VALUES[1])])
    )
    remove_last_commit(tmp_path / "checkpoint")
    maintenance.compact(cold)
    stream_events("d")
    assert ids(cold) == list("abcd") and count_active_files(cold) == 2
    maintenance.compact(cold)
    assert ids(cold) == list("abcd") and count_active_files(cold) == 1
    assert len(list_data_files(tmp_path / "archive")) == 1


def test_table_with_file_sink_log_rejects_other_writers(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "feed", EVENT_SCHEMA)
    path = str(tmp_path / "table")
    source.deliver([make_event()])
    table = parquet_table.ParquetTable(spark, path, EVENT_SCHEMA)
    await_all(table.append_stream(source.stream(), str(tmp_path / "checkpoint")))
    with pytest.raises(ValueError, match="written by a stream"):
        table.load(create_df(spark, [make_event()]))
    with pytest.raises(ValueError, match="not plain Parquet"):
        archive(spark, path).load(create_df(spark, [make_event()]))


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_stream_recovers_from_failed_file_move(spark, tmp_path, monkeypatch, moves):
    source = FileStreamSource(spark, tmp_path / "feed", EVENT_SCHEMA)
    source.deliver([make_event(name, service_name=name) for name in "abc"])

    def run_stream():
        table = archive(spark, str(tmp_path / "archive"))
        await_all(table.append_stream(source.stream(), str(tmp_path / "checkpoint")))
        return table

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_after_moves(patcher, moves)
        run_stream()
    assert ids(run_stream()) == list("abc")


@pytest.mark.parametrize("moves", [0, 1, 2, 4, 6])
def test_compaction_recovers_from_failed_file_move(
    spark, tmp_path, cold, monkeypatch, moves
):
    for event_ids in ("ab", "cd"):
        cold.load(
            create_df(
                spark,
                [
                    make_event(event_id, service_name=service)
                    for event_id, service in zip(event_ids, VALID_PARTITION_VALUES[2:])
                ],
            )
        )
    monkeypatch.setattr(parquet_table, "FILES_PER_STEP", 1)
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        fail_after_moves(patcher, moves)
        maintenance.compact(archive(spark, str(cold.root)))
    maintenance.compact(archive(spark, str(cold.root)))
    assert ids(cold) == list("abcd") and len(list_data_files(tmp_path / "archive")) == 2


def test_append_stream_rejects_different_checkpoint(spark, tmp_path, hot):
    source = FileStreamSource(spark, tmp_path / "feed", EVENT_SCHEMA)
    source.deliver([make_event()])
    await_all(hot.append_stream(source.stream(), str(tmp_path / "checkpoint")))
    with pytest.raises(ValueError, match="another checkpoint"):
        hot.append_stream(source.stream(), str(tmp_path / "mistyped"))


def test_superseded_files_from_previous_run_are_retained_outside_tier(
    spark, tmp_path, cold
):
    for event_id in "ab":
        cold.load(
            create_df(
                spark, [make_event(event_id, service_name=VALID_PARTITION_VALUES[1])]
            )
        )
    original_contents = {file.read_bytes() for file in list_data_files(tmp_path)}
    maintenance.compact(archive(spark, str(cold.root)))
    superseded_files = list_data_files(tmp_path / "archive.upkeep" / "superseded")
    assert {file.read_bytes() for file in superseded_files} == original_contents
    for file in superseded_files:
        # Deliberately corrupt the file so that reading it fails the test.
        file.write_bytes(b"no longer Parquet")
    assert ids(cold) == ["a", "b"]


def test_rewrite_with_row_count_mismatch_leaves_table_unchanged(spark, tmp_path, cold):
    cold.load(create_df(spark, [make_event("a"), make_event("b")]))
    files_before = list_data_files(tmp_path)
    with pytest.raises(RuntimeError, match="1 rows instead of 2"):
        cold.rewrite(
            maintenance.file_inventory(cold), lambda df: df.filter("event_id = 'a'")
        )
    assert ids(cold) == ["a", "b"] and list_data_files(tmp_path) == files_before


def test_compaction_respects_target_size_and_skips_large_files(spark, tmp_path, cold):
    for event_id in "abcdef":
        cold.load(create_df(spark, [make_event(event_id)]))
    files_before = list_data_files(tmp_path)
    max_file_bytes = max(
        row["file_bytes"] for row in collect_records(maintenance.file_inventory(cold))
    )
    maintenance.compact(cold, target_bytes=max_file_bytes)
    assert list_data_files(tmp_path) == files_before
    maintenance.compact(cold, target_bytes=3 * max_file_bytes)
    assert ids(cold) == list("abcdef") and len(list_data_files(tmp_path)) == 2


def test_erasure_purges_user_rows_and_rewrites_only_affected_files(
    spark, tmp_path, cold
):
    user_by_event = {"a": "u1", "b": "u10", "c": "U1", "d": None, "e": ""}
    events = [
        make_event(event_id, user_id=user_id)
        for event_id, user_id in user_by_event.items()
    ]
    cold.load(
        create_df(
            spark,
            [*events, make_event("a"), make_event("f", user_id="u1", service_name="")],
        )
    )
    cold.load(create_df(spark, [make_event("g", service_name="CSI")]))
    unaffected_files = list_data_files(tmp_path / "archive" / "service_name=CSI")
    report_df = maintenance.erase_users(cold, ["u1", "u1", "it's nobody"]).drop(
        "event_type"
    )
    assert_same_rows(
        report_df, [("CBS", 6, 1, 5, 3), (None, 1, 1, 0, 0), ("CSI", 1, 0, 1, 0)]
    )
    assert ids(cold) == list("abcdeg") and unaffected_files < list_data_files(tmp_path)
    assert not duckdb.sql(
        f"FROM '{tmp_path}/**/*.parquet' WHERE user_id = 'u1'"
    ).fetchall()
    assert maintenance.erase_users(cold, ["u1"]).filter("rows_erased > 0").isEmpty()


def test_compaction_does_not_open_large_files(spark, tmp_path, cold):
    cold.load(create_df(spark, [make_event("large")]))
    for file in list_data_files(tmp_path):
        # Deliberately corrupt the file so that reading it fails the test.
        file.write_bytes(b"x" * 100_000)
    for event_id in "ab":
        cold.load(create_df(spark, [make_event(event_id)]))
    assert maintenance.compact(cold, target_bytes=100_000).count() == 2
    assert rows(maintenance.find_small_files(cold, 100_000).select("rows")) == [(2,)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    reference_sql = """
        SELECT nullif(service_name, ''), nullif(event_type, ''), count(*),
          count(DISTINCT event_id), min(timestamp), max(timestamp), 1
        FROM cold_events GROUP BY 1, 2"""
    report = compact_archive(spark, data_dir).toArrow()
    assert_same_rows(
        report.drop_columns("files_before"),
        run_sql(create_duckdb_connection(data_dir), reference_sql),
    )
    assert max(report["files_before"].to_pylist()) == 4


def test_screening_parses_valid_messages_and_quarantines_malformed_payloads(
    spark, tmp_path
):
    payloads = [{"event_id": "a", "timestamp": "2024-03-01 08:00:00"}, "{cut"]
    screened_messages(spark, str(tmp_path)).load(
        screen(create_message_df(spark, payloads))
    )
    expected = {
        "accepted": (1, "ok", "a", at(0), None),
        "quarantined": (2, "malformed", None, None, b"{cut"),
    }
    for outcome, row in expected.items():
        partition_df = spark.read.parquet(f"{tmp_path}/outcome={outcome}")
        result_df = partition_df.select(
            "topic_offset", "status", "event_id", "timestamp", "value"
        )
        assert rows(result_df) == [row]


def test_backfill_is_idempotent(spark, tmp_path, cold):
    cold.load(create_df(spark, [make_event("old")]))
    payloads = [
        {"event_id": "old"},
        *({"event_id": "new", "message": m} for m in "ba"),
        "{cut",
        None,
    ]
    quarantine_table = quarantine(spark, str(tmp_path / "quarantine"))
    for expected in ([("new", "b")], []):
        inserted_df = maintenance.backfill(
            create_message_df(spark, payloads), cold, quarantine_table
        )
        assert rows(inserted_df.select("event_id", "message")) == expected
        assert ids(cold) == ["new", "old"]
        assert_same_rows(
            quarantine_table.read().select("record_id", "value"),
            [(4, b"{cut"), (5, None)],
        )


def test_repair_is_idempotent(spark, hot, cold):
    hot.load(
        create_df(
            spark,
            [
                make_event("both"),
                make_event("h"),
                make_event("h"),
                make_event("h", severity="ERROR"),
            ],
        )
    )
    cold.load(
        create_df(
            spark,
            [
                make_event("both"),
                make_event("c"),
                make_event("expired", processing_time=at(-1)),
            ],
        )
    )
    assert maintenance.repair(hot, cold, hot_since=at(0)).count() == 3
    assert maintenance.repair(hot, cold, hot_since=at(0)).count() == 0
    assert ids(hot) == ["both", "c", "h", "h", "h"]
    assert ids(cold) == ["both", "c", "expired", "h", "h"]


def test_repair_skips_expired_and_in_flight_events(spark, hot, cold):
    def create_events_df(**minute_offsets):
        return create_df(
            spark,
            [
                make_event(event_id, processing_time=at(m))
                for event_id, m in minute_offsets.items()
            ],
        )

    hot.load(create_events_df(both=0, only_hot=1, hot_ahead=10))
    cold.load(create_events_df(expired=-1, both=0, only_cold=1, cold_ahead=10))
    copied_df = maintenance.repair(hot, cold, until=at(10)).select("target", "event_id")
    assert_same_rows(copied_df, [("hot", "only_cold"), ("cold", "only_hot")])


def test_expiry_is_safe_to_rerun_after_partial_failure(spark, hot, cold, monkeypatch):
    minute_offsets = {
        "archived": -1,
        "lost": -2 * DAY_IN_MINUTES,
        "edge": 0,
        "newest": DAY_IN_MINUTES,
    }
    events = [
        make_event(event_id, processing_time=at(minute_offsets[event_id]))
        for event_id in [*minute_offsets, "lost"]
    ]
    hot.load(create_df(spark, events))
    cold.load(create_df(spark, [make_event("archived")]))

    def failing_rewrite(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(hot, "rewrite", failing_rewrite)
        maintenance.expire(hot, cold, timedelta(days=1))
    assert_same_rows(hot.read().select(*EVENT_COLUMNS), create_df(spark, events))

    for _ in range(2):
        maintenance.expire(hot, cold, timedelta(days=1))
        assert ids(hot) == ["edge", "newest"]
        assert ids(cold) == ["archived", "lost", "lost"]


def create_live_table(spark, path, **options):
    return LiveTable(
        spark, str(path), "key bigint, seen int", upsert_by_key("key"), **options
    )


def create_changes_df(spark, batch_id):
    return spark.range(batch_id, batch_id + 2, numPartitions=1).select(
        F.nullif("id", F.lit(1)).alias("key"), F.lit(batch_id).alias("seen")
    )


def test_live_table_respects_max_parts_and_ignores_replayed_batches(spark, tmp_path):
    table = create_live_table(spark, tmp_path, max_parts=3, grace_seconds=0)
    for batch_id in range(10):
        table.update(create_changes_df(spark, batch_id), batch_id)
        table.update(create_changes_df(spark, 100), batch_id)
        part_dirs = [entry for entry in tmp_path.iterdir() if entry.is_dir()]
        assert len(list(tmp_path.glob("*.done"))) == len(part_dirs) <= 3
    assert_same_rows(
        table.read(), [(None if k == 1 else k, min(k, 9)) for k in range(11)]
    )
    with pytest.raises(ValueError, match="ahead of the checkpoint"):
        table.update(create_changes_df(spark, 0), 0)


def test_live_table_ignores_uncommitted_parts_and_retains_previous_run_files(
    spark, tmp_path
):
    create_live_table(spark, tmp_path).update(create_changes_df(spark, 2), 0)
    create_changes_df(spark, 50).write.parquet(str(tmp_path / "batches_1_1_crashed"))
    paths_before = set(tmp_path.iterdir())
    restarted_table = create_live_table(spark, tmp_path, max_parts=1, grace_seconds=0)
    restarted_table.update(create_changes_df(spark, 3), 1)
    assert_same_rows(restarted_table.read(), [(2, 2), (3, 3), (4, 3)])
    assert paths_before < set(tmp_path.iterdir())
