"""Tests for line splitting, parsing and event IDs. Logs are synthetic, some deliberately corrupt."""

import gzip
import io
import os
from urllib.parse import unquote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logkiln.functions.times import utc
from logkiln.jobs.publishing import FILE_LINE_KEY, publish_log_path, publish_log_table
from logkiln.operators.codec import decode
from logkiln.operators.log_parsing import (
    parse_lines,
    split_lines,
    to_envelopes,
    with_event_time,
)
from logkiln.operators.log_quality import count_unparsed_by_cause
from logkiln.operators.log_structure import (
    get_failure_context,
    compute_transition_probabilities,
    merge_multiline_records,
)
from logkiln.schemas import LOG_FILE_SCHEMA
from logkiln.sources.log_files import read_log_lines, stream_log_lines
from logkiln.sources.streams import stream_writer
from logkiln.sources.topics import FolderTopic
from tests.builders import START, create_df, create_log_line_df, session_settings
from tests.compare import assert_same_rows, collect_records, rows

REGULAR_LINES = {
    "2024-03-01 08:00:00, Info      CBS    Package staged": (
        "INFO",
        "CBS",
        "Package staged",
    ),
    "2024-03-01 08:00:01, Error\tCSI\tFailed, retry 2 \t": (
        "ERROR",
        "CSI",
        "Failed, retry 2",
    ),
    "2024-03-01 08:00:02, Warn CBS low space": ("WARN", "CBS", "low space"),
    "2024-03-01 08:00:03, Info CBS": ("INFO", "CBS", ""),
    "2024-13-45 99:00:00, Info CBS bad date": ("INFO", "CBS", "bad date"),
    "2024-03-01 08:00:07, Info Café\N{NO-BREAK SPACE}ouvert": (
        "INFO",
        "Café",
        "ouvert",
    ),
    "2024-03-01 08:00:08, Info CBS one\ntwo": ("INFO", "CBS", "one"),
}
IRREGULAR_LINES = [
    "2024-03-01 08:00:04, Info auth-service login",
    " 2024-03-01 08:00:05, Info CBS indented",
    "2024-03-01 08:00:06.250, Info CBS millis",
    "2024-03-01 08:00:06,  Info CBS two spaces",
    "2024-03-01 08:00:06, Info",
    "    at frame 3",
    "",
]
BYTE_FRAGMENTS = [
    b"a",
    b"\n",
    b"\r",
    b"\x0b",
    b"\xff",
    b"\xc3",
    b"\xa9",
    b"\xe2\x80",
    b"\xed\xa0\x80",
]


def reference_lines(content: bytes) -> list[str]:
    reader = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8", errors="ignore")
    return [line.removesuffix("\n") for line in reader]


def test_parses_well_formed_lines(spark):
    parsed_df = parse_lines(create_log_line_df(spark, REGULAR_LINES))
    assert_same_rows(
        parsed_df.select(
            "raw_log", "timestamp", "event_type", "severity", "service_name", "message"
        ),
        [
            (line.strip(), line[:19], "WINDOWS_LOG", *fields)
            for line, fields in REGULAR_LINES.items()
        ],
    )


def test_unparsed_lines_are_retained_with_read_timestamp(spark):
    parsed_df = parse_lines(create_log_line_df(spark, IRREGULAR_LINES))
    fallback = ("2024-03-01T08:00:00.000000", "UNPARSED_LOG", "UNKNOWN", "unknown")
    assert_same_rows(
        parsed_df.select(
            "timestamp", "event_type", "severity", "service_name", "message"
        ),
        [(*fallback, line.strip()) for line in IRREGULAR_LINES],
    )


def test_long_line_is_not_truncated(spark):
    message = "x" + " " * 300_000 + "y" * 300_000
    parsed_df = parse_lines(
        create_log_line_df(spark, [f"2024-03-01 08:00:00, Info CBS {message} "])
    )
    assert parsed_df.first()["message"] == message


def test_converts_local_times_across_dst_transitions(spark):
    times = [
        "2024-03-10 01:59:59",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2023-02-29 00:00:00",
    ]
    lines_df = create_log_line_df(
        spark, [*(f"{time}, Info CBS x" for time in times), "unparsed"]
    )
    result_rows = rows(
        with_event_time(lines_df, "America/New_York")
        .orderBy("line_id")
        .select("event_time")
    )
    expected = [
        utc(2024, 3, 10, 6, 59, 59),
        utc(2024, 3, 10, 7, 30),
        utc(2024, 11, 3, 5, 30),
    ]
    assert [time for (time,) in result_rows] == [*expected, None, START]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join),
        min_size=40,
        max_size=40,
    )
)
def test_split_lines_matches_python_text_io(spark, contents):
    files_df = create_df(
        spark,
        [{"file_id": n, "content": c} for n, c in enumerate(contents)],
        LOG_FILE_SCHEMA,
    )
    expected = [
        (file_id, line_no, line)
        for file_id, content in enumerate(contents)
        for line_no, line in enumerate(reference_lines(content), start=1)
    ]
    assert_same_rows(
        split_lines(files_df).select("file_id", "line_no", "value"), expected
    )


def test_split_file_read_matches_whole_file_read(spark, tmp_path):
    line_endings = [b"\n", b"\r\n", b"\r", b"\xff\n\n"]
    body = b"".join(b"line %d%s" % (n, line_endings[n % 4]) for n in range(900))
    content = b"\xef\xbb\xbf" + body + b"end"
    (tmp_path / "old copy é.log").write_bytes(content)
    (tmp_path / "small.log").write_bytes(b"one\n")
    whole_file_rows = rows(read_log_lines(spark, str(tmp_path)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(
            read_log_lines(spark, str(tmp_path), whole_file_bytes=100), whole_file_rows
        )
    assert sorted(row[-1] for row in whole_file_rows) == sorted(
        [*reference_lines(content), "one"]
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10_000])
def test_batch_and_streaming_reads_match_reference_for_any_file_size(
    spark, tmp_path, whole_file_bytes
):
    bom = b"\xef\xbb\xbf"
    bodies = [
        b"a\r\xff\nb\n",
        b"a\n\xff",
        b"a\n\xff\n",
        b"a\r\r\nb\r",
        b"\n\n\n\n\r",
        b"abcd",
        b"",
    ]
    contents = {
        f"{n}.log": body for n, body in enumerate([*bodies, *(bom + b for b in bodies)])
    }
    contents |= {"app[1].log": b"globbed\n", "{a,b}*.log": b"globbed\n"}
    log_dir = tmp_path / "logs[0]"
    log_dir.mkdir()
    for name, content in contents.items():
        (log_dir / name).write_bytes(content)
    contents["a.log.gz"] = b"packed\r\n" * 50
    (log_dir / "a.log.gz").write_bytes(gzip.compress(bom + contents["a.log.gz"]))

    def to_line_tuples(records):
        return [
            (unquote(r["file_path"]).split("/")[-1], r["line_no"], r["value"])
            for r in records
        ]

    expected = [
        (name, line_no, line)
        for name, content in contents.items()
        for line_no, line in enumerate(reference_lines(content), start=1)
    ]
    lines_df = read_log_lines(spark, str(log_dir), whole_file_bytes)
    assert_same_rows(to_line_tuples(collect_records(lines_df)), expected)
    assert (
        read_log_lines(spark, str(log_dir / "app[1].log"), whole_file_bytes).count()
        == 1
    )

    streamed_rows = []
    writer = stream_writer(
        stream_log_lines(spark, str(log_dir)), str(tmp_path / "checkpoint"), None
    )
    writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_records(batch_df))
    ).start().awaitTermination()
    assert_same_rows(to_line_tuples(streamed_rows), expected)


def test_warns_about_hidden_files_skipped_by_spark(spark, tmp_path):
    (tmp_path / "host").mkdir()
    for name in ("a.log", "host/_setup.log", "_SUCCESS"):
        (tmp_path / name).write_text("line\n")
    with pytest.warns(UserWarning, match=r"1 hidden .*host/_setup.log"):
        assert read_log_lines(spark, str(tmp_path)).count() == 1


def test_event_ids_are_unique_per_line_and_stable_until_file_rotation(spark, tmp_path):
    for host in ("a", "b"):
        (tmp_path / host).mkdir()
        (tmp_path / host / "setup.log").write_text("same\nsame\n")

    def read_event_ids():
        envelopes_df = to_envelopes(
            read_log_lines(spark, str(tmp_path)).repartition(3), FILE_LINE_KEY
        )
        return {row["event_id"] for row in collect_records(envelopes_df)}

    initial_ids = read_event_ids()
    assert len(initial_ids) == 4 and all(
        event_id.startswith("unparsed_winlog_") for event_id in initial_ids
    )
    assert read_event_ids() == initial_ids
    os.utime(tmp_path / "a" / "setup.log", (0, 0))
    assert len(read_event_ids() & initial_ids) == 2


def test_publishing_converts_local_times(spark, tmp_path):
    (tmp_path / "a.log").write_text("2024-07-01 12:00:00, Info CBS noon in Berlin\n")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish_log_path(str(tmp_path / "a.log"), topic, "Europe/Berlin")
    assert rows(decode(topic.read()).select("timestamp")) == [(utc(2024, 7, 1, 10),)]


@pytest.mark.parametrize("spread", [False, True])
def test_publishes_large_and_small_files_from_table(spark, tmp_path, spread):
    contents = [b"small\n", b"large\n" * 3000]
    files = [
        {"file_id": n, "read_at": START, "content": c} for n, c in enumerate(contents)
    ]
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publish_log_table(create_df(spark, files, LOG_FILE_SCHEMA), topic, spread=spread)
    large_file_rows = [
        (f"unparsed_winlog_1_{line_no}", "large") for line_no in range(1, 3001)
    ]
    published_df = decode(topic.read()).select("event_id", "message")
    assert_same_rows(published_df, [("unparsed_winlog_0_1", "small"), *large_file_rows])


def test_publishing_raises_on_missing_log_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        publish_log_path(
            str(tmp_path / "nowhere"), FolderTopic(spark, str(tmp_path / "topic"))
        )


def test_multiline_records_merge_across_block_boundaries(spark):
    error_line = "2024-03-01 08:00:00, Error CBS broke"
    lines = [
        "orphan",
        "",
        "orphan",
        error_line,
        *["  at frame"] * 6,
        error_line,
        error_line,
        "",
    ]
    result_df = merge_multiline_records(create_log_line_df(spark, lines), block_lines=2)
    spans = [(0, 3, "UNKNOWN"), (3, 10, "ERROR"), (10, 11, "ERROR"), (11, 13, "ERROR")]
    assert_same_rows(
        result_df.select("line_id", "severity", "line_count", "full_text"),
        [
            (start + 1, severity, end - start, "\n".join(lines[start:end]))
            for start, end, severity in spans
        ],
    )


def test_file_without_parseable_lines_merges_into_one_record(spark):
    lines_df = spark.range(1, 100_001).selectExpr(
        "id AS line_id", "'a.log' AS file_path", "id AS line_no", "string(id) AS value"
    )
    result_df = merge_multiline_records(lines_df).select("line_count", "full_text")
    assert rows(result_df) == [(100_000, "\n".join(map(str, range(1, 100_001))))]


def test_context_lines_appear_once_with_distance_to_nearest_failure(spark):
    levels = ["Error", "Info", "Info", "critical", "Info", "Info", "Info", "Warning"]
    lines_df = create_log_line_df(
        spark, [f"2024-03-01 08:00:00, {level} CBS x" for level in levels]
    )
    context_df = get_failure_context(lines_df).select("line_no", "distance")
    assert_same_rows(context_df, [(1, 0), (2, 1), (3, 1), (4, 0), (5, 1), (6, 2)])


def test_every_unparsed_line_has_one_cause(spark):
    cases = [
        (" \t", "blank", 0),
        ("\ufeff2024-03-01 08:00:00, Error CBS x", "byte_order_mark", 1),
        (" 2024-03-01 08:00:00, Info CBS Error x", "indented_header", 0),
        ("2024-03-01 08:00:00.250, CRITICAL CBS x", "fractional_seconds", 1),
        ("2024-03-01 08:00:00, Error auth-service x", "source_not_a_word", 1),
        ("2024-03-01 08:0", "other_header", 0),
        ("    at frame 3", "no_header", 0),
    ]
    lines_df = create_log_line_df(
        spark, [*(text for text, *_ in cases), "2024-03-01 08:00:00, Error CBS x"]
    )
    expected = [
        (cause, 1, 1, failure_count, n)
        for n, (_, cause, failure_count) in enumerate(cases, start=1)
    ]
    assert_same_rows(count_unparsed_by_cause(lines_df), expected)


def test_transitions_skip_unparsed_lines_and_span_block_boundaries(spark):
    messages = [
        "open 1",
        "close",
        None,
        None,
        None,
        "open 22",
        "close",
        "open 3",
        "crash",
    ]
    lines = [
        f"2024-03-01 08:00:00, Info CBS {message}" if message else "noise"
        for message in messages
    ]
    assert_same_rows(
        compute_transition_probabilities(
            create_log_line_df(spark, lines), block_lines=2
        ),
        [
            (2, "open #", "close", 2, 2 / 3),
            (6, "close", "open #", 2, 1.0),
            (7, "open #", "close", 2, 2 / 3),
            (8, "close", "open #", 2, 1.0),
            (9, "open #", "crash", 1, 1 / 3),
        ],
    )
