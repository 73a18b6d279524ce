"""Tests for dashboard filters, snapshots, panels and search on a small set of events."""

import pytest

from logkiln.functions.times import utc
from logkiln.operators import dashboard, trends
from logkiln.operators.filters import DEFAULT_VIEW, MATCH_ALL, EventFilter
from logkiln.operators.health import summarize
from logkiln.operators.search import contains_query_words
from logkiln.sources.datasets import read_table
from tests.builders import at, make_event, create_df
from tests.compare import assert_same_rows, get_physical_plan, collect_records, rows


@pytest.fixture(scope="module")
def events(spark):
    spike_fields = {
        "event_type": "CPU_SPIKE",
        "service_name": "auth-service",
        "ai_category": "ANOMALY",
    }
    null_fields = dict.fromkeys(["event_type", "service_name", "severity", "message"])
    event_rows = [
        make_event("e1", at(0)),
        make_event(
            "e2",
            at(0.99),
            severity="ERROR",
            ai_category="ANOMALY",
            message="Commit FAILED!",
        ),
        make_event("e3", at(1), severity="CRITICAL", ai_category="CRITICAL_ANOMALY"),
        make_event("e4", at(4.2), severity="WARNING", **spike_fields),
        make_event("e5", at(4.2), severity="WARNING", message="failed_to commit"),
        make_event("e6", None, **null_fields),
    ]
    return create_df(spark, event_rows)


def ids(df):
    return [row["event_id"] for row in collect_records(df)]


@pytest.mark.parametrize(
    ("view", "expected"),
    [
        (MATCH_ALL, "e1 e2 e3 e4 e5 e6"),
        (DEFAULT_VIEW, "e2 e3 e5"),
        (EventFilter(severities=["WARNING", "error"]), "e4 e5"),
        (EventFilter(services=["auth-service"]), "e4"),
        (EventFilter(event_types=["WINDOWS_LOG"]), "e1 e2 e3 e5"),
        (EventFilter(since=at(1), until=at(4.2)), "e3"),
    ],
)
def test_filter_selects_matching_events(events, view, expected):
    assert sorted(ids(events.filter(view.condition()))) == expected.split()


def test_filter_rejects_string_instead_of_list():
    with pytest.raises(TypeError):
        EventFilter(severities="ERROR")


def test_latest_events_sort_descending_and_timeline_ascending(events):
    assert ids(dashboard.list_latest_events(events)) == [
        "e5",
        "e4",
        "e3",
        "e2",
        "e1",
        "e6",
    ]
    assert ids(dashboard.timeline(events, 3, MATCH_ALL)) == ["e3", "e4", "e5"]


@pytest.mark.parametrize("size", range(1, 8))
def test_returns_latest_events_for_any_limit(events, size):
    assert (
        ids(dashboard.list_latest_events(events, size))
        == ["e5", "e4", "e3", "e2", "e1", "e6"][:size]
    )


def test_refresh_computes_all_panels(events):
    expected_panels = {
        "summary": {"total": 6, "critical": 1, "error": 1, "anomaly": 3},
        "event_type": {"WINDOWS_LOG": 4, "CPU_SPIKE": 1},
        "severity": {"WARNING": 2, "CRITICAL": 1, "ERROR": 1, "INFO": 1},
        "minute": {
            f"2024-03-01 08:0{n}": count for n, count in enumerate([2, 1, 0, 0, 2])
        },
    }
    result = dashboard.refresh(events, MATCH_ALL)
    assert ids(result.events) == ["e6", "e1", "e2", "e3", "e4", "e5"]
    assert_same_rows(
        result.panels,
        [
            (panel, label, position, count)
            for panel, counts in expected_panels.items()
            for position, (label, count) in enumerate(counts.items(), start=1)
        ],
    )


def test_empty_snapshot_has_only_zero_summary_counts(events):
    labels = enumerate(["total", "critical", "error", "anomaly"], start=1)
    result = dashboard.refresh(events, EventFilter(services=["none"]))
    assert_same_rows(
        result.panels, [("summary", label, position, 0) for position, label in labels]
    )


def test_panels_scan_snapshot_once_for_counts_and_once_for_trend(events):
    assert (
        get_physical_plan(dashboard.refresh(events).panels).count(") Scan ExistingRDD")
        == 2
    )


def test_summary_counts_only_snapshot_events(events):
    assert rows(summarize(dashboard.refresh(events, size=2).events)) == [(2, 1, 0, 1)]


def test_batched_view_summaries_match_individual_summaries(spark, awkward_dir):
    hot_df = read_table(spark, awkward_dir, "hot_events")
    views_df = read_table(spark, awkward_dir, "dashboard_views")
    expected = [
        (
            view_id,
            *rows(
                summarize(
                    dashboard.scan_latest_events(hot_df, 7, EventFilter(*filter_args))
                )
            )[0],
        )
        for view_id, *filter_args in rows(views_df)
    ]
    result_df = dashboard.summarize_views(hot_df, views_df, size=7)
    assert_same_rows(result_df.drop("matching_events", "oldest_time"), expected)


def test_trend_fills_all_minutes_back_to_outlier_timestamp(spark):
    outlier_time = utc(2022, 1, 1, 0, 1)
    counts_df = trends.per_minute(
        create_df(spark, [make_event(None, outlier_time), make_event()])
    )
    totals_df = trends.fill_minutes(counts_df).selectExpr(
        "count(*)", "max(position)", "sum(event_count)"
    )
    minutes = (at(0) - outlier_time).total_seconds() // 60 + 1
    assert rows(totals_df) == [(minutes, minutes, 1)]


@pytest.mark.parametrize(
    ("query", "expected"), [("failed, COMMIT", "e2 e5"), ("fail", ""), ("?", "")]
)
def test_search_matches_whole_words(events, query, expected):
    assert sorted(ids(events.filter(contains_query_words(query)))) == expected.split()
