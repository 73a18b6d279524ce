"""Boundary tests with hand-computed results on both sides of each query threshold."""

import math

import pytest

from logkiln.functions.times import utc
from logkiln.plans.catalog import all_queries
from tests.builders import (
    START,
    at,
    build_message_rows,
    make_event,
    build_log_line_rows,
    write_data_folder,
)
from tests.compare import assert_same_rows

HOUR_US = 3_600 * 10**6
DAY_IN_MINUTES = 24 * 60


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *parameters, **tables):
        return all_queries()[name](
            spark, write_data_folder(tmp_path, **tables), *parameters
        )

    return run_query


def labels(*entries):
    return [
        {
            "label_id": label_id,
            "event_id": event_id,
            "label": label,
            "labelled_at": time,
        }
        for label_id, (event_id, label, time) in enumerate(entries)
    ]


def test_alert_reasons_and_previews(run):
    events = [
        make_event("a", severity=None, ai_category="ANOMALY", message="🙂" * 81),
        *[make_event("c", severity="CRITICAL", message=None)] * 2,
        make_event(
            "b", severity="CRITICAL", ai_category="CRITICAL_ANOMALY", message=" x "
        ),
        make_event("no", severity="critical", ai_category="anomaly"),
    ]
    result_df = run("alert_feed", hot_events=events).select("reason", "preview")
    assert_same_rows(
        result_df, [("anomaly", "🙂" * 80), *[("critical", None)] * 2, ("both", " x ")]
    )


def test_alert_readings_use_inclusive_fifteen_minute_lookback(run):
    events = [
        make_event(
            "alert", severity="CRITICAL", cpu_usage=math.nan, network_latency_ms=5
        ),
        make_event(timestamp=at(-15), cpu_usage=40.0),
        make_event(timestamp=at(-15, -1), memory_usage_mb=1),
        make_event(timestamp=at(0, 1), disk_io_rate=2.0),
        make_event(network_latency_ms=9),
        make_event("nameless", severity="CRITICAL", service_name=None, cpu_usage=7.0),
    ]
    result_df = run("alert_last_readings", hot_events=events)
    expected = [("alert", 40.0, None, None, 9), ("nameless", None, None, None, None)]
    assert_same_rows(result_df.drop("timestamp", "service_name", "severity"), expected)


def test_silent_services_reports_gaps_over_one_hour(run):
    times = {
        "a": [at(0), at(60), at(120, 1)],
        "b": [at(60)],
        "c": [at(60, 1)],
        None: [at(999)],
    }
    events = [
        make_event(timestamp=time, service_name=service)
        for service in times
        for time in times[service]
    ]
    expected = [
        ("a", at(60), at(120, 1), 3600, False),
        ("b", at(60), at(120, 1), 3600, True),
    ]
    assert_same_rows(run("silent_services", hot_events=events), expected)


def test_outage_precursors_use_ten_minute_lookback(run):
    times = {
        "SERVICE_UNAVAILABLE": [at(0), at(0)],
        "CPU_SPIKE": [at(-10), at(-10), at(-10, -1)],
        "MEMORY_LEAK": [at(0, -1)],
        "DISK_OVERLOAD": [at(0)],
    }
    events = [
        make_event(timestamp=time, event_type=event_type)
        for event_type in times
        for time in times[event_type]
    ]
    result_df = run("outage_precursors", cold_events=events)
    assert_same_rows(result_df, [("CBS", at(0), 2, 2, 1, 0, 0, at(0, -1))])


def test_spike_requires_three_errors_and_over_ten_times_the_mean(run):
    counts = {0: 17, 60: 3, 61: 15, 120: 3, 999: 2}
    events = [
        make_event(timestamp=at(m), severity="ERROR")
        for m in counts
        for _ in range(counts[m])
    ]
    result_df = run("error_spikes", cold_events=events).select(
        "minute", "prior_count", "spike"
    )
    expected = {
        0: (0, True),
        60: (17, True),
        61: (3, True),
        120: (18, False),
        999: (0, False),
    }
    assert_same_rows(
        result_df, [(at(minute), *rest) for minute, rest in expected.items()]
    )


def test_outlier_requires_absolute_robust_z_score_above_threshold(run):
    readings = {
        "spread": [44.8, 49, 49, 50, 50, 50, 51, 51, 55.1, math.inf],
        "flat": [1, 1, 1, 99],
    }
    events = [
        make_event(service_name=service, cpu_usage=x)
        for service in readings
        for x in readings[service]
    ]
    result_df = run("metric_outliers", cold_events=events).select(
        "reading", "median", "robust_z"
    )
    assert_same_rows(result_df, [(44.8, 50.0, 0.6745 * -5.2)])


def test_reconcile_tiers_reports_each_mismatch_type(run):
    midnight = at(-8 * 60)
    before_midnight = at(-8 * 60, -1)
    shared = [
        make_event("same", cpu_usage=math.nan),
        make_event("twice"),
        make_event("edited"),
    ]
    hot = [
        *shared,
        make_event("twice"),
        make_event("edited", message=""),
        make_event("h"),
        make_event(None),
    ]
    cold = [
        row | {"ai_score": 0.9, "processing_time": midnight}
        for row in [*shared, make_event("c")]
    ]
    cold += [make_event("h", processing_time=before_midnight)]
    assert_same_rows(
        run("reconcile_tiers", hot_events=hot, cold_events=cold),
        [
            ("h", "hot_only", 1, 0),
            ("c", "cold_only", 0, 1),
            ("edited", "content_differs", 2, 1),
            ("twice", "count_differs", 2, 1),
        ],
    )


def test_lateness_thresholds_are_exclusive(run):
    times = [at(0), at(0), at(-1), at(-1, -1), at(-10), at(-60), at(-60, -1)]
    messages = build_message_rows(
        [*({"timestamp": time.isoformat()} for time in times), "{cut"]
    )
    result_df = run("late_message_audit", topic_messages=messages)
    assert_same_rows(result_df, [(0, 8, 7, 5, 4, 2, 1, HOUR_US + 1)])


def test_evaluation_compares_latest_label_with_latest_prediction_and_max_score(run):
    events = [
        make_event("a", ai_score=0.3),
        make_event("a", ai_category="ANOMALY", processing_time=at(1)),
        make_event("b", ai_score=0.2),
        make_event("c", ai_score=0.25),
        make_event("undecided"),
    ]
    label_rows = labels(
        *[("a", label, START) for label in ("NORMAL", "ANOMALY", None)],
        *[("b", "ANOMALY", at(1)), ("b", "NORMAL", START), ("c", "NORMAL", START)],
        *[("undecided", None, START), ("lost", "ANOMALY", START)],
    )
    assert_same_rows(
        run("classifier_confusion", cold_events=events, event_labels=label_rows),
        [
            ("ANOMALY", "ANOMALY", 1, 0.5, 1.0),
            ("ANOMALY", "NORMAL", 1, 0.5, 0.5),
            ("NORMAL", "NORMAL", 1, 1.0, 0.5),
        ],
    )
    sweep_df = run("score_threshold_sweep", cold_events=events, event_labels=label_rows)
    assert_same_rows(
        sweep_df.filter("threshold_percent IN (20, 30, 35)"),
        [(20, 2, 1, 0, 2 / 3, 1.0), (30, 1, 0, 1, 1.0, 0.5), (35, 0, 0, 2, None, 0.0)],
    )


def test_clock_jump_requires_backward_step_over_one_minute(run):
    times = ["08:05:00", "08:04:00", "99:00:00", "08:02:59", "09:00:00"]
    lines = build_log_line_rows(f"2024-03-01 {time}, Info CBS x" for time in times)
    assert_same_rows(
        run("log_clock_jumps", log_lines=lines)["line_no", "seconds_back"], [(4, 61)]
    )


def test_only_words_overrepresented_in_errors_are_significant(run):
    events = [make_event(severity="ERROR", message="disk failed")] * 2 + [
        make_event(message="disk ok")
    ] * 2
    result_df = run("significant_error_words", cold_events=events).select(
        "word", "chi_square"
    )
    assert_same_rows(result_df, [("failed", 4.0)])


def test_error_propagation_requires_positive_lag_up_to_five_minutes(run):
    downstream_times = {
        "quick": at(1),
        "edge": at(5),
        "late": at(5, 1),
        "tied": at(0),
        "": at(1),
    }
    events = [
        make_event(timestamp=time, service_name=service, user_id=user, severity="ERROR")
        for user, downstream_time in downstream_times.items()
        for service, time in (("a", at(0)), ("b", downstream_time))
    ]
    assert_same_rows(
        run("error_propagation_paths", cold_events=events), [("a", "b", 2, 2, 180.0)]
    )


def test_turnaround_counts_reviews_within_one_day_after_alert(run):
    label_rows = labels(
        ("at once", "NORMAL", at(0)),
        ("just in time", "ANOMALY", at(DAY_IN_MINUTES)),
        ("late", "ANOMALY", at(DAY_IN_MINUTES, 1)),
        ("early", "ANOMALY", at(0, -1)),
    )
    alerts = [make_event(row["event_id"], severity="CRITICAL") for row in label_rows]
    result_df = run(
        "alert_review_turnaround", hot_events=alerts, event_labels=label_rows
    )
    columns = [
        "confirmed",
        "dismissed",
        "unreviewed",
        "confirmed_share",
        "mean_wait_minutes",
    ]
    assert_same_rows(result_df.select(columns), [(1, 1, 2, 0.5, 720.0)])


def test_outages_split_at_midnight_and_override_simultaneous_recovery(run):
    outage_times = [
        utc(2001, 1, 1),
        utc(2024, 3, 1, 18),
        utc(2024, 3, 2, 5),
        utc(2024, 3, 4),
    ]
    recovery_times = [
        utc(2024, 3, 1, 6),
        utc(2024, 3, 1, 18),
        utc(2024, 3, 3),
        utc(2024, 3, 5),
    ]
    events = [
        make_event(timestamp=time, event_type="SERVICE_UNAVAILABLE")
        for time in outage_times
    ]
    events += [make_event(timestamp=time, event_type=None) for time in recovery_times]
    events += [make_event(timestamp=utc(2024, 3, 2, 9), severity="WARNING")]
    result_df = run(
        "service_availability", utc(2024, 3, 1), utc(2024, 3, 5), cold_events=events
    )
    assert_same_rows(
        result_df.selectExpr(
            "day(event_date)", "outage_count", f"down_us / {HOUR_US}", "availability"
        ),
        [(1, 1, 12.0, 0.5), (2, 0, 24.0, 0.0), (3, 0, 0.0, 1.0), (4, 1, 24.0, 0.0)],
    )
