"""Tests throttling, incidents, error budgets and baselines against brute force and hand-written cases."""

import random

import pytest

from logkiln.operators.baselines import clipped_baselines
from logkiln.operators.budgets import burn_rates
from logkiln.operators.incidents import group_incidents
from logkiln.operators.throttling import throttle
from logkiln.plans.alerting import incident_groups
from logkiln.sources.datasets import read_table
from tests import brute_force
from tests.builders import at, make_event, create_df
from tests.compare import assert_same_rows, collect_records


def build_alert(minutes, service="CBS", user=None, micros=0):
    timestamp = at(minutes, micros)
    return make_event(
        f"e{minutes}",
        timestamp,
        service_name=service,
        user_id=user,
        severity="CRITICAL",
    )


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    alerts = [
        build_alert(0),
        build_alert(0),
        build_alert(10, micros=-1),
        build_alert(10),
        build_alert(19),
        build_alert(25),
    ]
    notifications_df = throttle(create_df(spark, alerts)).select(
        "sent_at", "alert_count"
    )
    assert_same_rows(notifications_df, [(at(0), 3), (at(10), 2), (at(25), 1)])


@pytest.mark.parametrize("small_flood", [0, 20, 10_000])
def test_throttling_is_independent_of_burst_size_threshold(spark, small_flood):
    rng = random.Random(3)
    steady = [build_alert(minute, "steady") for minute in range(0, 330, 10)]
    dense = [
        build_alert(rng.randrange(320), None, micros=rng.randint(-1, 1))
        for _ in range(500)
    ]
    sparse = [
        build_alert(rng.randrange(600), "sparse") | {"severity": "ERROR"}
        for _ in range(90)
    ]
    events = [row | {"ai_category": "ANOMALY"} for row in steady + dense + sparse]
    notifications_df = throttle(create_df(spark, events), small_flood=small_flood)
    assert_same_rows(notifications_df, brute_force.compute_notifications(events))


def test_shared_user_links_alerts_into_one_incident(spark):
    linked_alerts = [
        build_alert(0, "a"),
        build_alert(5, "a", "u"),
        build_alert(10, None, "u"),
        build_alert(15, "b", "u"),
    ]
    isolated_alerts = [
        build_alert(20, "b", micros=1),
        build_alert(1, "", ""),
        build_alert(1, "", ""),
    ]
    incidents_df = group_incidents(create_df(spark, linked_alerts + isolated_alerts))
    assert_same_rows(
        incidents_df.select("first_time", "alert_count", "service_count", "user_count"),
        [(at(0), 4, 2, 1), (at(20, 1), 1, 1, 0), (at(1), 1, 0, 0), (at(1), 1, 0, 0)],
    )


def assert_incidents_match(spark, data_dir):
    expected = brute_force.compute_incidents(
        collect_records(read_table(spark, data_dir, "hot_events"))
    )
    assert_same_rows(incident_groups(spark, data_dir), expected)


def test_incidents_match_brute_force_on_sample_data(spark, sample_dir):
    assert_incidents_match(spark, sample_dir)


@pytest.mark.usefixtures("as_if_large")
def test_incidents_match_brute_force_on_edge_case_data(spark, awkward_dir):
    assert_incidents_match(spark, awkward_dir)


def test_burn_rate_alarm_requires_minimum_errors_and_clears_after_outage(spark):
    outage_events = [build_alert(0)] * 20 + [
        make_event(timestamp=at(minute)) for minute in (5, 30)
    ]
    rates_df = burn_rates(
        create_df(spark, [*outage_events, build_alert(0, "quiet")]), budget=0.05
    )
    assert_same_rows(
        rates_df.select("service_name", "period_start", "burn_5m", "burn_1h", "alarm"),
        [
            ("CBS", at(0), 20.0, 20.0, "fast"),
            ("CBS", at(5), 0.0, 20 * 20 / 21, "slow"),
            ("CBS", at(30), 0.0, 20 * 20 / 22, None),
            ("quiet", at(0), 20.0, 20.0, None),
        ],
    )


@pytest.mark.parametrize("short_series", [0, 1000])
def test_sigma_clipping_edge_cases(spark, short_series):
    series = {
        "equal": [0.1] * 7,
        "exactly three deviations": [0.1] * 9 + [0.7],
        "large and close": [1e12, 1e12 + 1] * 10,
        "one more for every pass": [0.0] * 20 + [100.0**power for power in range(12)],
    }
    events = [
        make_event(service_name=name, cpu_usage=value)
        for name, values in series.items()
        for value in values
    ]
    baselines_df = clipped_baselines(
        create_df(spark, events), short_series=short_series
    )
    assert_same_rows(
        baselines_df.select("service_name", "kept_count", "mean", "rounds"),
        [
            ("equal", 7, 0.1, 0),
            ("exactly three deviations", 10, 0.16, 0),
            ("large and close", 20, 1e12 + 0.5, 0),
            ("one more for every pass", 22, 101 / 22, 10),
        ],
    )
    stddevs = {
        row["service_name"]: row["stddev"] for row in collect_records(baselines_df)
    }
    assert (stddevs["equal"], stddevs["large and close"]) == (0.0, 0.5)
