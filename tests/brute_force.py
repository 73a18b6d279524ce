"""Brute-force reference implementations of the library's distributed operators."""

from collections.abc import Hashable, Iterable
from datetime import timedelta
from itertools import combinations


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[set]:
    """Return the connected components of a graph."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return list({id(members): members for members in components.values()}.values())


def get_sorted_alerts(events: list[dict]) -> list[dict]:
    """Return alerts sorted by timestamp, excluding those with a null timestamp."""
    alerts = (
        e for e in events if e["ai_category"] != "NORMAL" or e["severity"] == "CRITICAL"
    )
    return sorted((e for e in alerts if e["timestamp"]), key=lambda e: e["timestamp"])


def compute_incidents(
    events: list[dict], gap: timedelta = timedelta(minutes=5)
) -> list[tuple]:
    """Group alerts into incidents by comparing all pairs."""
    alerts = get_sorted_alerts(events)

    def are_linked(a: dict, b: dict) -> bool:
        has_shared_key = any(
            a[name] and a[name] == b[name] for name in ("service_name", "user_id")
        )
        return has_shared_key and b["timestamp"] - a["timestamp"] <= gap

    indices = range(len(alerts))
    edges = [
        (i, j) for i, j in combinations(indices, 2) if are_linked(alerts[i], alerts[j])
    ]
    return [
        (
            members[0]["timestamp"],
            members[-1]["timestamp"],
            min(
                (m["event_id"] for m in members if m["event_id"] is not None),
                default=None,
            ),
            len(members),
            len({m["service_name"] for m in members if m["service_name"]}),
            len({m["user_id"] for m in members if m["user_id"]}),
        )
        for members in (
            [alerts[i] for i in sorted(component)]
            for component in find_connected_components(indices, edges)
        )
    ]


def compute_notifications(
    events: list[dict], cooldown: timedelta = timedelta(minutes=10)
) -> list[list]:
    """Scan alerts sequentially, throttling notifications per service and event type."""
    notifications, latest = [], {}
    for alert in get_sorted_alerts(events):
        key = (alert["service_name"], alert["event_type"])
        if key not in latest or alert["timestamp"] >= latest[key][2] + cooldown:
            latest[key] = [*key, alert["timestamp"], 0, 0]
            notifications.append(latest[key])
        latest[key][3] += 1
        latest[key][4] += alert["severity"] == "CRITICAL"
    return notifications


def area_under_roc(positive_scores: list[float], negative_scores: list[float]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    concordant_pairs = sum(
        (p > n) + (p == n) / 2 for p in positive_scores for n in negative_scores
    )
    return concordant_pairs / (len(positive_scores) * len(negative_scores))
