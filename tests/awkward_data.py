"""Generators for a small, seeded dataset of edge cases.

Values come from short lists and timestamps from a coarse grid, so ties and exact boundary values
are common. All data is synthetic, including the deliberately corrupted text.
"""

import json
import math
import random
from datetime import timedelta

from logkiln.functions.times import utc
from logkiln.schemas import METRICS
from logkiln.vocabulary import CATEGORIES, EVENT_TYPES

DAYS = [
    utc(2024, 2, 20),
    utc(2024, 3, 1),
    utc(2024, 3, 5),
    utc(2024, 3, 8),
    utc(2024, 3, 12),
]
SERVICES = [
    "CBS",
    "CBS",
    "CBS",
    "auth-service",
    "007",
    "edge/cache v2",
    "{a,b}*%20é",
    "",
    None,
]
TYPES = ["WINDOWS_LOG"] * 4 + [*EVENT_TYPES[1:5], "SERVICE_UNAVAILABLE", "", None]
SEVERITIES = [
    "INFO",
    "WARNING",
    "ERROR",
    "ERROR",
    "CRITICAL",
    "error",
    "ERROR ",
    "",
    None,
]
USERS = ["svc-batch", "svc-batch", "u1", "u2", "u3", "U1", "", None, None]
MESSAGES = [
    "Commit FAILED on node7",
    "commit failed on node12",
    "fail_over took 3ms",
    "Échec: полка 更新",
    'two\nlines "quoted" \\',
    "\U0001f525" * 90,
    "\uffee sorts before emoji by code point, but after them in UTF-16",
    "",
    None,
]
LINES = [
    "2024-03-10 02:30:00, Info CBS in the hour that summer time skips",
    "2024-11-03 01:30:00, Warning CSI failed in the hour that comes twice",
    "2024-03-01 08:00:00, Error\tCSI\tstep 1 of 2 \t",
    "2024-03-01 08:00:00, Error CSI step 22 of 2",
    "2024-03-01 08:00:01, Critical\u00a0Café\u3000\u2003spaced\u0085",
    "2024-02-30 24:00:00, Error CBS impossible time",
    "2024-03-01 08:00:03, Info CBS",
    "2024-03-01 08:00:04, Info auth-service login",
    "\ufeff2024-03-01 08:00:05, Info CBS marked",
    "    at frame 3",
    "\u2028 ",
    "",
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b'[{"event_id": "e1"}]',
    b'{"event_id": "e1"} and more',
    b'{"event_id": "e1"}{"event_id": "e2"}',
    b"{'event_id': 'e1'}",
    b'{"event_id": "e1", "details": {"cpu_usage": 95',
    b'{"details": {"cpu_usage": tru}, "event_id": "e1"}',
    b'{"event_id": "\xff"}',
]
METRIC_TEXTS = [
    "95",
    " 12.9 ",
    "-7.9",
    "+3",
    ".5",
    "1e3",
    "NaN",
    "-Infinity",
    "87%",
    "",
    "5d",
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    shared_events = events(rng, 500)
    return {
        "hot_events": _generate_tier_events(rng, shared_events),
        "cold_events": _generate_tier_events(rng, shared_events),
        "topic_messages": _generate_topic_messages(rng, 300),
        "log_lines": _generate_log_lines(rng, 300),
        "log_files": _files(rng, 8),
        "event_labels": _generate_labels(rng, 300),
        "dashboard_views": _generate_views(),
        "saved_searches": _generate_searches(),
    }


def events(rng: random.Random, count: int) -> list[dict]:
    def sample_metric(*edge_values):
        return rng.choice(
            [None, rng.choice(edge_values), *(rng.randint(40, 50) for _ in range(10))]
        )

    return [
        {
            "event_id": _random_event_id(rng),
            "timestamp": _random_timestamp(rng) if rng.random() < 0.9 else None,
            "event_type": rng.choice(TYPES),
            "service_name": rng.choice(SERVICES),
            "severity": rng.choice(SEVERITIES),
            "message": rng.choice(MESSAGES),
            "processing_time": _random_timestamp(rng),
            "cpu_usage": sample_metric(math.nan, math.inf, -1.0, 90.0),
            "memory_usage_mb": sample_metric(2_000_000_000, 8192, -1),
            "disk_io_rate": sample_metric(math.nan, -math.inf, 150.0, 1e-7),
            "network_latency_ms": rng.choice([None, 7]),
            "user_id": rng.choice(USERS),
            "ai_score": rng.choice([0.1, 0.15, 0.35, 0.7, 0.9, math.nan]),
            "ai_category": rng.choice(CATEGORIES),
        }
        for _ in range(count)
    ]


def _random_event_id(rng: random.Random) -> str | None:
    return rng.choice(
        [None, "", "busy", "busy", *(f"e{rng.randrange(400)}" for _ in range(8))]
    )


def _random_timestamp(rng: random.Random):
    minutes = rng.choice([5 * rng.randint(-3, 14), 60 * rng.randint(0, 25)])
    return rng.choice(DAYS) + timedelta(
        minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _generate_tier_events(rng: random.Random, shared_events: list[dict]) -> list[dict]:
    sampled = [row for row in shared_events if rng.random() < 0.9]
    replays = [
        row | {"severity": rng.choice(SEVERITIES)} for row in rng.sample(sampled, 40)
    ]
    enrichment_fields = {
        name: shared_events[0][name]
        for name in ("processing_time", "ai_score", "ai_category")
    }
    unparsed_event = dict.fromkeys(shared_events[0]) | enrichment_fields
    return sampled + rng.choices(sampled, k=60) + replays + [unparsed_event] * 5


def _generate_topic_messages(rng: random.Random, count: int) -> list[dict]:
    def build_payload(row: dict) -> bytes | None:
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_MESSAGES)
        time_format = rng.choice(
            ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%S+05:30"]
        )
        details = {
            name: rng.choice([*METRIC_TEXTS, 9000, 1.5, True, None]) for name in METRICS
        }
        details |= {"user_id": rng.choice([*USERS, 42]), "context": {"cpu_usage": 99}}
        sampled_details = dict(rng.sample(sorted(details.items()), rng.randrange(4)))
        body = {name: row[name] for name in ("event_id", "severity")} | {
            "message": rng.choice(
                [*MESSAGES, "never seen 1", "never seen 22", "Never seen 3"]
            ),
            "timestamp": rng.choice(
                [_random_timestamp(rng).strftime(time_format)] * 8
                + ["2024-02-30 00:00:00", 5]
            ),
            "event_type": rng.choice(TYPES[-4:]),
            "service_name": rng.choice(SERVICES[-5:]),
            "details": rng.choice(
                [sampled_details] * 6 + [None, '{"user_id": "u1"}', [1]]
            ),
        }
        return json.dumps(body, ensure_ascii=rng.random() < 0.5).encode()

    return [
        {
            "record_id": record_id,
            "topic_partition": rng.choice([0, 0, 1]),
            "topic_offset": 5_000_000_000 + 4000 * rng.randrange(40),
            "appended_at": utc(2024, 3, 15) + timedelta(hours=12 * rng.randrange(6)),
            "value": build_payload(row),
        }
        for record_id, row in enumerate(events(rng, count))
    ]


def _generate_log_lines(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            "line_id": line_id,
            "file_path": rng.choice(
                ["big.log", "big.log", "Big.log", "", f"{line_id % 9}.log"]
            ),
            "line_no": 1 + 6000 * rng.randrange(90),
            "read_at": _random_timestamp(rng),
            "value": rng.choice(LINES),
        }
        for line_id in range(count)
    ]


def _files(rng: random.Random, count: int) -> list[dict]:
    line_endings = [b"\n", b"\r\n", b"\r", b"\xff\n", b"\r\xc3\n"]
    random_contents = (
        b"".join(
            rng.choice(LINES).encode() + rng.choice(line_endings) for _ in range(30)
        )
        + b"rest"
        for _ in range(count)
    )
    contents = [b"", b"\n", b"\xff", b"same", b"same", *random_contents]
    return [
        {
            "file_id": file_id,
            "file_path": "one path.log",
            "read_at": _random_timestamp(rng),
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]


def _generate_labels(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            "label_id": label_id,
            "event_id": _random_event_id(rng) or "",
            "label": rng.choice([*CATEGORIES, None]),
            "labelled_at": _random_timestamp(rng),
        }
        for label_id in range(count)
    ]


def _generate_views() -> list[dict]:
    filters = [
        ([], [], []),
        ([], [], []),
        (["ERROR", "ERROR", None], ["CBS", "CBS", ""], []),
        ([], [None], []),
        (["error"], [], ["WINDOWS_LOG", ""]),
        (["INFO"], ["nobody"], []),
    ]
    return [
        {
            "view_id": view_id,
            "severities": severities,
            "service_names": services,
            "event_types": types,
        }
        for view_id, (severities, services, types) in enumerate(filters)
    ]


def _generate_searches() -> list[dict]:
    searches = [
        ("failed COMMIT commit", None, None),
        ("fail", None, None),
        ("échec ПОЛКА 更新", DAYS[1], None),
        ("echec", None, None),
        ("on", DAYS[1], DAYS[3]),
        ("on", DAYS[3], DAYS[1]),
        ("?!", None, None),
        ("", None, None),
    ]
    return [
        {
            "search_id": search_id,
            "query_text": text,
            "from_time": from_time,
            "to_time": to_time,
        }
        for search_id, (text, from_time, to_time) in enumerate(searches)
    ]
