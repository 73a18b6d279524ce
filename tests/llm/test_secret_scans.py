"""Tests that secret scanning matches a regex reference and skips previously scanned content.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from logkiln.llm import plans
from logkiln.llm.secret_scans import BASE_RULES, RULES, BlobLedger, SecretRule, redacted
from logkiln.scratch import BROADCAST_LIMIT_SETTING
from tests.builders import session_settings
from tests.compare import assert_same_rows, get_physical_plan, collect_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    table,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]
TEXT_FRAGMENTS = [
    *(
        "token",
        "API_key",
        "PassWd",
        "ſecret",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
        "x",
        "abc",
    ),
    *("AKIA", "EXAMPLE0", "0123456789abcdef"),
]
HEX_SECRET = "0123456789abcdef" * 2


def reference_findings(text: str | None) -> list[tuple[str, int, int, int]]:
    findings = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def get_finding_spans(row: dict) -> list[tuple]:
    return [tuple(finding.values()) for finding in row["findings"]]


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path))


@pytest.mark.usefixtures("as_if_large")
def test_findings_and_redaction_match_regex_reference(spark, ledger):
    rng = random.Random(7)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=120)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *[HEX_SECRET] * 150,
        f"\ufeff{HEX_SECRET}\ufeffx",
        f"é {HEX_SECRET} " * 50_000,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "blob findings due",
    )
    records = collect_records(
        ledger.scan(docs_df).withColumn("clean", redacted("text", "findings", "§"))
    )
    assert len(records) == len(texts) and {row["blob"] for row in records} == {"blob"}
    for row in records:
        assert get_finding_spans(row) == reference_findings(row["text"])
        secret_positions = {
            position
            for *_, end, start in get_finding_spans(row)
            for position in range(start, end)
        }
        masked_text = "".join(
            "§" if i in secret_positions else char
            for i, char in enumerate(row["text"] or "")
        )
        assert row["clean"] == (row["text"] and re.sub("§+", "§", masked_text))


def test_extended_rules_detect_each_secret_type(spark, ledger):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nmade up\n-----END RSA PRIVATE KEY-----",
        "service_token": "ghp_" + "MadeUp" * 6,
        "web_token": "eyJtYWRlIjoxfQ.eyJ1cCI6MX0x.bm90LXNpZ25lZA",
        "bearer": "MadeUp" * 4,
        "url_password": "made-up",
    }
    template = "{private_key} {service_token} {web_token} Bearer {bearer} db://me:{url_password}@host"
    (row,) = collect_records(
        ledger.scan(create_documents_df(spark, [(1, template.format(**secrets))]))
    )
    assert {
        kind: row["text"][start:end] for kind, _, end, start in get_finding_spans(row)
    } == secrets


def test_finding_spans_full_match_but_only_secret_is_redacted(spark, ledger):
    scanned_df = ledger.scan(
        create_documents_df(spark, [(1, f"é token: {HEX_SECRET}!")])
    )
    (row,) = collect_records(
        scanned_df.withColumn("clean", redacted("text", "findings"))
    )
    assert get_finding_spans(row) == [("assign", 2, 41, 9), ("hex", 9, 41, 9)]
    assert row["clean"] == "é token: <SECRET>!"


def test_only_new_blobs_and_new_rule_versions_are_scanned(spark, tmp_path):
    history = [
        ("a.py", 1, "pin 1234"),
        ("a.py", 2, "clean"),
        ("copy.py", 1, "pin 1234"),
    ]

    def scan(revisions, pin_pattern):
        ledger = BlobLedger(
            spark, str(tmp_path), [*BASE_RULES, SecretRule("pin", pin_pattern)]
        )
        scanned_df = ledger.scan(
            table(spark, "path string, revision int, text string", revisions)
        )
        paths = sorted(
            path
            for (path,) in rows(scanned_df.where(F.size("findings") > 0).select("path"))
        )
        return paths, ledger.scans().count()

    assert scan([], r"\d{4}") == ([], 0)
    assert scan(history, r"\d{4}") == (["a.py", "copy.py"], 8)
    history += [("moved.py", 1, "pin 1234"), ("b.py", 1, "pin 123456")]
    assert scan(history, r"\d{4}") == (["a.py", "b.py", "copy.py", "moved.py"], 12)
    assert scan(history, r"\d{6}") == (["b.py"], 15)
    assert scan(history, r"\d{4}") == (["a.py", "b.py", "copy.py", "moved.py"], 15)


@pytest.mark.parametrize("limit", ["-1", "1000000"])
def test_compaction_preserves_all_scan_records(spark, ledger, limit):
    ledger.compact()
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        ledger.scan(create_documents_df(spark, [(1, HEX_SECRET)]))
        ledger.scan(create_documents_df(spark, [(2, "clean")]))
        ledger.compact()
        assert (
            len({file.rsplit("/", 1)[0] for file in ledger.scans().inputFiles()}) == 1
        )
        records = collect_records(
            ledger.scan(
                create_documents_df(
                    spark, [(1, HEX_SECRET), (2, "clean"), (3, f" {HEX_SECRET}")]
                )
            )
        )
    expected = {1: [("hex", 0, 32, 0)], 2: [], 3: [("hex", 1, 33, 1)]}
    assert {row["doc_id"]: get_finding_spans(row) for row in records} == expected
    assert ledger.scans().count() == 3 * len(RULES)


def test_small_scan_avoids_sort_merge_join_with_history(spark, ledger):
    ledger.scan(
        create_documents_df(spark, [(n, f"{HEX_SECRET} {n}") for n in range(500)])
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "2000"}):
        scanned_df = ledger.scan(
            create_documents_df(spark, [(1, f"{HEX_SECRET} 1"), (2, "clean")])
        )
        assert "SortMergeJoin" not in get_physical_plan(scanned_df)
    assert_same_rows(scanned_df.select("doc_id", F.size("findings")), [(1, 1), (2, 0)])


def test_scan_uses_no_python_udfs_and_shuffles_text_once(spark, sample_dir, ledger):
    plan = get_physical_plan(
        ledger._run_rules(ledger._unseen(plans.read_corpus(spark, sample_dir)))
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert len(re.findall(r"\) Exchange\nInput [^\n]*(text|first)", plan)) == 1


def test_findings_match_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, text in rows(
        plans.read_corpus(spark, sample_dir).select("doc_id", "text")
    ):
        findings = reference_findings(text)
        serialized = ",".join("{}:{}:{}".format(*finding) for finding in findings)
        counts = (
            sum(finding[0] == rule[0] for finding in findings)
            for rule in REFERENCE_RULES
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert any(row[1] for row in expected)
    assert_same_rows(plans.secret_findings(spark, sample_dir).drop("spans"), expected)
