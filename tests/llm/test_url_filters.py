"""Tests that the glob automaton matches equivalent regexes and URL rules follow their precedence."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logkiln.llm import plans
from logkiln.llm.globs import ShiftAnd, escape
from logkiln.llm.url_filters import (
    ALLOW,
    BLOCK,
    canonical_url,
    glob_rule,
    evaluate_urls,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_records, rows
from tests.llm.corpora import table, with_conflicting_columns

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    r"\?": r"\?",
    "?": "[^/?]",
    "[a-b]": "[a-b]",
    "[!a]": "[^a]",
    "*a": "[^/?]*a",
    "?*b": "[^/?]+b",
    "**/": ".*/",
}


def create_urls_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5), max_size=40),
    st.lists(st.text("abé/?", max_size=7), max_size=30),
)
def test_returns_index_of_first_matching_pattern(patterns, texts):
    def find_first_match(text):
        regexes = (
            "".join(GLOB_TO_REGEX[token] for token in pattern) for pattern in patterns
        )
        return next(
            (i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)), None
        )

    automaton = ShiftAnd(["".join(tokens) for tokens in patterns])
    actual = automaton.first_match(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [find_first_match(text) for text in texts]


def test_state_bits_carry_across_machine_words():
    texts = [f"{'x*?[' * 40}{number}" for number in range(400)]
    automaton = ShiftAnd([escape(text) for text in texts])
    assert automaton.first_match(pa.array([*texts, "x"])).to_pylist() == [
        *range(400),
        None,
    ]


def test_precedence_is_site_rules_then_globs_then_default(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://x.net/a.org/": ("x.net", "/a.org/", None, ALLOW),
        "http://x?a.org/": ("x", "", None, ALLOW),
        "http://É.com:80/de/\n": ("É.com:80", "/de/\n", None, ALLOW),
        "x://com/de/y://z": ("com", "/de/y://z", "com/de/", BLOCK),
        "http://free-bets.example.com/fr/": (
            "free-bets.example.com",
            "/fr/",
            "com/fr/",
            ALLOW,
        ),
        "http://free-bets.example.com/en/": (
            "free-bets.example.com",
            "/en/",
            None,
            BLOCK,
        ),
        "http://alphabets.example.com/": ("alphabets.example.com", "/", None, ALLOW),
        "http://x.net/A.%45XE?v=1": ("x.net", "/A.%45XE", None, BLOCK),
        "http://x.net/" + "a/" * 20_000: ("x.net", "/" + "a/" * 20_000, None, ALLOW),
        "example.org/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    pages_df = with_conflicting_columns(
        create_urls_df(spark, [*cases, *cases]), "host verdict name"
    )
    result_df = evaluate_urls(pages_df, plans.SITE_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        result_df, [(url, *expected) for url, expected in cases.items()] * 2
    )
    assert evaluate_urls(create_urls_df(spark, [])).isEmpty()


def test_url_canonicalization(spark):
    cases = {
        "HTTP://me:x@Host.Example.:8080//a/.///b?Q=1+2#top": "host.example/a/b?q=1+2",
        "http://host?x": "host/?x",
        "http://%68ost/%7e%41%2f%3F%zz%": "host/~a%2f%3f%zz%",
        "http://host/%2541": "host/%2541",
        "no scheme": "",
    }
    assert_same_rows(
        create_urls_df(spark, cases).select("url", canonical_url("url")), cases.items()
    )


def test_longest_glob_takes_precedence_and_ties_block(spark):
    rules = [
        glob_rule(ALLOW, "a/*"),
        glob_rule(BLOCK, "*/b"),
        glob_rule(ALLOW, "long/*"),
    ]
    result_df = evaluate_urls(
        create_urls_df(spark, ["x://a/b", "x://long/b", "x://z/z"]), (), rules, BLOCK
    )
    assert rows(result_df.orderBy("url").select("verdict")) == [
        (BLOCK,),
        (ALLOW,),
        (BLOCK,),
    ]


def test_evaluates_sample_urls_in_single_pass(spark, sample_dir):
    verdicts_df = plans.url_verdicts(spark, sample_dir)
    plan = get_physical_plan(verdicts_df)
    assert (
        "html" not in plan
        and "Exchange" not in plan
        and plan.count(") ArrowEvalPython") == 1
    )

    def rule_matches(rule, row):
        host, path = rule.name.split("/", 1)
        return f".{row['host']}".endswith(f".{host}") and row["path"].startswith(
            f"/{path}"
        )

    for row in collect_records(verdicts_df):
        matching_rule_names = [
            rule.name for rule in plans.SITE_RULES if rule_matches(rule, row)
        ]
        assert row["rule"] == max(matching_rule_names, key=len, default=None)
