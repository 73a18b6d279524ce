"""URL allowlist and blocklist filtering, with all rules matched in one pass (see `globs`)."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logkiln.llm import globs
from logkiln.llm.ragged import as_structs
from logkiln.llm.texts import sanitize_text

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*|)"
_UNRESERVED_ESCAPE = "2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e"


class Rule(NamedTuple):
    """An allow or block rule for URLs that match any of its glob patterns."""

    verdict: str
    name: str
    patterns: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule for a host and all its subdomains, matching paths that start with `path`."""
    prefix = globs.escape(host + path)
    return Rule(verdict, host + path, (f"{prefix}**", f"*.{prefix}**"))


def glob_rule(verdict: str, pattern: str) -> Rule:
    """Build a rule for URLs whose `canonical_url` matches the pattern."""
    return Rule(verdict, pattern, (pattern,))


def _host_word_rule(word: str) -> Rule:
    """Block hosts that contain `word` as a whole word, so `bets` does not match `alphabets`."""
    return Rule(BLOCK, word, (f"{word}[0-9.-]*/**", f"*[0-9.-]{word}[0-9.-]*/**"))


def _file_type_rule(extension: str) -> Rule:
    return Rule(
        BLOCK, f"*.{extension}", (f"*/**.{extension}", rf"*/**.{extension}\?**")
    )


# Adult, gambling, spam and advertising hosts, non-text files, and pages without content.
BLOCKLIST = (
    *map(
        _host_word_rule,
        ("adult", "porn", "xxx", "escort", "casino", "poker", "bets", "betting"),
    ),
    *map(
        _host_word_rule,
        ("pills", "viagra", "payday", "warez", "torrent", "spam", "ads"),
    ),
    *map(
        _file_type_rule,
        ("exe", "apk", "dmg", "iso", "zip", "rar", "jpg", "png", "gif", "mp4"),
    ),
    *(
        glob_rule(BLOCK, f"**/{page}/**")
        for page in ("wp-admin", "cgi-bin", "cart", "checkout")
    ),
    *(
        glob_rule(BLOCK, f"**[?&;]{key}=**")
        for key in ("sessionid", "jsessionid", "phpsessid")
    ),
)


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to the lowercase `host/path?query` form that glob rules match against.

    Drops the scheme, user info, port, fragment and the host's trailing dot, decodes percent-encoded
    unreserved characters, and collapses repeated slashes and `/./`. Returns an empty string if the
    URL has no `://`.
    """
    stripped = F.lower(F.regexp_extract(sanitize_text(url), "://([^#]*)", 1))
    escaped = F.regexp_replace(stripped, f"%(?!{_UNRESERVED_ESCAPE})", "%25")
    decoded = F.lower(F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2b"))))
    authority, path, query = _parts(F.concat(F.lit("://"), decoded))
    host = F.regexp_replace(
        F.substring_index(authority, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), path), r"/\.?(?=/)", "")
    return F.when(stripped == "", "").otherwise(F.concat(host, normalized_path, query))


def evaluate_urls(
    pages: DataFrame,
    site_rules: Sequence[Rule] = (),
    glob_rules: Sequence[Rule] = BLOCKLIST,
    default: str = ALLOW,
) -> DataFrame:
    """Add `host`, `path`, the best-matching site `rule` and `glob_rule`, and `verdict` per `url`.

    Site rules take precedence and match the lowercased host and the raw path. If none matches,
    glob rules are applied to the canonical URL, falling back to `default`. Within each rule type
    the longest name has priority, with ties going to block rules. A null URL or one without `://`
    has an empty host and path; a URL without a host is blocked. Rows are evaluated independently,
    without a shuffle. Input columns with these names are overwritten.
    """
    authority, path, _ = _parts(sanitize_text("url"))
    host = F.translate(authority, ascii_uppercase, ascii_lowercase)
    matched_df = pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": _best_rule(F.concat(host, path), site_rules),
            "glob_rule": _best_rule(canonical_url("url"), glob_rules),
        }
    )
    fallback_verdict = F.when(F.col("host") == "", BLOCK).otherwise(default)
    verdict = F.coalesce("rule.verdict", "glob_rule.verdict", fallback_verdict)
    rule_names = {column: F.col(column)["name"] for column in ("rule", "glob_rule")}
    return matched_df.withColumns({**rule_names, "verdict": verdict})


def _parts(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)]


def _best_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the best-matching rule's `name` and `verdict`, both null if no match."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_per_pattern = [rule for rule in ranked for _ in rule.patterns]
    names = pa.array([rule.name for rule in rule_per_pattern], pa.string())
    verdicts = pa.array([rule.verdict for rule in rule_per_pattern], pa.string())
    automaton = globs.ShiftAnd(
        [pattern for rule in ranked for pattern in rule.patterns]
    )

    def match(urls: pa.Array) -> pa.Array:
        pattern_idx = automaton.first_match(urls)
        return as_structs(
            name=names.take(pattern_idx), verdict=verdicts.take(pattern_idx)
        )

    return F.arrow_udf(match, "name string, verdict string").asNondeterministic()(url)
