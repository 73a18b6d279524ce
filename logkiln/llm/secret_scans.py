"""Incremental secret scanning across all file versions, deduplicated by content.

A ledger records each rule's findings for each blob, keyed by the SHA-256 of the blob and of the
rule. A scan evaluates only the (blob, rule) pairs missing from the ledger, so new history scans
only new blobs and a rule change reruns only that rule. All logic uses DataFrame expressions; no
Python runs on executors.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logkiln.llm.batch_log import BatchLog
from logkiln.llm.texts import content_hash, sanitize_text
from logkiln.scaling.joins import broadcast_if_small, skew_safe_join
from logkiln.schemas import unique_column_name
from logkiln.scratch import MeasuredDataFrame, materialize_and_measure

_SPAN_FIELDS = "start: long, end: long, secret_start: long"
_SCANS_SCHEMA = f"blob binary, rule_version string, spans array<struct<{_SPAN_FIELDS}>>"
_FINDINGS_TYPE = f"array<struct<kind: string, {_SPAN_FIELDS}>>"


class SecretRule(NamedTuple):
    """A detection rule that reports each leftmost, non-overlapping match of a Java regex `pattern`.

    The secret is the capture `group`, which must end where the match ends. A match whose secret
    is shorter than `min_length` is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash that changes whenever the rule's matching criteria or the span schema change."""
        return hashlib.sha256(repr((*self[1:], _SPAN_FIELDS)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# The base rules, plus credentials identifiable by their published format.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"(?s)-----BEGIN ([A-Z ]{0,30}PRIVATE KEY[A-Z ]{0,10})-----.{0,16384}?-----END \1-----",
    ),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}"
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)


class BlobLedger:
    """A ledger of scan results stored under `path`. It records positions, never secret values."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ) -> None:
        if not rules or len({rule.version for rule in rules}) < len(rules):
            raise ValueError("give at least one rule, and none twice")
        self._log = BatchLog(spark, path)
        self._rules = tuple(rules)
        self._versions = F.lit([rule.version for rule in rules])

    def scans(self) -> DataFrame:
        """Return one row per `blob` and `rule_version` ever scanned, with the `spans` found."""
        return self._log.read("scans", _SCANS_SCHEMA)

    def scan(self, versions: DataFrame) -> DataFrame:
        """Scan `versions` incrementally and return all of its rows with their `findings`.

        Each row is one version of one file, with its `text` and any identifying columns.
        `findings` lists each match's `kind`, `start`, `end` and `secret_start` in code points (end
        exclusive), ordered by start and then by rule; an existing `findings` column is replaced.
        Null text is treated as empty and has no findings. Duplicate rows are preserved. An
        interrupted scan leaves the ledger unchanged.

        A small scan reads the whole ledger, but shuffles only the rows for its own blobs.
        """
        with self._log.writing("scan") as batch_dir:
            is_first_scan = self.scans().isEmpty()
            input_blobs = (
                None
                if is_first_scan
                else materialize_and_measure(
                    _to_blobs(versions).select("blob").distinct()
                )
            )
            self._run_rules(self._unseen(versions, input_blobs)).write.parquet(
                f"{batch_dir}/scans"
            )

        blob_col = unique_column_name("blob", versions)
        hashed = versions.drop("findings").withColumn(blob_col, content_hash("text"))
        joined = skew_safe_join(
            hashed,
            self._findings(input_blobs).toDF(blob_col, "findings"),
            [blob_col],
            "left",
        )
        findings = F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
        return joined.withColumn("findings", findings).drop(blob_col)

    def compact(self) -> None:
        """Compact the files of all previous scans. Old directories remain but are no longer read."""
        with self._log.writing("compaction", as_base=True) as batch_dir:
            compacted = (
                self.scans().hint("rebalance", "blob").sortWithinPartitions("blob")
            )
            compacted.write.parquet(f"{batch_dir}/scans")

    def _unseen(
        self, versions: DataFrame, input_blobs: MeasuredDataFrame | None = None
    ) -> DataFrame:
        """Return one row per blob to scan, with its `text` and its pending rule versions in `due`.

        `input_blobs` lists the blobs in `versions`. Omit it for an empty ledger, where every rule
        is pending for every blob.
        """
        blobs = _to_blobs(versions)
        if input_blobs is None:
            return blobs.dropDuplicates(["blob"]).withColumn("due", self._versions)

        completed = (
            self.scans()
            .groupBy("blob")
            .agg(F.collect_list("rule_version").alias("done"))
        )
        pending_rules = F.coalesce(
            F.array_except(self._versions, "done"), self._versions
        ).alias("due")
        scan_status = input_blobs.rows.join(
            _filter_by_blobs(completed, input_blobs), "blob", "left"
        )
        pending = materialize_and_measure(
            scan_status.select("blob", pending_rules).filter(F.size("due") > 0)
        )
        if pending.fits_broadcast:
            # Most incremental scans have few pending blobs. Join first to shuffle only their text.
            return blobs.join(broadcast_if_small(pending), "blob").dropDuplicates(
                ["blob"]
            )
        return blobs.dropDuplicates(["blob"]).join(broadcast_if_small(pending), "blob")

    def _run_rules(self, blobs: DataFrame) -> DataFrame:
        """Build ledger rows for pending pairs. Input is already partitioned by blob, so no shuffle."""
        results = F.array_compact(F.array(*map(_scan_with_rule, self._rules)))
        matches = blobs.select("blob", F.inline(results)).select(
            "blob",
            "rule_version",
            F.posexplode_outer("matches").alias("number", "match"),
        )

        # Spark's regex extraction gives no positions, so use a running sum of gap and match lengths.
        running_window = Window.partitionBy("blob", "rule_version").orderBy("number")
        end = F.sum(F.col("match.gap") + F.col("match.whole")).over(running_window)
        span = F.struct(
            (F.col("end") - F.col("match.whole")).alias("start"),
            "end",
            (F.col("end") - F.col("match.secret")).alias("secret_start"),
        )
        spans = F.sort_array(
            F.collect_list(F.when(F.col("match.secret").isNotNull(), span))
        )
        matches_with_end = matches.withColumn("end", end)
        return matches_with_end.groupBy("blob", "rule_version").agg(
            spans.alias("spans")
        )

    def _findings(self, input_blobs: MeasuredDataFrame | None) -> DataFrame:
        """Return the current rules' findings for each input blob that has any."""
        kinds = F.lit([rule.kind for rule in self._rules])

        def to_finding(span: Column) -> Column:
            kind = F.element_at(kinds, span["rule"])
            return F.struct(kind, span["start"], span["end"], span["secret_start"])

        rule_index = (
            F.array_position(self._versions, F.col("rule_version"))
            .cast("int")
            .alias("rule")
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("start", "rule", "end", "secret_start"))
        )
        return (
            _filter_by_blobs(self.scans().filter(F.size("spans") > 0), input_blobs)
            .select("blob", rule_index, F.inline("spans"))
            .filter("rule > 0")
            .groupBy("blob")
            .agg(F.transform(sorted_spans, to_finding).cast(_FINDINGS_TYPE))
        )


def _to_blobs(versions: DataFrame) -> DataFrame:
    return versions.select(content_hash("text"), sanitize_text("text")).toDF(
        "blob", "text"
    )


def _filter_by_blobs(df: DataFrame, blobs: MeasuredDataFrame | None) -> DataFrame:
    return (
        df if blobs is None else df.join(broadcast_if_small(blobs), "blob", "left_semi")
    )


def _scan_with_rule(rule: SecretRule) -> Column:
    """Return the match, secret and preceding gap lengths, or null if the rule is not pending."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def get_lengths(parts: Column, min_length: int = 0) -> Column:
        return F.transform(
            parts, lambda part: F.when(F.length(part) >= min_length, F.length(part))
        )

    matches = F.arrays_zip(
        get_lengths(F.split(text, rule.pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all(text, pattern, 0)).alias("whole"),
        get_lengths(
            F.regexp_extract_all(text, pattern, rule.group), rule.min_length
        ).alias("secret"),
    )
    result = F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.when(text.rlike(rule.pattern), matches).alias("matches"),
    )
    return F.when(F.array_contains("due", rule.version), result)


def redacted(text: str, findings: str, placeholder: str = "<SECRET>") -> Column:
    """Replace each secret in the text with a placeholder, merging overlapping or adjacent secrets.

    Context used only to detect a secret, such as the name it is assigned to, is preserved.
    """
    text_end = F.array(F.length(sanitize_text(text)))
    starts = F.concat(F.sort_array(F.col(findings)["secret_start"]), text_end)
    ends = F.concat(F.array(F.lit(0)), F.sort_array(F.col(findings)["end"]))

    # With starts and ends each sorted, non-secret text runs from the i-th end to the next start.
    def should_keep_gap(gap: Column, index: Column) -> Column:
        return (gap["from"] < gap["to"]) | (index == 0) | (index == F.size(findings))

    gaps = F.filter(
        F.arrays_zip(ends.alias("from"), starts.alias("to")), should_keep_gap
    )

    # UTF-32 is fixed-width, so slicing avoids rescanning the text from its start for each finding.
    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start = 4 * gap["from"] + 1
            size = 4 * (gap["to"] - gap["from"])
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE),
                utf32_text.substr(start.cast("int"), size.cast("int")),
            )
            return F.decode(with_bom, "UTF-32")

        return F.transform(gaps, extract_gap)

    parts = F.transform(F.array(F.encode(sanitize_text(text), "UTF-32")), extract_gaps)[
        0
    ]
    return F.when(F.size(findings) > 0, F.array_join(parts, placeholder)).otherwise(
        F.col(text)
    )
