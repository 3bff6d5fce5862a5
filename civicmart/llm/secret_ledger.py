"""Incremental secret scanning, once per distinct text and rule, using native Spark expressions.

A blob is a text's content, addressed by its SHA-256. The ledger table records which rule versions
have scanned which blobs, and the match offsets; it never stores the secrets themselves. Copies,
renames and reverts therefore need no rescan, and editing a rule rescans with that rule only.
"""

import hashlib
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.execution import checkpoint_and_cleanup, sanitise_text
from civicmart.operators.joins import join_lookup
from civicmart.runtime.scratch import new_scratch_path
from civicmart.storage.table import Table

_FEW_BLOBS = 200_000
_LEDGER_SCHEMA = """
    blob_id binary,
    rule_versions array<string>,
    findings array<struct<rule_version: string, start: int, end: int>>
"""


class Rule(NamedTuple):
    """A rule that detects one kind of secret as leftmost non-overlapping matches of a Java regex.

    A match is reported if its ``group`` has at least ``min_length`` characters. ``clues`` is an
    optional prefilter that skips the regex for most texts: every match must contain one of these
    literals.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so edits never need a manual version bump."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        clues=(":", "="),
        group=2,
        min_length=8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", clues=("AKIA",), min_length=16),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Published formats for private keys, JWTs, GitHub and Slack tokens, and credentials in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
        clues=("PRIVATE KEY",),
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", clues=(".eyJ",)),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", clues=("_",)),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", clues=("xox",)),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]{6,}+(?=@)", clues=("://",)),
)
RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Update the ledger, and add ``blob_id`` and ``secrets`` to every row.

    A row can be any version of a file or document; path, commit and id columns pass through.
    ``secrets`` lists (kind, start, end) in code points, end exclusive, sorted by start and then by
    rule order. Spans of different kinds may overlap. Null text is treated as empty, and texts are
    scanned in full. Without a ``ledger_dir``, a temporary ledger is used for this call only.
    """
    spark = docs.sparkSession
    ledger = Table(spark, ledger_dir or new_scratch_path(spark))
    update_ledger(ledger, docs, rules, text_column=text_column)
    hashed_docs = docs.withColumn("blob_id", _blob_id(sanitise_text(text_column))).drop(
        "secrets"
    )
    scanned = join_lookup(
        hashed_docs, _secrets_by_blob(ledger.read(), rules), ["blob_id"]
    )
    return scanned.withColumn("secrets", F.coalesce("secrets", F.array()))


def update_ledger(
    ledger: Table,
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger, and return the appended rows.

    Rows are appended in a single write, so a retry after a failure scans the same pairs. Texts are
    shuffled once for deduplication; if few blobs are pending, only those are shuffled.
    """
    ledger.create_if_absent(_LEDGER_SCHEMA)
    text = sanitise_text(text_column)
    blobs = docs.select(_blob_id(text), text).toDF("blob_id", "text")
    active_versions = F.lit([rule.version for rule in rules])
    if not ledger.filled_writes():
        unscanned = blobs.dropDuplicates(["blob_id"]).withColumn(
            "rule_versions", active_versions
        )
        return ledger.append(_scan(unscanned, rules))

    scanned_versions = F.flatten(F.collect_list("rule_versions")).alias("done")
    entries = ledger.read().groupBy("blob_id").agg(scanned_versions)
    scan_status = blobs.select("blob_id").distinct().join(entries, "blob_id", "left")
    missing_versions = F.array_except(
        active_versions, F.coalesce("done", F.array())
    ).alias("rule_versions")
    pending = checkpoint_and_cleanup(
        scan_status.select("blob_id", missing_versions).filter(
            F.size("rule_versions") > 0
        )
    )
    if pending.count() <= _FEW_BLOBS:
        blobs = blobs.join(
            F.broadcast(pending.select("blob_id")), "blob_id", "left_semi"
        )
    return ledger.append(
        _scan(blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id"), rules)
    )


def redact_secrets(
    scanned: DataFrame, *, text_column: str = "text", placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each span of text covered by ``secrets`` with the placeholder. Nulls are preserved.

    Run time is linear in text length regardless of the number of secrets, because the text is
    sliced as fixed-width UTF-32, which allows constant-time indexing by code point.
    """
    text = sanitise_text(text_column)
    # With starts and ends sorted independently, gaps occur exactly where a start follows an end.
    gap_starts = F.array_prepend(F.array_sort("secrets.end"), 0)
    gap_ends = F.array_append(F.array_sort("secrets.start"), F.length(text))

    def redact(utf32: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            with_bom = F.concat(
                F.lit(BOM_UTF32_BE), utf32.substr(4 * start + 1, 4 * (end - start))
            )
            return F.when(start <= end, F.decode(with_bom, "UTF-32"))

        return F.array_join(F.zip_with(gap_starts, gap_ends, extract_gap), placeholder)

    redacted = F.transform(F.array(F.encode(text, "UTF-32")), redact)[0]
    return scanned.withColumn(
        text_column,
        F.when(F.size("secrets") > 0, redacted).otherwise(F.col(text_column)),
    )


def _blob_id(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs into ledger rows. Input is partitioned by ``blob_id``, so this adds no shuffle."""
    all_matches = F.flatten(
        F.array_compact(F.array(*map(_find_rule_matches, dict.fromkeys(rules))))
    )
    matches = blobs.select("blob_id", "rule_versions", F.inline_outer(all_matches))
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum("advance").over(running_window).cast("int")
    )
    finding = F.struct(
        "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
    )
    findings = F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    return with_offsets.groupBy("blob_id", "rule_versions").agg(findings)


def _find_rule_matches(rule: Rule) -> Column:
    """Return a pending rule's matches, each with its end offset relative to the previous end."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(part["before"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    passes_prefilter = reduce(
        or_, map(text.contains, rule.clues), F.lit(not rule.clues)
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & passes_prefilter & text.rlike(rule.pattern),
        F.transform(parts, to_match_struct),
    )


def _secrets_by_blob(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Group active rules' findings by blob. Older versions stay in the ledger but are ignored."""
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    findings = ledger.select("blob_id", F.inline("findings")).withColumn(
        "rule", rule_position.cast("int")
    )
    kinds = F.lit([rule.kind for rule in rules])
    secrets = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "rule", "end"))),
        lambda finding: F.struct(
            F.element_at(kinds, finding["rule"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    return (
        findings.filter(F.col("rule") > 0)
        .groupBy("blob_id")
        .agg(secrets.alias("secrets"))
    )
