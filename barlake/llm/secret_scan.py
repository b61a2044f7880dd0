"""Incremental secret scanning across all file versions, backed by a ledger of completed scans.

Each text is a *blob* identified by its SHA-256, and each rule is versioned by a hash of its definition. The ledger is
an append-only Parquet table recording which rule versions have run on each blob and where they matched. A scan runs
only the (blob, rule) pairs missing from the ledger, then joins the findings back to every path containing the blob.
A file that appears in a million snapshots is therefore scanned once, and editing a rule reruns only that rule.

Content hashes are shuffled, but nearly all texts are scanned or skipped without a shuffle. The ledger stores offsets,
never the secrets themselves.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    element_at,
    inline,
    lit,
    lower,
    sha2,
    struct,
    transform,
    unhex,
    xxhash64,
)

from barlake.llm.batches import column, map_pieces, sanitize_text
from barlake.operators.lookup import LookupTable
from barlake.operators.sieve import BitmapFilter
from barlake.sources.files import FileSystem
from barlake.workspace import materialize_with_metrics

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports capture group `group` of each leftmost non-overlapping match of `pattern`.

    The group must have at least `min_length` characters. If `value_group` is set, that group is checked instead.

    The pattern must behave identically in RE2, which prefilters the texts, and Python's `re`, which finds the offsets.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    value_group: int | None = None

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        value_group = self.group if self.value_group is None else self.value_group
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span(self.group)
            for match in matches
            if match.end(value_group) - match.start(value_group) >= self.min_length
        )


# Long values assigned to credential-like names, cloud access-key ids, and long hexadecimal strings.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT, min_length=12, value_group=2),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Secrets identifiable by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "prefixed_token",
        r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[\w-]{10,}|[rs]k_live_\w{16,}|AIza[\w-]{35})",
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1, min_length=4),
    SecretRule("bearer", r"\bBearer\x20+([\w+/.~-]{20,}=*)", group=1),
)
RULES = BASE_RULES + FORMAT_RULES


def scan_for_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's `path_columns`, hex-encoded `blob` hash and `spans`.

    Each span has a `kind` and a range [`start`, `end`) in code points. Spans are sorted by start and then by rule
    order. Spans from different rules may overlap.

    Every row is returned, including duplicates and rows with null paths. An empty text has no spans, and an empty table
    adds nothing to the ledger. Texts are never truncated. Interrupted and concurrent scans are safe: each scan writes
    to its own directory, each ledger row is self-contained, and findings are deduplicated on read.
    """
    spark = file_versions.sparkSession
    rule_versions = [rule.version for rule in rules]
    text = sanitize_text(text_column)
    rows = file_versions.select(
        struct(*map(column, path_columns)).alias("path"),
        xxhash64(*map(column, path_columns), text).alias("id"),
        text.alias("text"),
    )
    paths, metrics = materialize_with_metrics(
        _add_content_hash(rows).drop("text"), rows=count("*")
    )
    pending = _find_pending_scans(paths, read_ledger(spark, ledger_path), rule_versions)
    if len(pending):
        pending_texts = _fetch_pending_texts(
            rows.drop("path"), pending, paths, metrics["rows"]
        )
        map_pieces(
            pending_texts, partial(_scan_batch, rules=rules), LEDGER_SCHEMA
        ).write.parquet(f"{ledger_path}/{uuid.uuid4().hex}")
    path_findings = _aggregate_findings(read_ledger(spark, ledger_path), rules).join(
        paths, "left"
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return path_findings.select(
        "path.*", lower(F.hex("blob")).alias("blob"), spans.alias("spans")
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per scan of a `blob`, with the versions of the `rules` that ran and their `findings`."""
    if not FileSystem(spark, ledger_path).exists(ledger_path):
        return spark.range(0).select(
            inline(array().cast(f"array<struct<{LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        ledger_path, recursiveFileLookup=True
    )


def _add_content_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("blob", unhex(sha2("text", 256)))


def _find_pending_scans(
    paths: DataFrame, ledger: DataFrame, rule_versions: list[str]
) -> LookupTable:
    """Return the blobs that need scanning, with per-rule pending flags (`due`) and the `id` of one source row."""
    flag_columns = [f"seen_{i}" for i in range(len(rule_versions))]
    scanned = ledger.select(
        "blob",
        *(
            array_contains("rules", version).alias(flag)
            for version, flag in zip(rule_versions, flag_columns)
        ),
    )
    pending_flags = array(
        *(~coalesce(bool_or(flag), lit(False)) for flag in flag_columns)
    ).cast("array<boolean>")
    combined = paths.select("blob", "id").unionByName(scanned, allowMissingColumns=True)
    blobs = combined.groupBy("blob").agg(
        F.min("id").alias("id"), pending_flags.alias("due")
    )
    return LookupTable(
        blobs.filter("id IS NOT NULL AND array_contains(due, true)"), ["blob", "id"]
    )


def _fetch_pending_texts(
    rows: DataFrame, pending: LookupTable, paths: DataFrame, path_count: int
) -> DataFrame:
    """Return the `pending` blobs with their `text` from `rows`. `paths` contains the content hashes of `rows`.

    If `pending` is too large to broadcast, two bitmap filters keep most texts out of the join. The first drops rows
    that need no scan. The second lets rows bypass the join if they definitely need the most common set of pending
    rules, such as all rules for a new blob or a single edited rule. Only rows that match both filters are joined.
    """

    def join_pending(texts: DataFrame) -> DataFrame:
        # The id depends on the path, so even a widely duplicated blob does not skew the join key.
        return pending.join(_add_content_hash(texts), may_be_hot=False)

    if pending.is_small():
        return join_pending(rows)
    common_flags, common_count = (
        pending.entries.groupBy("due").count().orderBy(desc("count"), "due").first()
    )
    other_paths = paths.join(
        pending.entries.filter(col("due") == lit(common_flags)),
        pending.keys,
        "left_anti",
    )
    other_paths_filter = BitmapFilter(other_paths, path_count - common_count)
    candidates = BitmapFilter(pending.entries, len(pending)).caught(rows)
    fast_path_rows = _add_content_hash(
        other_paths_filter.passed(candidates)
    ).withColumn("due", lit(common_flags))
    return fast_path_rows.unionByName(
        join_pending(other_paths_filter.caught(candidates))
    )


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[SecretRule]) -> tuple:
    texts = batch["text"]
    pending_flags = (
        batch["due"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
    rule_versions = [rule.version for rule in rules]
    findings = [[] for _ in range(len(batch))]
    for rule, version, is_pending in zip(rules, rule_versions, pending_flags.T):
        (rows,) = is_pending.nonzero()
        has_match = pc.match_substring_regex(texts.take(rows), rule.pattern).to_numpy(
            zero_copy_only=False
        )
        for row in rows[has_match]:
            findings[row] += [
                (version, *span) for span in rule.spans(texts[row].as_py())
            ]
    applied_versions = [
        [version for version, is_pending in zip(rule_versions, row) if is_pending]
        for row in pending_flags.tolist()
    ]
    return batch["blob"], applied_versions, findings


def _aggregate_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> LookupTable:
    """Return the sorted, deduplicated `spans` for each blob that has findings from `rules`."""
    rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    findings = ledger.select("blob", inline("findings")).withColumn(
        "place", array_position(rule_versions, col("rule"))
    )
    sorted_spans = array_sort(
        collect_set(struct("start", col("place").cast("int").alias("place"), "end"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            element_at(kinds, span["place"]), span["start"], span["end"]
        ),
    )
    return LookupTable(
        findings.filter("place > 0")
        .groupBy("blob")
        .agg(spans.cast(SPANS_TYPE).alias("spans")),
        ["blob"],
    )
