import hashlib
import re
from unittest.mock import patch

from pyspark.sql import functions as F
from pyspark.sql.functions import size

from barlake.llm import queries, secret_scan
from barlake.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    scan_for_secrets,
)
from tests.helpers import NO_AQE_CONF, settings, collect_plan_metrics
from tests.llm.corpus import documents, collect_sorted_rows, with_clashing_columns

# All credentials in this file are fake.
HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP0" * 2
VERSIONS_SCHEMA = "path string, revision int, text string"


def reference_secret_scan(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_matches_reference_scan(spark, data_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_secret_scan(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(queries.document_secrets(spark, data_dir)) == expected


def test_assignment_rule_reports_full_span_but_checks_value_length(spark, tmp_path):
    rows = [
        (1, f'a token = "{HEX}"'),
        (2, f"password={'x' * 11}"),
        (3, f"password={'x' * 12}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(1, 1, "assign:2:27,hex:11:27"), (2, 0, ""), (3, 1, "assign:0:21")]
    actual = collect_sorted_rows(
        queries.document_secrets(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "spans",
        "base_sha256",
    )
    assert actual == [
        (*row, hashlib.sha256(row[2].encode()).hexdigest()) for row in expected
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")

    def run_scan(rows, rules):
        result_df = scan_for_secrets(
            documents(spark, rows, VERSIONS_SCHEMA),
            ledger_path,
            ["path", "revision"],
            rules=rules,
        )
        scanned_pairs = (
            read_ledger(spark, ledger_path).agg(F.sum(size("rules"))).first()[0]
        )
        return (
            collect_sorted_rows(
                result_df.filter("size(spans) > 0"), "path", "revision"
            ),
            scanned_pairs,
        )

    history = [
        ("a", 1, f"key {HEX}"),
        ("a", 2, "key removed"),
        ("copy", 1, f"key {HEX}"),
    ]
    assert run_scan(history, BASE_RULES) == ([("a", 1), ("copy", 1)], 6)
    history += [("moved", 3, f"key {HEX}"), ("b", 3, ACCESS)]
    assert run_scan(history, BASE_RULES) == (
        [("a", 1), ("b", 3), ("copy", 1), ("moved", 3)],
        9,
    )
    stricter_rules = (*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{32,}"))
    assert run_scan(history, stricter_rules) == ([("b", 3)], 12)
    assert run_scan(history[:2], BASE_RULES) == ([("a", 1)], 12)


def test_large_scan_processes_each_pair_once_and_shuffles_few_texts(
    spark, tmp_path, without_broadcasts
):
    ledger_path = str(tmp_path / "ledger")

    def run_scan(num_files, rules):
        """Return counts of rows with secrets, (blob, rule) pairs scanned so far, and rows shuffled to fetch texts."""
        text_expr = f"if(id % 3 = 0, '{HEX}', concat('file ', id, if(id % 3 = 1, ' {ACCESS}', '')))"
        versions_df = spark.range(num_files).selectExpr(
            "id AS doc_id", f"{text_expr} AS text"
        )
        with patch.object(
            secret_scan, "map_pieces", wraps=secret_scan.map_pieces
        ) as map_pieces_spy:
            flagged_rows = (
                scan_for_secrets(versions_df, ledger_path, rules=rules)
                .filter("size(spans) > 0")
                .count()
            )
        with settings(spark, NO_AQE_CONF):
            shuffled_rows = collect_plan_metrics(map_pieces_spy.call_args.args[0])[
                "shuffled"
            ]
        return (
            flagged_rows,
            read_ledger(spark, ledger_path).agg(F.sum(size("rules"))).first()[0],
            shuffled_rows,
        )

    # The join shuffles one content address per unscanned blob. Any additional shuffled rows are texts.
    flagged_rows, scanned_pairs, shuffled_rows = run_scan(3000, BASE_RULES[:2])
    assert (flagged_rows, scanned_pairs) == (
        1000,
        2 * 2001,
    ) and shuffled_rows - 2001 < 0.1 * 3000
    # The 2001 existing blobs need only the added rule; the 200 new blobs need all three.
    flagged_rows, scanned_pairs, shuffled_rows = run_scan(3300, BASE_RULES)
    assert (flagged_rows, scanned_pairs) == (
        2200,
        3 * 2201,
    ) and shuffled_rows - 2201 < 200 + 0.1 * 3300


def test_handles_edge_case_rows_and_additional_secret_formats(
    spark, tmp_path, without_broadcasts
):
    cases = [
        (1, None, []),
        (2, "", []),
        (3, f"😀 API_KEY: '{HEX}'", [("assign", 2, 28), ("hex", 12, 28)]),
        (4, f"token: secret = {'x' * 12} {HEX[1:]} {ACCESS[:-1]} toKen={'x' * 12}", []),
        (5, "x " * 1_000_000 + ACCESS, [("access", 2_000_000, 2_000_018)]),
        (
            6,
            "db://admin:madeup@host ghp_" + "Z" * 36,
            [("url_password", 11, 17), ("prefixed_token", 23, 63)],
        ),
        (None, HEX, [("hex", 0, 16)]),
        *[(7, ACCESS, [("access", 0, 18)])] * 50,
    ]
    docs_df = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    actual = collect_sorted_rows(
        scan_for_secrets(docs_df, str(tmp_path / "ledger")), "doc_id", "spans"
    )
    assert actual == sorted(((doc_id, spans) for doc_id, _, spans in cases), key=repr)


def test_handles_empty_input(spark, tmp_path):
    assert scan_for_secrets(documents(spark, []), str(tmp_path / "ledger")).count() == 0
