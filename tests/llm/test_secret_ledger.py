"""Tests for secret detection, incremental scanning and redaction. All secrets are synthetic."""

import re
from random import Random

from civicmart.llm.secret_ledger import (
    GENERIC_RULES,
    Rule,
    redact_secrets,
    scan_secrets,
    update_ledger,
)
from civicmart.storage.table import Table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
)

HEX = "0123456789abcdef"
TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "paſſword",
    "secret=",
    "=",
    " : ",
    '"',
    " ",
    "😀\n",
    "AKIA",
    "XY12",
    HEX,
]


def reference_scan(text):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_findings_match_reference_scan(spark):
    rng = Random(4)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))) for _ in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:50],
        "token=secret = longenough",
        generate_prose(1, 200_000) + HEX * 2,
    ]
    texts.append(f"é {HEX * 2} " * 5_000)
    scanned_df = scan_secrets(
        with_conflicting_columns(
            make_documents(spark, texts), "secrets", "blob_id", "done"
        )
    )

    assert not re.search("EvalPython|InArrow|InPandas", get_executed_plan(scanned_df))
    assert [
        list(map(tuple, row.secrets)) for row in collect_by_doc_id(scanned_df)
    ] == list(map(reference_scan, texts))


def test_scans_only_new_blob_rule_pairs(spark, warehouse_dir):
    ledger = Table(spark, warehouse_dir)

    def scan_and_count_rules(texts, rules):
        new_entries_df = update_ledger(ledger, make_documents(spark, texts), rules)
        return sorted(len(row.rule_versions) for row in new_entries_df.collect())

    updated_rules = (*GENERIC_RULES[:2], Rule("hex", "[0-9a-f]{16,}"))
    assert scan_and_count_rules([HEX, HEX, "clean"], GENERIC_RULES) == [3, 3]
    assert scan_and_count_rules([HEX, "clean"], GENERIC_RULES) == []
    assert scan_and_count_rules([HEX, "clean", "new"], updated_rules) == [1, 1, 3]
    assert HEX not in str(ledger.read().collect())

    history_df = make_documents(
        spark, [HEX, "clean", HEX], path=["a", "a", "b"], commit=[1, 2, None]
    )
    flagged_df = scan_secrets(history_df, warehouse_dir, updated_rules).where(
        "size(secrets) > 0"
    )
    assert collect_sorted_rows(flagged_df, "path", "commit") == [("a", 1), ("b", None)]
    assert (
        scan_secrets(history_df, warehouse_dir, GENERIC_RULES)
        .where("size(secrets) > 0")
        .isEmpty()
    )


def test_redaction_covers_overlapping_spans_and_known_formats(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'😀 token = "{HEX * 2}" and AKIA{"X" * 16}': '😀 [SECRET]" and [SECRET]',
        f"{pem_block}\nghp_{'x' * 36} xoxb-{'1-' * 12}x": "[SECRET]\n[SECRET] [SECRET]",
        f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 20}": "[SECRET]",
        "ftp://me:made-up@host.example": "ftp://[SECRET]@host.example",
        "token: short, https://host.example:8080/": "token: short, https://host.example:8080/",
        f"\ufeff{HEX * 2}\ufeff\ufffe{HEX * 2}\ufffe": "\ufeff[SECRET]\ufeff\ufffe[SECRET]\ufffe",
        None: None,
    }
    redacted_df = redact_secrets(scan_secrets(make_documents(spark, list(cases))))
    assert [row.text for row in collect_by_doc_id(redacted_df)] == list(cases.values())


def test_redacts_every_secret_in_long_text(spark):
    # Recomputing each secret's offset from the start of the text would take hours at this size.
    lines = [f"é😀 package {i} " for i in range(100_000)]
    docs_df = make_documents(spark, ["".join(f"{line}{HEX * 2}\n" for line in lines)])
    (row,) = redact_secrets(scan_secrets(docs_df)).select("text").collect()
    assert row.text.splitlines() == [f"{line}[SECRET]" for line in lines]


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(scan_secrets(make_documents(spark, []))).collect() == []
