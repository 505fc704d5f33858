"""Tests for incremental secret scanning. All credentials are fake."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm.secret_ledger import SecretLedger
from tillwatch.llm.secret_rules import BASE_RULES, DEFAULT_RULES
from tillwatch.runtime import records_to_df

HEX_DIGITS = "0123456789abcdef"
AWS_ACCESS_KEY_PREFIX = "AKIA" + "X" * 14


def find_secret_matches(text):
    return [
        (rule.kind, text[start:end])
        for rule in DEFAULT_RULES
        for _, _, start, end in rule.find(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\"API_KEY\" : 'zzzzzzzzzzzz'", [("assign", "z" * 12)]),
        ("password=" + "z" * 11, []),
        ("token=secret = zzzzzzzzzzzz", []),
        ("to\N{KELVIN SIGN}en=zzzzzzzzzzzz", []),
        (
            f"{AWS_ACCESS_KEY_PREFIX} {AWS_ACCESS_KEY_PREFIX[:-1]}",
            [("access", AWS_ACCESS_KEY_PREFIX)],
        ),
        (
            f"x{HEX_DIGITS}x {HEX_DIGITS[1:]} {HEX_DIGITS.upper()}",
            [("hex", HEX_DIGITS)],
        ),
        ("ghp_" + "z" * 36, [("code_host_token", "ghp_" + "z" * 36)]),
        (
            "db://user:made-up@host/ and http://host:8080/a@b",
            [("url_password", "made-up")],
        ),
        pytest.param("eyJ" * 50_000 + "://a" * 50_000, [], id="near misses"),
        pytest.param(prose(5000, 0), [], id="prose"),
    ],
)
def test_rules_match_secrets_without_false_positives(text, expected):
    assert find_secret_matches(text) == expected


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def make_revisions_df(*rows):
        records = (
            {"path": path, "revision": revision, "text": text}
            for path, revision, text in rows
        )
        return records_to_df(spark, records, "path string, revision int, text string")

    def collect_findings(ledger, revisions_df):
        rows = ledger.scan(revisions_df, key_cols).collect()
        return {
            (row.path, row.revision): [
                (span.kind, span.start, span.end) for span in row.spans
            ]
            for row in rows
        }

    key_cols = ["path", "revision"]
    ledger_path = str(tmp_path / "ledger")
    initial_rows = [
        ("a", 1, f"é {HEX_DIGITS}"),
        ("a", 2, "removed"),
        ("copy", 1, f"é {HEX_DIGITS}"),
    ]
    updated_df = make_revisions_df(
        *initial_rows, ("moved", 1, f"é {HEX_DIGITS}"), ("b", 1, AWS_ACCESS_KEY_PREFIX)
    )

    ledger = SecretLedger(spark, ledger_path, BASE_RULES)
    assert [
        ledger.update(df, key_cols)
        for df in (make_revisions_df(*initial_rows), updated_df, updated_df)
    ] == [2 * 3, 3, 0]
    shared_blob_findings = dict.fromkeys(
        [("a", 1), ("copy", 1), ("moved", 1)], [("hex", 2, 18)]
    )
    assert collect_findings(ledger, updated_df) == shared_blob_findings | {
        ("a", 2): [],
        ("b", 1): [("access", 0, 18)],
    }

    stricter_ledger = SecretLedger(
        spark, ledger_path, [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=17)]
    )
    assert stricter_ledger.update(updated_df, key_cols) == 3
    assert {
        key
        for key, spans in collect_findings(stricter_ledger, updated_df).items()
        if spans
    } == {("b", 1)}


def test_edge_case_rows_are_scanned_without_truncation(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{LONG_TEXT} 😀 {HEX_DIGITS}"),
        (None, HEX_DIGITS),
        (None, HEX_DIGITS),
    ]
    scanned_df = SecretLedger(spark, str(tmp_path / "ledger")).scan(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    actual = Counter(
        (row.doc_id, row.blob, *(span.start for span in row.spans))
        for row in scanned_df.collect()
    )
    expected_findings = [
        (20, "mine", len(LONG_TEXT) + 3),
        (None, "mine", 0),
        (None, "mine", 0),
    ]
    assert actual == Counter(
        [*((doc_id, "mine") for doc_id, _ in EDGE_CASE_ROWS), *expected_findings]
    )


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(
    spark, tmp_path
):
    secrets_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                (
                    20,
                    f'{AWS_ACCESS_KEY_PREFIX} é token = "x{HEX_DIGITS}x" and {HEX_DIGITS}',
                )
            ],
        )
    )
    redacted_df = SecretLedger(spark, str(tmp_path / "ledger")).redact(
        make_edge_case_documents(spark).union(secrets_df)
    )
    expected_df = with_conflicting_columns(
        make_documents_df(
            spark, [(20, '[REDACTED] é token = "[REDACTED]" and [REDACTED]')]
        )
    )
    assert redacted_df.columns == secrets_df.columns
    assert Counter(redacted_df.collect()) == Counter(
        make_edge_case_documents(spark).union(expected_df).collect()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path / "ledger"))
        .scan(make_documents_df(spark, []))
        .collect()
        == []
    )


def test_redacts_every_secret_in_large_document(spark, tmp_path):
    text = "".join(f"é{number} {number:040x}\n" for number in range(100_000))
    [row] = (
        SecretLedger(spark, str(tmp_path / "ledger"))
        .redact(make_documents_df(spark, [(1, text)]))
        .collect()
    )
    assert row.text.splitlines() == [
        f"é{number} [REDACTED]" for number in range(100_000)
    ]
