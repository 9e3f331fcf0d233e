"""Tests for secret scanning. All credentials and hosts are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketflow.llm.queries import secret_findings
from marketflow.llm.secrets import BASE_KINDS, find_secrets, find_secret_spans
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    make_edge_case_rows,
    read_sample_table,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP01" * 2
FAKE_SECRET = "mADEup/9qRs7TvW1xYz3Bc5dFg+Hj2Kl4Mn6Pq8Z"
FRAGMENTS = [
    "PassWord",
    "api_key",
    "toKen",
    "=",
    ":",
    " ",
    '"',
    "'",
    "\n",
    "AKIA",
    "A1",
    "é",
]


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m)
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        [(kind, *match.span()) for kind, match in matches], key=lambda span: span[1]
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS, "0123456789", "abcdef" * 3])).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span for span in find_secret_spans(text, 300) if span[0] in BASE_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (f"checksum {FAKE_SECRET}", []),
        (
            f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET}",
            [("access", FAKE_ACCESS_KEY_ID), ("secret", FAKE_SECRET)],
        ),
        ("pwd: tiny", []),
        ("user: ann\nhost: db.example", []),
        ("user: ann\npwd: tiny", [("identifier", "ann"), ("secret", "tiny")]),
        ("pwd=tiny;host=db.example", [("secret", "tiny"), ("endpoint", "db.example")]),
        ("user: ann\n\npwd: tiny", []),
        ("user: ann\n[other]\npwd: tiny", []),
        ("user: ann" + " and" * 80 + " pwd: tiny", []),
        ("user: ann\npwd: ${FROM_VAULT}", []),
        (
            "login=ann token=12345678",
            [("identifier", "ann"), ("assign", "token=12345678")],
        ),
        (
            "mysql://ann:tiny@db.example:3306/shop",
            [
                ("identifier", "ann"),
                ("secret", "tiny"),
                ("endpoint", "db.example:3306"),
            ],
        ),
    ],
)
def test_weak_matches_require_nearby_complementary_match_in_same_scope(text, wanted):
    assert [
        (kind, text[start:end]) for kind, start, end in find_secret_spans(text, 300)
    ] == wanted


def test_links_all_credential_parts_in_large_scope():
    assert len(find_secret_spans("user=a pwd=b " * 30_000, 300)) == 60_000


def test_edge_case_rows_are_processed_independently(spark):
    rows = make_edge_case_rows(f"🌲 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET}")
    actual = assert_columns_preserved(find_secrets(make_documents(spark, rows)))
    assert len(actual) == len(rows)
    assert all(row.secrets == find_secret_spans(row.text or "", 300) for row in actual)
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_report_on_sample_tables(spark, medium_tables):
    texts = dict(read_sample_table(medium_tables, "documents", "doc_id", "text"))
    report = secret_findings(spark, medium_tables).collect()
    assert len(report) == len(texts) and any(row.n_assign for row in report)
    for row in report:
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == list(
            map(expected_spans.count, BASE_KINDS)
        )
