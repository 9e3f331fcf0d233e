"""Tests for license scanning: base phrases against a reference search, and modified licenses."""

import re

from marketflow.llm.license_texts import TEMPLATES
from marketflow.llm.licenses import scan_licenses
from marketflow.llm.queries import license_findings
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    make_edge_case_rows,
    read_sample_table,
)

PHRASES = {
    "mit": b"mit license",
    "apache": b"apache license",
    "gpl": b"general public license",
}


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_matches(text):
    words = tokenize(text)
    return [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + phrase.count(b" ") + 1] == phrase.split()
    ]


def test_finds_all_base_matches_in_edge_case_rows(spark):
    text = "MIT_License mit\nlicense, GENERAL public license; mité license, Apache"
    rows = [
        *make_edge_case_rows(text),
        (999, "apache license"),
        (1, "license mit"),
        (2, "mit license " * 500),
    ]
    actual = assert_columns_preserved(scan_licenses(make_documents(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert row.n_words == len(tokenize(row.text))
        assert [
            (m.start, m.label) for m in row.licenses if m.base
        ] == reference_matches(row.text)
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_exact_template_outranks_similar_templates(spark):
    rows = [
        (n, f"some words {template.text} and more")
        for n, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(make_documents(spark, rows)).collect():
        template = TEMPLATES[row.doc_id]
        (match,) = [match for match in row.licenses if match.base == template.base]
        assert match == (2, row.n_words - 2, template.label, template.base, 1.0)


def test_merges_nearby_diagonals_but_not_fragments_or_repeats(spark):
    words = max(
        (template.text for template in TEMPLATES if template.label == "mit"), key=len
    ).split()
    texts = [
        [*words[:20], "(see", "below)", *words[20:45], *words[46:]],
        words[:30],
        [*words[:35], *["other"] * 100, *words[35:]],
        words * 2,
    ]
    scanned_df = scan_licenses(
        make_documents(spark, enumerate(map(" ".join, texts)))
    ).orderBy("doc_id")
    modified, fragment, split, repeated = (
        [m.score for m in row.licenses] for row in scanned_df.collect()
    )
    assert len(modified) == 1 and 0.9 < modified[0] < 1
    assert (fragment, split, repeated) == ([], [], [1.0, 1.0])


def test_report_on_sample_tables(spark, medium_tables):
    texts = dict(read_sample_table(medium_tables, "documents", "doc_id", "text"))
    report = license_findings(spark, medium_tables).collect()
    assert len(report) == len(texts) and any("cc-by-nc" in row.labels for row in report)
    for row in report:
        matches = reference_matches(texts[row.doc_id])
        starts, labels = [start for start, _ in matches], {
            label for _, label in matches
        }
        assert (row.n_words, row.n_base) == (
            len(tokenize(texts[row.doc_id])),
            len(matches),
        )
        assert [row.first_word, row.last_word] == [
            agg(starts, default=None) for agg in (min, max)
        ]
        assert row.base_labels == ",".join(sorted(labels))
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
