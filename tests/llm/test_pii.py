"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import hashlib
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from marketflow.llm.crf import Graph, SkipChainCrf
from marketflow.llm.pii import BASE_KINDS, find_pii, fit_tagger, redact_pii
from marketflow.llm.pii_examples import OUTSIDE, generate_labelled_text
from marketflow.llm.queries import personal_data, read_table
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    read_sample_table,
)

REPORT = "Dr. Okafor saw the scan. It was clear. Okafor signed off, and OKAFOR's notes were filed."


@pytest.fixture(scope="module")
def tagger(spark, medium_tables):
    return fit_tagger(read_table(spark, medium_tables, "documents"))


def extract_entities(tagger, text):
    return [
        (kind, text[start:end])
        for kind, start, end in tagger.spans(pa.array([text]))[0]
    ]


def reference_spans(text):
    def passes_luhn(digits):
        weighted = "".join(
            str(int(digit) << n % 2) for n, digit in enumerate(digits[::-1])
        )
        return sum(map(int, weighted)) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda address, _: max(map(int, address.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_spans_match_reference_patterns(spark, tagger):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        "a@b.c",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "0255.",
        "256.",
        "1.2.",
        "é",
        "٣",
    ]
    fragments += ["4111 1111 1111 1111", "5550100"]
    rows = [(n, "".join(rng.choices(fragments, k=12))) for n in range(3000)]
    actual = find_pii(make_documents(spark, rows), tagger).collect()
    assert {span.kind for row in actual for span in row.pii} >= set(BASE_KINDS)
    for row in actual:
        assert [span for span in row.pii if span.kind in BASE_KINDS] == reference_spans(
            row.text
        )


def test_skip_edges_propagate_label_to_distant_mentions(tagger):
    assert extract_entities(tagger, REPORT) == [
        ("person", name) for name in ("Okafor", "Okafor", "OKAFOR")
    ]
    assert extract_entities(tagger, REPORT.removeprefix("Dr. Okafor")) == []

    linear_chain_crf = replace(
        tagger.field, pairwise=tagger.field.pairwise * [[[1]], [[0]]]
    )
    assert extract_entities(replace(tagger, field=linear_chain_crf), REPORT) == [
        ("person", "Okafor")
    ]


@pytest.mark.parametrize(
    "opening, name, mention",
    [
        ("Dr. {} saw the scan.", "Okafor", "okafor"),
        ("Dr. {} saw the scan.", "Li", "Li"),
        ("Dr. {} saw the scan.", "Ångström", "ångström"),
        ("Dear {},", "Anna Okafor", "anna okafor"),
    ],
)
def test_tags_lowercase_and_short_mentions_of_name_in_same_document(
    tagger, opening, name, mention
):
    body = f"It was clear. {mention} signed off."
    text = f"{opening.format(name)}\n{body}"
    assert extract_entities(tagger, text) == [("person", name), ("person", mention)]
    assert tagger.spans(pa.array([text, body]))[1] == []


def test_common_word_is_not_tagged_outside_entity(tagger):
    text = "She lives at 221 Baker Street. We went to see the street."
    assert extract_entities(tagger, text) == [("address", "221 Baker Street")]


def test_skip_edges_do_not_cross_documents(tagger):
    assert tagger.spans(pa.array([REPORT, "It was clear. Okafor signed off."]))[1] == []


def test_precision_and_recall_on_held_out_texts(tagger, small_tables):
    rng = random.Random(99)
    texts = read_sample_table(small_tables, "documents", "text")
    prose = [text[:800] for (text,) in texts if not re.search(r"\d", text)]
    expected, actual = set(), set()
    for doc_id, segments in enumerate(
        generate_labelled_text(text, rng) for text in prose
    ):
        labels = [label for segment, label in segments for _ in segment]
        expected |= {
            (doc_id, pos, label) for pos, label in enumerate(labels) if label != OUTSIDE
        }
        (spans,) = tagger.spans(pa.array(["".join(segment for segment, _ in segments)]))
        actual |= {
            (doc_id, pos, kind)
            for kind, start, end in spans
            for pos in range(start, end)
        }
    assert len(actual & expected) > 0.97 * len(actual)
    assert len(actual & expected) > 0.9 * len(expected)


def test_beliefs_match_exact_marginals_on_acyclic_graph():
    rng = np.random.default_rng(0)
    edges = (np.array([[0, 2], [1, 3]]), np.array([[0], [2]]))
    crf = SkipChainCrf(
        np.arange(4), rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3))
    )
    exact = np.zeros((3, 4))
    for labels in map(np.array, product(range(3), repeat=4)):
        score = crf.unary[labels, range(4)].sum()
        for potentials, (a, b) in zip(crf.pairwise, edges):
            score += potentials[labels[a], labels[b]].sum()
        exact[labels, range(4)] += np.exp(score)
    beliefs = crf.beliefs(Graph(np.arange(4)[None], edges))
    np.testing.assert_allclose(beliefs, exact / exact.sum(0))


def test_redacts_edge_case_rows(spark, tagger):
    text = "🌲 Dear Zoë Ångström,\nwe sent it to 221 Baker Street. Ask a@b.test or +1 555 010 9999."
    redacted = "🌲 Dear [PERSON],\nwe sent it to [ADDRESS]. Ask [EMAIL] or [PHONE]."
    actual = assert_columns_preserved(
        redact_pii(make_documents(spark, make_edge_case_rows(text)), tagger)
    )
    assert to_multiset(actual, "doc_id", "text") == Counter(
        make_edge_case_rows(redacted)
    )
    assert redact_pii(make_documents(spark, []), tagger).collect() == []


def test_report_on_sample_tables_does_not_flag_clean_documents(spark, medium_tables):
    texts = dict(read_sample_table(medium_tables, "documents", "doc_id", "text"))
    report = personal_data(spark, medium_tables).collect()
    assert len(report) == len(texts) and any(row.n_email for row in report)
    for row in report:
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in BASE_KINDS] == list(
            map(expected_spans.count, BASE_KINDS)
        )
        assert row.spans.startswith(expected_spans)
        assert not row.spans or re.search(r"\d", texts[row.doc_id])
