"""Tests for language ID: accuracy on held-out documents and the effect of each signal."""

import random
import string
from collections import Counter

import pytest

from marketflow.llm.language import (
    fit_text_model,
    identify_language,
    filter_by_language,
    extract_language_signals,
)
from marketflow.llm.queries import languages, read_table
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    make_documents,
    read_sample_table,
)

# Two synthetic language samples of equal size, in which the word "tie" is equally likely.
ENGLISH = "the thing that tie"
GERMAN = "und einen zwar tie"
EITHER = "tie"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, ENGLISH), (2, GERMAN), (3, "unlabelled"), (4, None)]
    return fit_text_model(make_documents(spark, rows, lang=["en", "de-AT", None, "en"]))


def test_accuracy_on_held_out_documents(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    signal_exprs = ["text", "source AS host", "string(NULL) AS declared"]
    held_out_df = docs.filter("doc_id >= 500").selectExpr("lang", *signal_exprs)
    predictions = identify_language(
        held_out_df, fit_text_model(docs.filter("doc_id < 500"))
    ).collect()
    assert sum(row.language == row.lang for row in predictions) >= 0.99 * len(
        predictions
    )


def test_metadata_determines_language_only_for_ambiguous_text(spark, model):
    cases = [
        (ENGLISH * 3, "de", "a.known.com", "en"),
        (EITHER, "DE_ch", None, "de"),
        (EITHER, "en", None, "en"),
        (EITHER, None, "a.known.com", "de"),
        (EITHER, None, "new.known.com", "de"),
        (EITHER, None, "english.known.com", "en"),
        (EITHER, None, "unseen.com", "en"),
        (EITHER, None, "unseen.de", "de"),
        ("ελληνικά γράμματα", "en", "b.other.com", "und"),
        ("12 !?", "en", "b.other.com", "und"),
    ]
    cases += [(GERMAN, None, "a.known.com", "de")] * 60
    cases += [(ENGLISH, None, "b.other.com", "en")] * 120
    cases += [(ENGLISH, None, "english.known.com", "en")] * 15
    texts, declared, hosts, expected = map(list, zip(*cases))
    docs = make_documents(spark, enumerate(texts), declared=declared, host=hosts)
    predictions = sorted(
        assert_columns_preserved(identify_language(docs, model)), key=lambda r: r.doc_id
    )
    assert [row.language for row in predictions] == expected
    assert all(0 <= row.confidence <= 1 for row in predictions)


def test_filter_handles_edge_case_rows(spark, model):
    valid_rows = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, ENGLISH),
        (2, f"{ENGLISH} " * 100_000),
    ]
    docs = make_documents(
        spark, [*valid_rows, (1, GERMAN), (3, EITHER), (4, None), (5, ""), (None, "42")]
    )
    filtered_df = filter_by_language(docs, model, accepted=["en"])
    assert filtered_df.columns == docs.columns
    assert to_multiset(
        assert_columns_preserved(filtered_df), "doc_id", "text"
    ) == Counter(valid_rows)
    assert filter_by_language(make_documents(spark, []), model).collect() == []


def test_long_tail_languages_are_learned_identified_and_retained(spark):
    # Synthetic languages of 12 random words each. The last 86 have only one document each.
    rng = random.Random(0)
    codes = [f"q{i:03}" for i in range(150)]
    vocabularies = {
        code: ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(12)]
        for code in codes
    }

    def make_corpus(labels):
        texts = [" ".join(rng.choices(vocabularies[code], k=60)) for code in labels]
        return make_documents(spark, enumerate(texts), lang=labels)

    docs = make_corpus(codes + codes[:64] * 3)
    model = fit_text_model(docs)
    assert to_multiset(
        filter_by_language(docs, model).collect(), "lang"
    ) == to_multiset(docs.collect(), "lang")
    held_out_df = make_corpus(codes).selectExpr(
        "lang", "text", "lang AS declared", "'a.test' AS host"
    )
    predictions = (
        identify_language(held_out_df, model).filter("confidence >= 0.8").collect()
    )
    assert to_multiset(predictions, "lang", "language") == Counter(zip(codes, codes))


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents(spark, [(1, "some text"), (2, "...")], lang=[None, ""])
    assert [
        row.doc_id for row in filter_by_language(docs, fit_text_model(docs)).collect()
    ] == [1]


def test_extracts_language_signals_from_pages(spark):
    meta = '<meta http-equiv="Content-Language" content="es">'
    pages = [
        (
            "https://me@Shop.example.fr:80/a",
            "<html dir=ltr lang='fr-CA'><nav>Home</nav><p>Salut",
        ),
        ("no address", f"{meta}Hola"),
        (None, None),
    ]
    signals_df = extract_language_signals(
        spark.createDataFrame(pages, "url string, html string")
    )
    expected = [
        ("Salut", "fr", "Shop.example.fr"),
        ("Hola", "es", None),
        ("", None, None),
    ]
    assert signals_df.select("text", "declared", "host").collect() == expected


def test_report_on_sample_tables(spark, medium_tables):
    labels = dict(read_sample_table(medium_tables, "documents", "doc_id", "lang"))
    report = languages(spark, medium_tables).collect()
    assert len(report) == len(labels) + len(
        read_sample_table(medium_tables, "pages", "page_id")
    )
    is_correct = [
        row.language == labels.get(row.doc_id, row.declared) for row in report
    ]
    assert sum(is_correct) >= 0.99 * len(report)
