"""Tests for substring deduplication against a brute-force index of all word windows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from marketflow.llm.queries import repeated_passages
from marketflow.llm.substrings import deduplicate_substrings
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    random_words,
    read_sample_table,
)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force(rows, window):
    def hash_windows(words):
        return enumerate(
            hash(tuple(words[n : n + window])) for n in range(len(words) - window + 1)
        )

    min_doc_id_by_hash = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for _, window_hash in hash_windows(tokenize(text)):
            min_doc_id_by_hash.setdefault(window_hash, doc_id)
    for doc_id, text in rows:
        words, removed_positions = tokenize(text), set()
        for start, window_hash in hash_windows(words if doc_id is not None else []):
            if min_doc_id_by_hash[window_hash] < doc_id:
                removed_positions.update(range(start, start + window))
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), kept_text


@pytest.mark.parametrize("window", [1, 7, 50])
def test_matches_brute_force_on_shared_passages_and_edge_case_rows(spark, window):
    rng = random.Random(window)
    passages = [
        random_words(rng, length) for length in (window - 1, window, window + 1, 9, 130)
    ]
    passages += [["la"] * 70, ["tic", "tac"] * 40]
    rows = []
    for doc_id in rng.sample(range(-100, 100), 120):
        parts = [
            random_words(rng, rng.randint(0, 20)) + rng.choice(passages)
            for _ in range(3)
        ]
        rows.append(
            (doc_id, "".join(w + rng.choice("  \n\t") for part in parts for w in part))
        )
    rows += [(rows[0][0], rows[1][1]), *make_edge_case_rows(rows[2][1])]

    actual = assert_columns_preserved(
        deduplicate_substrings(make_documents(spark, rows), window)
    )
    summary = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(tokenize(r.kept_text)))
        for r in actual
    ]
    assert Counter(summary) == Counter(brute_force(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\n\nb c  d\te\n f")]
    (actual,) = (
        deduplicate_substrings(make_documents(spark, rows), 3)
        .filter("doc_id = 2")
        .collect()
    )
    assert (actual.kept_text, actual.removed) == (" a\n\ne\n f", [(1, 4)])


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_documents(spark, [])).collect() == []


def test_report_on_sample_tables(spark, medium_tables):
    expected = brute_force(
        read_sample_table(medium_tables, "documents", "doc_id", "text"), 50
    )
    digests = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    ]
    report = repeated_passages(spark, medium_tables)
    assert to_multiset(report.collect(), *report.columns) == Counter(digests)
