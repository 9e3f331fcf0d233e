"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from marketflow.llm.decontamination import measure_contamination, drop_contaminated
from marketflow.llm.queries import benchmark_overlap
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    random_words,
    read_sample_table,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 13, 0) + 1 if words else 0):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        contaminated = len(hit_positions) > 0 and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(matched_ids - {None})
        ), contaminated


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_matches_brute_force_for_all_item_lengths(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("marketflow.llm.rows.BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(broadcast_rows)
    item_words = [random_words(rng, length) for length in [*range(1, 17), 40, 90]]
    item_words += [["la"] * 30, ["tic", "tac"] * 5, item_words[-1][20:70]]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(item_words)]
    items += [
        (3, items[15][1]),
        items[16],
        (None, items[14][1]),
        (50, None),
        (51, "?!"),
    ]
    rows = []
    for doc_id in range(300):
        words = random_words(rng, rng.choice([0, 3, 200]))
        for leaked_words in rng.choices(item_words, k=2):
            words += leaked_words[rng.choice([0, 0, 1, 9]) :][
                : rng.choice([12, 13, 14, 99])
            ]
        rows.append(
            (doc_id, rng.choice([" ", ", ", "_"]).join(words).replace("k", "K"))
        )
    rows += [(5, items[17][1]), *make_edge_case_rows(items[16][1])]

    results = measure_contamination(
        make_documents(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in results
    ]
    assert Counter(actual) == Counter(brute_force(rows, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [
        (1, "leak" + " a" * 19),
        (1, "leak" + " a" * 20),
        (None, "leak"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        make_documents(spark, rows), spark.createDataFrame([(1, "Leak!")], ITEMS_SCHEMA)
    )
    assert to_multiset(assert_columns_preserved(clean_df), "doc_id", "text") == Counter(
        rows[1::2]
    )


def test_handles_empty_documents_or_benchmark(spark):
    empty_df = spark.createDataFrame([], ITEMS_SCHEMA)
    single_item_df = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert drop_contaminated(make_documents(spark, [(1, "a")]), empty_df).count() == 1
    assert drop_contaminated(make_documents(spark, []), single_item_df).count() == 0


def test_overlap_report_matches_brute_force_on_sample_tables(spark, medium_tables):
    rows = read_sample_table(medium_tables, "documents", "doc_id", "text")
    items = read_sample_table(medium_tables, "benchmark", "item_id", "text")

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (*fields, len(ids), hash_ids(ids), contaminated)
        for *fields, ids, contaminated in brute_force(rows, items)
    ]
    report_df = benchmark_overlap(spark, medium_tables)
    assert any(contaminated for *_, contaminated in expected)
    assert to_multiset(report_df.collect(), *report_df.columns) == Counter(expected)
