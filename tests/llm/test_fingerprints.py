"""Tests for the multiset hash: algebraic properties and parity with a reference implementation."""

import hashlib
import random

import pytest
from pyspark.sql.functions import array_repeat, col, lit

from marketflow.llm import fingerprints
from marketflow.llm.fingerprints import fingerprint
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    make_edge_case_rows,
    random_words,
)


def brute_force(text):
    digests = [
        hashlib.sha512(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    return [sum(2 * digest[lane] - 255 for digest in digests) for lane in range(64)]


def test_matches_brute_force_on_edge_case_rows(spark):
    rows = make_edge_case_rows("one\n\ntwo\none\n") + [(1, "line\n" * 20_000)]
    docs = fingerprints.with_fingerprints(make_documents(spark, rows))
    actual = assert_columns_preserved(
        docs.withColumn("hex", fingerprints.to_hex(col("fingerprint")))
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.fingerprint == brute_force(row.text)
        assert row.hex == "".join(f"{lane % 2**32:08x}" for lane in row.fingerprint)
    assert fingerprints.with_fingerprints(make_documents(spark, [])).collect() == []


def test_fingerprint_ignores_order_counts_duplicates_and_updates_incrementally(spark):
    def hash_text(text):
        return fingerprint(lit(text))

    max_fingerprint = array_repeat(lit(2**31 - 1), 64)
    overflowed = fingerprints.insert(max_fingerprint, lit("a"))
    checks = spark.range(1).select(
        hash_text("a\nb\nc") == hash_text("c\na\nb"),
        hash_text("a\nb") != hash_text("a\nb\nb"),
        fingerprints.insert(hash_text("a\nb"), lit("c\na")) == hash_text("a\na\nb\nc"),
        fingerprints.delete(hash_text("a\nb\nc"), lit("b")) == hash_text("a\nc"),
        fingerprints.delete(overflowed, lit("a")) == max_fingerprint,
    )
    assert all(checks.first())


def test_document_fingerprints_sum_to_corpus_fingerprint(spark):
    docs = fingerprints.with_fingerprints(
        make_documents(spark, [(1, "a\nb"), (2, None), (3, "c\na")])
    )
    (corpus_fingerprint,) = docs.agg(fingerprints.total(col("fingerprint"))).first()
    assert corpus_fingerprint == brute_force("a\na\nb\nc")


def test_similarity_approximates_paragraph_jaccard(spark):
    rng = random.Random(3)
    lines = [" ".join(random_words(rng, 6)) for _ in range(80)]
    shifts = [0, 4, 20, 40]
    pairs = [
        ("\n".join(lines[:40]), "\n".join(lines[shift : shift + 40]))
        for shift in shifts
    ]
    texts = spark.createDataFrame([*pairs, (None, ""), ("", "a")], "a string, b string")
    similarity = fingerprints.fingerprint_similarity(
        fingerprint(texts.a), fingerprint(texts.b)
    )
    actual = texts.select(similarity).collect()
    values = [value for (value,) in actual]
    assert values[:4] == pytest.approx(
        [(40 - shift) / (40 + shift) for shift in shifts], abs=0.15
    )
    assert [values[0], *values[4:]] == [1.0, 1.0, 0.0]
