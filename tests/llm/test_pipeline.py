"""End-to-end tests for the corpus pipeline. The injected email address is fictitious."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from marketflow.llm import fingerprints, queries
from marketflow.plans.staging import stage
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents,
    read_sample_table,
)


def test_each_stage_handles_its_injected_rows_and_keeps_valid_rows(spark, small_tables):
    sample = read_sample_table(
        small_tables, "documents", "doc_id", "text", "lang", "source"
    )
    words = " ".join(text for _, text, lang, _ in sample if lang == "en").split()[::-1]
    words = [word for word in words if word.isalpha() and word.islower()]
    first, second, third = (
        " ".join(words[start : start + 300]) for start in (0, 300, 600)
    )
    benchmark_text = max(
        (text for (text,) in read_sample_table(small_tables, "benchmark", "text")),
        key=len,
    )
    injected = [
        (9000, first),
        (9000, first),
        (9001, None),
        (9002, "12 34 !!"),
        (9003, f"{first} and so on"),
        (9004, benchmark_text),
        (9005, f"{second} ann@mail.example"),
        (None, third),
    ]
    rows = [(doc_id, text) for doc_id, text, _, _ in sample] + injected
    langs, sources = (
        [row[i] for row in sample] + [None] * len(injected) for i in (2, 3)
    )
    docs = make_documents(spark, rows, lang=langs, source=sources)

    dropped = {}
    before = Counter(doc_id for doc_id, _ in rows)
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs.dtypes
        docs = stage(transform(spark, docs, small_tables))
        assert docs.dtypes == input_dtypes
        output_rows = assert_columns_preserved(docs)
        after = Counter(row.doc_id for row in output_rows)
        dropped[name], before = before - after, after

    dropped_injected = {
        name: [n for n, _ in injected[1:] if n in ids] for name, ids in dropped.items()
    }
    assert list(dropped_injected.values()) == [[9001, 9002], [9000, 9003], [9004], []]
    assert dropped["language_id"].total() <= 4 and len(output_rows) > 0.8 * len(rows)
    texts = {row.doc_id: (row.text, row.n_chars) for row in output_rows}
    assert texts[9000] == (first, len(first))
    assert texts[9005] == (f"{second} [EMAIL]", len(second) + 8)

    mixed = assert_columns_preserved(
        corpus_pipeline.STAGES[-1][1](spark, docs, small_tables)
    )
    assert set(Counter(row.doc_id for row in mixed).values()) <= {1, 2, 3}
    assert {row.doc_id for row in mixed} < set(texts)


def test_empty_corpus_returns_no_rows(spark, small_tables, tmp_path):
    for table in ("documents", "benchmark"):
        empty_df = queries.read_table(spark, small_tables, table).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def fingerprinted(spark, folder):
    return fingerprints.with_fingerprints(
        queries.read_table(spark, folder, "documents")
    )


@pytest.mark.parametrize(
    "query", [fingerprinted, queries.source_mix, queries.license_findings]
)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, small_tables, capsys, query
):
    query(spark, small_tables).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", plan)
