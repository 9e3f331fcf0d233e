"""Tests for source mixing: targets against a water-filling reference, and sampling guarantees."""

import math
import random
from collections import Counter

import pytest

from marketflow.llm.mixing import cyclic_weights, fixed_weights, mix, plan_mix
from marketflow.llm.queries import source_mix
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    read_sample_table,
)


def expected_target_sizes(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        level = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if weights[name] * level > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weights[name] * level for name in uncapped}
        capped |= newly_capped


def assert_valid_plan(plan, texts_and_sources):
    sizes = Counter()
    for text, source in texts_and_sources:
        sizes[source] += len((text or "").encode().split())
    assert len(plan) == len(texts_and_sources)
    for source, target in expected_target_sizes(sizes).items():
        rows = [row for row in plan if row.source == source]
        rate = target / max(sizes[source], 1)
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row["size"] for row in rows
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    rows = [(n, "word " * rng.choice([0, 30, 30, 30, 200, 900])) for n in range(900)]
    rows += make_edge_case_rows("a repeated row")
    names = ["big", "Zeta", "ü", "￿", "🌲", "", None]
    weights = [50, 1, 9, 2, 9, 4, 20]
    sources = rng.choices(names, weights, k=len(rows))
    return [*rows, (-1, None)], [*sources, "wordless"]


def test_sources_meet_targets_regardless_of_partitioning(spark, corpus):
    rows, sources = corpus
    docs = make_documents(spark, rows, source=sources)
    weights = cyclic_weights((5, 2, 1))
    plan = plan_mix(docs, weights).collect()
    assert_valid_plan(
        plan, [(text, source) for (_, text), source in zip(rows, sources)]
    )

    mixed = assert_columns_preserved(mix(docs.repartition(5, "text"), weights))
    assert to_multiset(mixed, "doc_id") == to_multiset(
        [row for row in plan for _ in range(row.copies)], "doc_id"
    )
    assert {row["copy"] for row in mixed} == {1, 2, 3}


def test_excludes_unweighted_sources_and_respects_epoch_cap(spark):
    docs = make_documents(
        spark, [(1, "a"), (1, "a"), (2, "b " * 99)], source=[None, None, "other"]
    )
    mixed = mix(docs, fixed_weights({None: 1.0}), most_epochs=2).collect()
    assert to_multiset(mixed, "doc_id", "copy") == {(1, 1): 2, (1, 2): 2}


def test_duplicate_rows_are_upsampled_evenly(spark):
    rows = [(1, "a")] * 1000 + [(2, "b " * 1000)]
    sources = ["repeats"] * 1000 + ["other"]
    docs = make_documents(spark, rows, source=sources, row=sources, copies=sources)
    mixed = mix(docs, fixed_weights({"repeats": 3.0, "other": 1.0})).filter(
        "doc_id = 1"
    )
    assert to_multiset(assert_columns_preserved(mixed), "row", "copies", "copy") == {
        ("repeats", "repeats", 1): 1000,
        ("repeats", "repeats", 2): 500,
    }


def test_empty_input_returns_no_rows(spark):
    assert mix(make_documents(spark, []), cyclic_weights((5, 2, 1))).collect() == []


def test_report_on_sample_tables(spark, medium_tables):
    plan = source_mix(spark, medium_tables).collect()
    assert_valid_plan(
        plan, read_sample_table(medium_tables, "documents", "text", "source")
    )
