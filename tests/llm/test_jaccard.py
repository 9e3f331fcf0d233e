"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_set, lit

from marketflow.llm import tiles
from marketflow.llm.jaccard import drop_near_duplicates, find_jaccard_groups
from marketflow.llm.queries import similar_documents
from marketflow.llm.shingles import ShingleSets
from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    make_documents,
    make_edge_case_rows,
    random_words,
    read_sample_table,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size, 0) + 1) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def brute_force(rows, size, threshold):
    sets = [shingles(text, size) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    degrees = Counter()
    valid_indices = [
        n for n, (doc_id, _) in enumerate(rows) if doc_id is not None and sets[n]
    ]
    for a, b in combinations(sorted(valid_indices, key=lambda n: len(sets[n])), 2):
        overlap = (
            len(sets[a] & sets[b])
            if len(sets[a]) >= 0.99 * threshold * len(sets[b])
            else 0
        )
        if (
            overlap
            and Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap)
            >= min_similarity
        ):
            degrees.update((a, b))
            merged = components[rows[a][0]] | components[rows[b][0]]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(sets[n]), min(components[i]), degrees[n])
        for n, (i, _) in enumerate(rows)
    ]


def make_near_duplicates(rng):
    """Generate edit chains from texts of varying length, so many pairs fall near any threshold."""
    texts, common_suffix = [], random_words(rng, 40)
    for length in [*range(1, 30, 2), 45, 70, 110, 170, 260, 400]:
        variants = [
            random_words(rng, length) + (common_suffix if length % 5 == 0 else [])
        ]
        for _ in range(60 if length == 170 else 12):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            inserted = random_words(rng, rng.randint(0, 1 + length // 12))
            words[pos : pos + rng.randint(0, 1)] = inserted
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    texts += [texts[200].replace("k", "K").replace(" ", "\n ")] * 150
    return list(zip(rng.sample(range(-200, 900), len(texts)), texts))


@pytest.mark.parametrize(
    ("size", "threshold", "block"), [(4, 0.85, 8), (5, 0.8, 512), (1, 0.5, 20)]
)
def test_matches_brute_force_on_near_duplicates_and_edge_case_rows(
    spark, size, threshold, block
):
    rows = make_near_duplicates(random.Random(size))
    rows += make_edge_case_rows(rows[0][1]) + [
        (5000, make_edge_case_rows("another ending")[4][1])
    ]
    actual = find_jaccard_groups(
        make_documents(spark, rows), size, threshold, block
    ).collect()
    assert to_multiset(actual, *COLUMNS) == Counter(brute_force(rows, size, threshold))


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    rows = [(7, "a b c d"), (3, "a b c d e"), (3, "a b c d e"), (9, "a b c f g")]
    rows += [(None, "a b c d"), (None, "a b c d"), (1, None), (2, None)]
    docs = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs, shingle=1, threshold=0.8)
    assert deduped_df.columns == docs.columns
    assert to_multiset(
        assert_columns_preserved(deduped_df), "doc_id", "text"
    ) == Counter(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference():
    texts = [text for _, text in make_near_duplicates(random.Random(1))[190:250]]
    bitmaps = ShingleSets.of(pa.array(texts), 4).bitmaps(128)
    for a, b in combinations(range(len(texts)), 2):
        symmetric_difference = shingles(texts[a], 4) ^ shingles(texts[b], 4)
        assert np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum() <= len(
            symmetric_difference
        )


def test_report_on_sample_tables(spark, medium_tables):
    expected = brute_force(
        read_sample_table(medium_tables, "documents", "doc_id", "text"), 4, 0.85
    )
    assert to_multiset(
        similar_documents(spark, medium_tables).collect(), *COLUMNS
    ) == Counter(expected)


def test_link_counts_include_each_exact_and_near_duplicate_row(spark):
    text = " ".join(random_words(random.Random(8), 120))
    docs = make_documents(spark, [(1, text)] * 3 + [(2, f"{text} more")])
    actual = find_jaccard_groups(docs).collect()
    assert to_multiset(actual, "doc_id", "component_id", "n_links") == {
        (1, 1, 3): 3,
        (2, 1, 3): 1,
    }


@pytest.mark.parametrize(("size", "threshold", "block"), [(4, 0.85, 3), (1, 0.7, 6)])
def test_components_are_unchanged_without_link_counting(spark, size, threshold, block):
    rows = make_near_duplicates(random.Random(size))
    # Each sliding window matches only adjacent windows, most of which fall in distant blocks.
    words = random_words(random.Random(0), 400)
    rows += [
        (2000 + step, " ".join(words[6 * step : 6 * step + 100])) for step in range(50)
    ]
    rows += [(None, rows[0][1]), (3000, None), rows[-1]]
    docs = make_documents(spark, rows)
    actual = find_jaccard_groups(
        docs, size, threshold, block, count_links=False
    ).collect()
    assert Counter(actual) == Counter(
        row[:3] for row in brute_force(rows, size, threshold)
    )


def test_component_is_paired_only_with_records_outside_it(spark):
    records = spark.range(1003).selectExpr(
        "id AS doc_id",
        "id AS hash",
        "id AS digest",
        "0 neighbourhood",
        "0 band",
        "1 copies",
    )
    texts = records.selectExpr(*tiles.ROW_KEY_COLUMNS, "'' AS text")
    blocked = tiles.assign_blocks(records.withColumn("bytes", lit(1)), block=10)
    assert tiles.members(tiles.schedule_all_pairs(blocked), texts).count() == 101 * 1003
    assert (
        tiles.members(tiles.schedule_adjacent_pairs(blocked), texts).count() < 3 * 1003
    )

    components = spark.range(1000).selectExpr("id AS node", "0L AS component")
    members = tiles.members(
        tiles.schedule_cross_component_pairs(blocked, components, block=10), texts
    )
    tiles_df = members.groupBy(*tiles.TILE_KEY_COLUMNS).agg(
        collect_set("doc_id").alias("ids")
    )
    tile_doc_ids = [set(row.ids) for row in tiles_df.collect()]
    assert len(tile_doc_ids) == 101 and set().union(*tile_doc_ids) == set(range(1003))
    assert all(tile >= {1000, 1001, 1002} and len(tile) <= 13 for tile in tile_doc_ids)
