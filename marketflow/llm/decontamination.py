"""Detect benchmark passages in training documents using winnowing.

In each sliding window of word n-grams, the n-gram with the minimum hash is selected as a
fingerprint. Selection depends only on the words in the window, so a document and a benchmark item
that share a span of the guarantee length also share a fingerprint (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Fingerprints are joined, and each match is extended word by word in both
directions.

The corpus is scanned once and never shuffled: a task emits a fingerprint and its context only if it
passes a fixed-size membership filter built from the benchmark's fingerprints.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    least,
    lit,
    reverse,
    sort_array,
    split,
    zip_with,
)

from marketflow.llm import rows
from marketflow.llm.batches import build_list_array, build_struct_array, make_text_udf
from marketflow.llm.words import (
    ALPHANUMERIC_BYTE_TABLE,
    Sieve,
    Words,
    hash_ngrams,
    splitmix64,
    sliding_minimum,
)
from marketflow.plans.staging import stage

# ``guarantee`` is the span length the fingerprint was selected for. ``before`` and ``onward``
# hold the context words on either side of the n-gram's start position.
_WINNOWED_SCHEMA = (
    "n_words long, marks array<struct<"
    "fingerprint: long, guarantee: long, position: long, before: string, onward: string>>"
)


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    is *matched* if it lies in an occurrence of ``window`` consecutive words of an item, or of all
    words of a shorter item. For each row, returns ``doc_id``, ``key`` (its ``rows.row_key``),
    ``n_words``, ``n_hit`` (the matched word count), the sorted ``item_ids``, and ``contaminated``,
    which is true if there are matches and they cover at least ``least_percent`` of the words.

    Each row is evaluated on its own text, even if its id is null or duplicated. Texts without words
    match nothing. Item ids are deduplicated; an item with a null id can match but is not listed.
    Empty input produces empty output. All other columns are ignored, regardless of name.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    winnow_items = make_text_udf(
        partial(_winnow_items, window=window), _WINNOWED_SCHEMA
    )
    items = benchmark.select(
        "item_id", winnow_items(rows.sanitize_text()).alias("found")
    )
    min_match_length = least("found.n_words", lit(window)).alias("needed")
    items = items.select("item_id", min_match_length, inline("found.marks")).drop(
        "position"
    )
    items = stage(items.distinct())

    guarantees = items.agg(collect_set("guarantee")).first()[0]
    sieve = Sieve.of(items, "fingerprint")
    winnow_docs = partial(
        _winnow_documents, window=window, guarantees=guarantees, sieve=sieve
    )
    winnowed = make_text_udf(winnow_docs, _WINNOWED_SCHEMA)(rows.sanitize_text()).alias(
        "found"
    )
    fingerprinted_docs = docs.select("doc_id", rows.row_key().alias("key"), winnowed)
    fingerprinted_docs = stage(fingerprinted_docs.select("doc_id", "key", "found.*"))

    candidates = fingerprinted_docs.filter("size(marks) > 0").dropDuplicates(["key"])
    doc_fingerprints = candidates.select("key", inline("marks"))
    matches = _count_matched_words(
        _find_matching_spans(doc_fingerprints, rows.broadcast_if_small(items))
    )
    n_hit = coalesce("n_hit", lit(0))
    return fingerprinted_docs.join(matches, "key", "left").select(
        "doc_id",
        "key",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= least_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination` and return the rest unchanged."""
    report = measure_contamination(docs, benchmark, window, least_percent)
    return rows.anti_join_keys(docs, rows.row_key(), report.filter("contaminated"))


def _find_matching_spans(doc_fingerprints: DataFrame, items: DataFrame) -> DataFrame:
    """Join on fingerprint, extend each match in both directions, and filter by minimum length."""
    renamed_items = items.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    left_length = _common_prefix_length(
        reverse(_split_words("before")), reverse(_split_words("item_before"))
    )
    right_length = _common_prefix_length(
        _split_words("onward"), _split_words("item_onward")
    )
    spans = doc_fingerprints.join(renamed_items, "fingerprint").select(
        "key",
        "item_id",
        "needed",
        (col("position") - left_length).alias("start"),
        (col("position") + right_length).alias("end"),
    )
    return spans.filter("end - start >= needed")


def _split_words(column: str) -> Column:
    return array_remove(split(column, " "), "")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays."""
    is_equal = zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    return array_position(array_append(is_equal, False), False) - 1


def _count_matched_words(spans: DataFrame) -> DataFrame:
    """Count the words in the union of each document's spans and collect the matching item ids."""
    preceding_rows = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_start = greatest("start", F.max("end").over(preceding_rows))
    coverage = spans.withColumn("fresh", greatest(col("end") - uncovered_start, lit(0)))
    return coverage.groupBy("key").agg(
        F.sum("fresh").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _winnow_items(texts: pa.Array, window: int) -> pa.StructArray:
    """Fingerprint benchmark items.

    Items shorter than ``window`` need denser fingerprints. Their guarantee lengths are rounded down
    to a power of two to limit the number of distinct lengths.
    """
    words = Words.split(texts, ALPHANUMERIC_BYTE_TABLE.lower())
    counts = np.maximum(words.counts(), 1)
    guarantees = np.where(
        counts >= window, window, 1 << np.log2(counts).astype(np.int64)
    )
    entries = _compute_fingerprints(words, np.unique(guarantees).tolist())
    return _with_context(
        words, entries[:, entries[1] == guarantees[words.owners[entries[2]]]], window
    )


def _winnow_documents(
    texts: pa.Array, window: int, guarantees: list[int], sieve: Sieve
) -> pa.StructArray:
    words = Words.split(texts, ALPHANUMERIC_BYTE_TABLE.lower())
    entries = _compute_fingerprints(words, guarantees)
    return _with_context(words, entries[:, sieve.holds(entries[0])], window)


def _compute_fingerprints(words: Words, guarantees: list[int]) -> np.ndarray:
    """Return a (3, n) array of fingerprints, guarantee lengths and starting word indices."""
    hashes = words.hashes()
    remaining_words = words.room()
    position_mask = np.uint64(0xFFFFFFFF)
    entries = [np.empty((3, 0), np.int64)]
    for guarantee in guarantees:
        ngram_size = guarantee // 2 + 1
        ngram_hashes = hash_ngrams(hashes, ngram_size)
        # Pack the position into the low 32 bits so the minimum retains it and ties pick the leftmost.
        packed = ngram_hashes & ~position_mask | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        minima = sliding_minimum(packed, guarantee - ngram_size + 1)[
            remaining_words >= guarantee
        ]
        positions = (minima & position_mask).astype(np.int64)
        positions = positions[np.diff(positions, prepend=-1) != 0]
        fingerprints = splitmix64(ngram_hashes[positions] + np.uint64(guarantee)).view(
            np.int64
        )
        entries.append(
            np.stack([fingerprints, np.full(len(positions), guarantee), positions])
        )
    return np.concatenate(entries, axis=1)


def _with_context(words: Words, entries: np.ndarray, window: int) -> pa.StructArray:
    """Attach enough context on both sides of each fingerprint to verify any window containing it."""
    fingerprints, guarantees, positions = np.ascontiguousarray(
        entries[:, np.argsort(entries[2])]
    )
    text_indices = words.owners[positions]
    entries_by_text = build_list_array(
        text_indices,
        len(words.counts()),
        fingerprint=fingerprints,
        guarantee=guarantees,
        position=words.place_in_text(positions),
        before=words.phrases(
            np.maximum(positions - window + 1, words.bounds[text_indices]), positions
        ),
        onward=words.phrases(
            positions, np.minimum(positions + window, words.bounds[text_indices + 1])
        ),
    )
    return build_struct_array(n_words=words.counts(), marks=entries_by_text)
