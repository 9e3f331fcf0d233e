"""Tests for the array kernels against word-by-word Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketflow.llm.batches import blank_non_matching, iter_chunk_slices
from marketflow.llm.words import (
    ALPHANUMERIC_BYTE_TABLE,
    WHITESPACE_BYTE_TABLE,
    Words,
    hash_ngrams,
    sliding_minimum,
)

TEXTS = st.lists(st.text("abAB1 \n\x0b\x00,é\xa0🌲", max_size=60), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_equivalent_regex(texts):
    for byte_table, pattern in (
        (WHITESPACE_BYTE_TABLE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_BYTE_TABLE, r"[0-9A-Za-z\x80-\U0010FFFF]+"),
    ):
        words = Words.split(pa.array(["cut off", *texts])[1:], byte_table)
        expected = [re.findall(pattern, text) for text in texts]
        joined = words.phrases(words.bounds[:-1], words.bounds[1:])
        assert joined.to_pylist() == list(map(" ".join, expected))

        all_words = [word for doc_words in expected for word in doc_words]
        bigrams = list(zip(all_words, all_words[1:]))
        hashes = hash_ngrams(words.hashes(), 2).tolist()[: len(bigrams)]
        assert len(set(bigrams)) == len(set(hashes)) == len(set(zip(bigrams, hashes)))


def test_word_hashes_depend_on_chunk_order_and_trailing_null_bytes():
    first, second = "a" * 8, "b" * 8
    words = [
        first + second,
        second + first,
        first * 2 + second,
        first + second + first,
        "a",
        "a\0",
    ]
    assert len(
        set(Words.split(pa.array(words), WHITESPACE_BYTE_TABLE).hashes())
    ) == len(words)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[start : start + width]) for start in range(len(values))]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_chunks_cover_batch_and_support_regex_filtering():
    texts = pa.array(["one 1", "", "a much longer text", "two 2", "three"])
    chunks = [
        blank_non_matching(texts[chunk_slice], r"\d")
        for chunk_slice in iter_chunk_slices(texts, 8)
    ]
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk] == [
        "one 1",
        "",
        "",
        "two 2",
        "",
    ]
