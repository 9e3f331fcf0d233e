"""Exact substring deduplication across documents using super-k-mer partitioning.

A window's *minimiser* is the minimum hash of the word n-grams it contains, so identical windows
have the same minimiser. Consecutive windows usually share a minimiser, and each such *run* of
windows is shuffled to the minimiser's bucket as a single string. This shuffles about three times
the corpus size, compared with fifty times for individual windows. Each bucket is then sorted to
find duplicate windows by comparing words rather than hashes, so the result is exact (based on
Deorowicz et al., "KMC 2", 2015).

Two techniques limit bucket skew. Frequent n-grams have the lowest priority as minimisers, so the
many different contexts of a common line do not all land in one bucket. Runs are also deduplicated
before and after the shuffle, so a common passage is shuffled only once per batch of documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnotnull, struct
from pyspark.sql.pandas.types import from_arrow_schema

from marketflow.llm import rows
from marketflow.llm.batches import merge_ranges, iter_chunk_slices, make_text_udf
from marketflow.llm.words import (
    WHITESPACE_BYTE_TABLE,
    Sieve,
    Words,
    hash_ngrams,
    splitmix64,
    sliding_minimum,
)
from marketflow.plans.staging import stage

_MINIMISER_WORDS = 6
# Bytes of input text per batch of packed runs and per bucket, respectively.
_SHUFFLE_BATCH_BYTES = 16 << 20
_BUCKET_BYTES = 3 << 20
_COMPRESSION_LEVEL = 4
# A frequent n-gram must meet both the batch and corpus thresholds. At most 2^22 can qualify.
_MIN_BATCH_FREQUENCY = 8
_MIN_FREQUENCY_PER_BYTE = 2.0**-23

_SPAN_FIELDS = [
    ("id", pa.int64()),
    ("hash", pa.int64()),
    ("start", pa.int64()),
    ("end", pa.int64()),
]
_SPAN_SCHEMA = pa.schema(_SPAN_FIELDS)
# A null "words" value marks a run already identified as a duplicate.
_RUN_SCHEMA = pa.schema(
    [*_SPAN_FIELDS, ("minimiser", pa.uint64()), ("words", pa.string())]
)


def deduplicate_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace, and windows are compared on the original input. Adds
    ``n_words``, ``n_removed``, ``removed`` (zero-based, end-exclusive word ranges) and
    ``kept_text``, which preserves the whitespace of the remaining words.

    Texts shorter than one window are unchanged. Duplicates within a document or between rows with
    the same id are kept. Rows with a null id are neither deduplicated nor matched against.
    A null text has zero words, and duplicate rows get identical results.
    Empty input gives empty output. Other columns pass through unless named like an output column.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    ngram_size = min(_MINIMISER_WORDS, window)
    texts = docs.select(rows.row_key().alias("key"), rows.sanitize_text().alias("text"))
    texts = texts.select("key.*", "text").where("id IS NOT NULL")
    corpus_bytes, frequent_ngrams = _find_frequent_ngrams(texts, ngram_size)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * (
        corpus_bytes // (num_partitions * _BUCKET_BYTES) + 1
    )

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shuffle_batch in (
                batch[s] for s in iter_chunk_slices(batch["text"], _SHUFFLE_BATCH_BYTES)
            ):
                chunks = (
                    shuffle_batch[s] for s in iter_chunk_slices(shuffle_batch["text"])
                )
                runs = pa.concat_batches(
                    [
                        _find_minimiser_runs(chunk, window, ngram_size, frequent_ngrams)
                        for chunk in chunks
                    ]
                )
                yield _pack_runs(runs, num_buckets)

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_bucket_duplicates(batches, window)

    packets = texts.mapInArrow(build_packets, "bucket int, size long, packed binary")
    partitioned = packets.repartitionById(num_partitions, "bucket")
    spans = partitioned.groupBy("bucket").applyInArrow(
        find_duplicates, from_arrow_schema(_SPAN_SCHEMA)
    )
    spans_by_doc = spans.groupBy(struct("id", "hash").alias("key")).agg(
        collect_list(struct("start", "end")).alias("removed")
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>, "
        "kept_text string",
    )
    return rows.with_struct_fields(
        rows.join_results(docs, spans_by_doc),
        remove_spans_udf(rows.sanitize_text(), "removed"),
    )


def _find_frequent_ngrams(texts: DataFrame, ngram_size: int) -> tuple[int, Sieve]:
    """Return the corpus byte size and frequent n-grams. Both affect partitioning, not results."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text in (batch["text"] for batch in batches if batch.num_rows):
            chunks = (
                Words.split(text[s], WHITESPACE_BYTE_TABLE)
                for s in iter_chunk_slices(text)
            )
            hashes = [
                hash_ngrams(words.hashes(), ngram_size)[words.room() >= ngram_size]
                for words in chunks
            ]
            hashes = np.concatenate(hashes).view(np.int64)
            hashes.sort()
            lag = _MIN_BATCH_FREQUENCY - 1
            repeated_hashes = hashes[lag:][hashes[lag:] == hashes[:-lag]]
            frequent_hashes, excess_counts = np.unique(
                repeated_hashes, return_counts=True
            )
            batch_bytes = pc.sum(pc.binary_length(text)).as_py()
            keys = pa.array([None, *frequent_hashes.tolist()], pa.int64())
            yield pa.record_batch(
                {"gram": keys, "count": np.append(batch_bytes, excess_counts + lag)}
            )

    counts = texts.select("text").mapInArrow(count_ngrams, "gram long, count long")
    counts = stage(counts.groupBy("gram").agg(F.sum("count").alias("count")))
    corpus_bytes = counts.where("gram IS NULL").agg(F.sum("count")).first()[0] or 0
    frequent_ngrams = counts.where(
        isnotnull("gram") & (col("count") >= corpus_bytes * _MIN_FREQUENCY_PER_BYTE)
    )
    return corpus_bytes, Sieve.of(frequent_ngrams, "gram")


def _find_minimiser_runs(
    texts: pa.RecordBatch, window: int, ngram_size: int, frequent_ngrams: Sieve
) -> pa.RecordBatch:
    """Return the maximal runs of consecutive windows that share a minimiser."""
    words = Words.split(texts["text"], WHITESPACE_BYTE_TABLE)
    hashes = hash_ngrams(words.hashes(), ngram_size)
    ranks = hashes >> np.uint64(1) | frequent_ngrams.holds(hashes).astype(
        np.uint64
    ) << np.uint64(63)
    window_starts = np.flatnonzero(words.room() >= window)
    minimisers = sliding_minimum(ranks, window - ngram_size + 1)[window_starts]
    is_run_start = words.place_in_text(window_starts) == 0
    is_run_start[1:] |= minimisers[1:] != minimisers[:-1]
    starts = window_starts[is_run_start]
    ends = window_starts[np.roll(is_run_start, -1)] + window
    doc_indices = words.owners[starts]
    doc_offsets = words.place_in_text(starts)
    span_columns = [
        texts["id"].take(doc_indices),
        texts["hash"].take(doc_indices),
        doc_offsets,
        doc_offsets + ends - starts,
    ]
    return pa.record_batch(
        [*span_columns, minimisers[is_run_start], words.phrases(starts, ends)],
        schema=_RUN_SCHEMA,
    )


def _pack_runs(runs: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Build one compressed packet per bucket. Known duplicates are spread evenly, without text."""
    candidates, duplicates = _split_duplicate_runs(runs)
    duplicates = duplicates.drop_columns("words")
    duplicates = duplicates.append_column(
        "words", pa.nulls(len(duplicates), pa.string())
    )
    packets = []
    codec = pa.Codec("zstd", _COMPRESSION_LEVEL)
    for batch, bucket_key in ((candidates, "minimiser"), (duplicates, "id")):
        bucket_ids = splitmix64(batch[bucket_key].to_numpy()) % np.uint64(num_buckets)
        order = np.argsort(bucket_ids, kind="stable")
        unique_buckets, offsets = np.unique(bucket_ids[order], return_index=True)
        for bucket, row_indices in zip(
            unique_buckets.tolist(), np.split(order, offsets[1:])
        ):
            payload = batch.take(row_indices).serialize()
            compressed = codec.compress(payload, asbytes=True)
            packets.append(
                {"bucket": bucket, "size": payload.size, "packed": compressed}
            )
    schema = pa.schema(
        [("bucket", pa.int32()), ("size", pa.int64()), ("packed", pa.binary())]
    )
    return pa.RecordBatch.from_pylist(packets, schema)


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in one bucket. Only distinct runs are held in memory."""
    candidates = pa.RecordBatch.from_pylist([], _RUN_SCHEMA)
    for packets in batches:
        payloads = (
            pa.decompress(p["packed"], p["size"], "zstd") for p in packets.to_pylist()
        )
        runs = pa.concat_batches(
            [
                candidates,
                *[
                    pa.ipc.read_record_batch(payload, _RUN_SCHEMA)
                    for payload in payloads
                ],
            ]
        )
        candidates, duplicates = _split_duplicate_runs(runs)
        yield duplicates.select(_SPAN_SCHEMA.names)

    _, minimiser_codes = np.unique(
        candidates["minimiser"].to_numpy(), return_inverse=True
    )
    shared_codes = minimiser_codes[
        _has_smaller_id_in_group(minimiser_codes, candidates["id"].to_numpy())
    ]
    yield _find_duplicate_windows(
        candidates.filter(np.isin(minimiser_codes, shared_codes)), window
    )


def _split_duplicate_runs(
    runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split runs into distinct candidates that still need checking and whole-run duplicates."""
    codes = runs["words"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    is_duplicate = pc.or_(
        _has_smaller_id_in_group(codes, runs["id"].to_numpy()), runs["words"].is_null()
    )
    spans = pa.table(runs.select(_SPAN_SCHEMA.names)).append_column(
        "row", [np.arange(len(runs))]
    )
    grouped_spans = spans.filter(pc.invert(is_duplicate)).group_by(
        _SPAN_SCHEMA.names, use_threads=False
    )
    candidate_indices = grouped_spans.aggregate([("row", "min")])["row_min"].to_numpy()
    return runs.take(candidate_indices), runs.filter(is_duplicate)


def _find_duplicate_windows(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return spans of consecutive windows in these runs that also occur under a smaller id."""
    words = Words.split(runs["words"], WHITESPACE_BYTE_TABLE)
    ranks = pc.split_pattern(runs["words"], " ").flatten().dictionary_encode().indices
    ranks = ranks.to_numpy().astype(np.int64)
    prefix_length = 1
    # Prefix doubling: sorting pairs of ranks doubles the number of words each rank represents.
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        _, ranks = np.unique(ranks << 32 | np.roll(ranks, -step), return_inverse=True)
        prefix_length += step

    window_starts = np.flatnonzero(words.room() >= window)
    duplicate_starts = window_starts[
        _has_smaller_id_in_group(
            ranks[window_starts], runs["id"].to_numpy()[words.owners[window_starts]]
        )
    ]
    is_span_start = (np.diff(duplicate_starts, prepend=-2) > 1) | (
        words.place_in_text(duplicate_starts) == 0
    )
    starts = duplicate_starts[is_span_start]
    ends = duplicate_starts[np.roll(is_span_start, -1)] + window
    source_runs = runs.take(words.owners[starts])
    doc_offsets = source_runs["start"].to_numpy() + words.place_in_text(starts)
    span_columns = [
        source_runs["id"],
        source_runs["hash"],
        doc_offsets,
        doc_offsets + ends - starts,
    ]
    return pa.record_batch(span_columns, schema=_SPAN_SCHEMA)


def _has_smaller_id_in_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose group contains a smaller id."""
    min_ids = np.full(groups.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, groups, ids)
    return ids > min_ids[groups]


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> list[tuple]:
    words = Words.split(texts, WHITESPACE_BYTE_TABLE)
    offsets_by_text = np.split(words.ends_in_text - words.lengths(), words.bounds[1:-1])
    results = []
    for text, spans, word_offsets in zip(
        texts.cast(pa.binary()).to_pylist(), repeats.to_pylist(), offsets_by_text
    ):
        removed = merge_ranges((span["start"], span["end"]) for span in spans or [])
        boundaries = np.append(word_offsets, len(text))
        split_offsets = [
            0,
            *(boundaries[word_index] for span in removed for word_index in span),
        ]
        kept_text = b"".join(
            text[start:end]
            for start, end in zip(split_offsets[::2], [*split_offsets[1::2], None])
        )
        results.append(
            (
                len(word_offsets),
                sum(end - start for start, end in removed),
                removed,
                kept_text,
            )
        )
    return results
