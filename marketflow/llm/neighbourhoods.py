"""Blocking of each size band into neighbourhoods, without separating any near-duplicate pair.

Tiling a whole band would require an all-pairs comparison. However, two matching sets differ in at
most *d* shingles. If the hash range is split into more than *d* buckets, the sets differ in at most
*d* of them, so a bucket's contents can serve as a join key (Arasu, Ganti and Kaushik, "Efficient
exact set-similarity joins", 2006). Under any global key ordering, the sets then share one of their
first *d* + 1 keys (prefix filtering). Keys are ordered rarest first by exact frequency, so a mostly
unique document has no candidates, however common its remaining passages are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    explode,
    row_number,
    xxhash64,
)

from marketflow.llm.batches import iter_chunk_slices
from marketflow.llm.shingles import ShingleSets, SizeBands
from marketflow.llm.words import enumerate_groups, splitmix64
from marketflow.plans.components import connected_components
from marketflow.plans.staging import stage

# Bytes of text whose keys are compared map-side, before the shuffle.
_COMBINED_BYTES = 8 << 20
# Keys are truncated to the bits needed to count them plus this many. Collisions only add candidates.
_EXTRA_KEY_BITS = 12


def find_neighbourhoods(
    texts: DataFrame, distinct_docs: DataFrame, shingle_size: int, bands: SizeBands
) -> DataFrame:
    """Return ``doc_id``, ``band`` and ``neighbourhood`` for each band member that may have a match.

    ``distinct_docs`` has one ``doc_id`` per distinct set in ``texts``, with its ``n_shingles``.
    """
    total_shingles = distinct_docs.agg(F.sum("n_shingles")).first()[0] or 0
    key_bits = min(total_shingles.bit_length() + _EXTRA_KEY_BITS, 63)
    member_cols = ["doc_id", "band", "spare"]
    # A member has ``spare`` keys beyond its d + 1 prefix, and must share more than that to match.
    candidates = stage(
        _find_shared_keys(texts, shingle_size, bands, key_bits)
        .repartition("doc_id")
        .groupBy(*member_cols)
        .agg(collect_set("key").alias("keys"))
        .filter("size(keys) > spare")
        .join(distinct_docs, "doc_id", "left_semi")
    )

    member_keys = candidates.select(*member_cols, explode("keys").alias("key"))
    key_counts = member_keys.groupBy("key").agg(
        count("*").alias("holders"), F.min("doc_id").alias("first")
    )
    frequency_window = Window.partitionBy(*member_cols).orderBy(desc("holders"), "key")
    ranked = member_keys.join(key_counts.filter("holders > 1"), "key").withColumn(
        "rank", row_number().over(frequency_window)
    )
    # Keys with the same minimum doc_id and frequency share a hub node, which eliminates most edges.
    node = xxhash64("doc_id", "band")
    hub = xxhash64("first", "band", "holders")
    edges = ranked.filter("rank > spare").select(node.alias("a"), hub.alias("b"))
    labels = connected_components(edges).withColumnRenamed("component", "neighbourhood")
    return (
        candidates.select("doc_id", "band")
        .distinct()
        .join(labels, node == labels.node)
        .drop("node")
    )


def _find_shared_keys(
    texts: DataFrame, shingle_size: int, bands: SizeBands, key_bits: int
) -> DataFrame:
    """Return each band member's blocking keys that are shared with at least one other member."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in (
                batch[chunk_slice]
                for chunk_slice in iter_chunk_slices(batch["text"], _COMBINED_BYTES)
            ):
                chunks = (
                    docs[chunk_slice] for chunk_slice in iter_chunk_slices(docs["text"])
                )
                keys = pa.concat_batches(
                    [
                        _compute_blocking_keys(chunk, shingle_size, bands, key_bits)
                        for chunk in chunks
                    ]
                )
                keys = keys.append_column("salt", _assign_salts(keys))
                yield from pa.table(keys).to_batches(max_chunksize=1 << 16)

    keys = texts.mapInArrow(
        generate_keys, "key long, doc_id long, band long, spare long, salt long"
    )
    key_count = count("*").over(Window.partitionBy("key", "salt"))
    return keys.withColumn("company", key_count).filter("company > 1 OR salt != 0")


def _compute_blocking_keys(
    docs: pa.RecordBatch, shingle_size: int, bands: SizeBands, key_bits: int
) -> pa.RecordBatch:
    """Compute a key per band member and bucket. Empty buckets rank last, so are rarely needed."""
    shingle_sets = ShingleSets.of(docs["text"], shingle_size)
    doc_indices, band = bands.seats(shingle_sets.sizes())
    member_sets = shingle_sets.take(doc_indices)
    prefix_lengths = bands.most_different(band) + 1
    n_buckets = 3 * prefix_lengths // 2 + 8
    bucket_offsets = np.cumsum(n_buckets) - n_buckets
    member_ids, bucket_ids = enumerate_groups(n_buckets)

    shingle_members = np.repeat(np.arange(len(doc_indices)), member_sets.sizes())
    shingle_buckets = bucket_offsets[shingle_members] + (
        (member_sets.hashes >> np.uint64(34)).view(np.int64)
        * n_buckets[shingle_members]
        >> 30
    )
    bucket_hashes = splitmix64(band[member_ids] << 40 | bucket_ids)
    is_empty = np.ones(len(member_ids), bool)
    np.add.at(bucket_hashes, shingle_buckets, member_sets.hashes)
    is_empty[shingle_buckets] = False

    n_spare = (
        n_buckets
        - np.bincount(member_ids[is_empty], minlength=len(n_buckets))
        - prefix_lengths
    )
    n_empty_before = np.cumsum(is_empty) - is_empty
    keep_mask = ~is_empty | (
        n_empty_before - n_empty_before[bucket_offsets][member_ids]
        < -n_spare[member_ids]
    )
    member_ids = member_ids[keep_mask]
    return pa.record_batch(
        {
            "key": (
                splitmix64(bucket_hashes[keep_mask]) >> np.uint64(64 - key_bits)
            ).view(np.int64),
            "doc_id": docs["doc_id"].take(doc_indices[member_ids]),
            "band": band[member_ids],
            "spare": np.maximum(n_spare, 0)[member_ids],
        }
    )


def _assign_salts(keys: pa.RecordBatch) -> pa.Array:
    """Salt all but two occurrences of each key in a batch, since two prove that it is shared."""
    order = np.argsort(keys["key"].to_numpy())
    sorted_keys = keys["key"].to_numpy()[order]
    salted_indices = order[2:][sorted_keys[2:] == sorted_keys[:-2]]
    salts = np.zeros(len(order), np.int64)
    salts[salted_indices] = keys["doc_id"].to_numpy()[salted_indices] | 1
    return pa.array(salts)
