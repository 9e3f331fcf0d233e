"""Exact Jaccard self-join on documents' word shingles, partitioned into size-banded tiles.

1. Documents are deduplicated by shingle set, so exact duplicates add no comparisons.
2. Sets are assigned to size bands, which are split into :mod:`~marketflow.llm.neighbourhoods`.
3. Each neighbourhood is split into bounded blocks; block pairs form :mod:`~marketflow.llm.tiles`.
4. Within a tile, each set is hashed into a bitmap. Each bit that differs between two bitmaps implies
   a shingle unique to one set, so a popcount gives an upper bound on their overlap (Sandes, Teodoro
   and Melo, "Bitmap filter", 2020). Remaining candidates are verified by sorted array intersection.
5. Each tile emits one row per linked member rather than per pair, and connected components are
   built from those rows.

Counting links requires evaluating every tile. Finding only the groups requires fewer: adjacent
blocks are compared first, followed by only the pairs that are not yet connected. The cost of a large
group of near-duplicates is therefore linear in its size rather than quadratic.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    isnotnull,
    octet_length,
    row_number,
    when,
)

from marketflow.llm import rows, tiles
from marketflow.llm.batches import build_struct_array, make_text_udf
from marketflow.llm.neighbourhoods import find_neighbourhoods
from marketflow.llm.shingles import ShingleSets, SizeBands
from marketflow.plans.components import connected_components
from marketflow.plans.staging import stage

_BITS_PER_SHINGLE = 8


def find_jaccard_groups(
    docs: DataFrame,
    shingle: int = 5,
    threshold: float = 0.8,
    block: int = tiles.BLOCK_DOCUMENTS,
    count_links: bool = True,
) -> DataFrame:
    """Link and group documents whose shingle sets have Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle`` consecutive
    words; a shorter text forms a single shingle. For each row, returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its connected component) and ``n_links`` (the number of
    other rows it links to, including duplicates). Results are exact and uncapped. Neighbourhoods
    grow large at thresholds below about 0.7. With ``count_links=False``, ``n_links`` is omitted and
    the same components are computed at lower cost.

    The threshold is inclusive. Texts without words and rows with a null id have no links; the latter
    also have a null component. Repeated rows count as ordinary duplicates. Different texts that
    share an id keep their own links, and the groups represented by that id are merged.
    Empty input produces empty output. All other columns are ignored, regardless of name.
    """
    if shingle < 1:
        raise ValueError("A shingle needs at least one word.")
    bands = SizeBands(threshold)

    def profile_texts(texts: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of(texts, shingle)
        return build_struct_array(n_shingles=sets.sizes(), digest=sets.digests())

    texts = docs.select(rows.row_key().alias("key"), rows.sanitize_text().alias("text"))
    texts = texts.selectExpr("key.id AS doc_id", "key.hash", "text")
    profile_col = make_text_udf(profile_texts, "n_shingles long, digest binary")("text")
    profiles = rows.with_struct_fields(
        texts.withColumn("bytes", octet_length("text")), profile_col
    )
    profiles = stage(profiles.drop("text"))
    distinct_sets = stage(
        profiles.filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            expr("min(struct(doc_id, hash, bytes)) AS first"),
            count("*").alias("copies"),
        )
        .select("digest", "n_shingles", "first.*", "copies")
    )

    texts_with_id = texts.filter("doc_id IS NOT NULL")
    assignments = find_neighbourhoods(
        texts_with_id.drop("hash"), distinct_sets, shingle, bands
    )
    assignments = stage(assignments.join(distinct_sets, "doc_id"))
    # Duplicate rows are already counted in ``copies``, so send their text to the tiles only once.
    candidate_texts = stage(
        texts_with_id.join(assignments, tiles.ROW_KEY_COLUMNS, "left_semi")
    ).dropDuplicates(tiles.ROW_KEY_COLUMNS)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _find_tile_edges(
            pa.concat_batches(list(batches)), shingle, bands, count_links
        )

    def find_edges(schedule: DataFrame) -> DataFrame:
        grouped = tiles.members(schedule, candidate_texts).groupBy(
            *tiles.TILE_KEY_COLUMNS
        )
        return stage(
            grouped.applyInArrow(
                process_tile, "digest binary, a long, b long, links long"
            )
        )

    blocked = tiles.assign_blocks(assignments, block)
    if count_links:
        return _assign_components_to_rows(
            profiles, distinct_sets, find_edges(tiles.schedule_all_pairs(blocked))
        )

    edges = find_edges(tiles.schedule_adjacent_pairs(blocked))
    pending = blocked.filter("blocks > 2")
    if not pending.isEmpty():
        remaining = tiles.schedule_cross_component_pairs(
            pending, connected_components(edges), block
        )
        edges = edges.union(find_edges(remaining))
    return _assign_components_to_rows(profiles, distinct_sets, edges).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each :func:`find_jaccard_groups` group, ordered by id and then text.

    Rows with a null id belong to no group and are always kept. All columns pass through unchanged.
    """
    groups = find_jaccard_groups(docs, shingle, threshold, count_links=False)
    row_counts = groups.groupBy("doc_id", "component_id").count()
    duplicates = stage(
        row_counts.filter("doc_id != component_id OR count > 1 AND doc_id IS NOT NULL")
    )
    unaffected = docs.join(
        rows.broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )

    repeated_ids = rows.broadcast_if_small(
        duplicates.filter("doc_id = component_id").select("doc_id")
    )
    rank_col = rows.unique_column_name()
    ranked = docs.join(repeated_ids, "doc_id", "left_semi").withColumn(
        rank_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))),
    )
    deduplicated = unaffected.union(ranked.filter(col(rank_col) == 1).drop(rank_col))
    return deduplicated.select(*map(rows.quoted, docs.columns))


def _find_tile_edges(
    tile: pa.RecordBatch, shingle: int, bands: SizeBands, count_links: bool
) -> pa.RecordBatch:
    """Return each linked member's edge to its tile-local component root and its linked row count.

    If ``count_links`` is false, pairs that are already in the same component are skipped.
    """
    sets = ShingleSets.of(tile["text"], shingle)
    order = np.argsort(sets.sizes())
    tile = tile.drop_columns("text").take(order)
    sets = sets.take(order)
    sizes = sets.sizes()
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    band = tile["band"][0].as_py()
    is_single_block = tile["low"][0] == tile["high"][0]
    bitmaps = sets.bitmaps(
        64 * (_BITS_PER_SHINGLE * int(bands.edges[band + 1]) // 64 + 1)
    )

    adjacency = np.zeros((len(tile), len(tile)), bool)
    roots = np.arange(len(tile))
    for i in np.flatnonzero(bands.of(sizes[:-1]) == band).tolist():
        candidates = (
            i + 1 + np.flatnonzero(is_single_block | (blocks[i + 1 :] != blocks[i]))
        )
        if not count_links:
            candidates = candidates[roots[candidates] != roots[i]]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        size_sums = sizes[i] + sizes[candidates]
        max_overlap = np.minimum((size_sums - hamming_distances) // 2, sizes[i])
        may_link = bands.links(max_overlap, size_sums - max_overlap)
        if may_link.any():
            overlap = sets.overlaps(i, candidates[may_link])
            adjacency[i, candidates[may_link]] = bands.links(
                overlap, size_sums[may_link] - overlap
            )
            roots[np.isin(roots, roots[adjacency[i]])] = roots[i]

    link_counts = (adjacency | adjacency.T) @ copies
    root_ids = tile["doc_id"].take(roots)
    columns = {
        "digest": tile["digest"],
        "a": tile["doc_id"],
        "b": root_ids,
        "links": link_counts,
    }
    return pa.record_batch(columns).filter(link_counts > 0)


def _assign_components_to_rows(
    profiles: DataFrame, distinct_sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Join the component ids and link counts of the distinct shingle sets back to all rows."""
    nodes = stage(connected_components(edges))
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
    labels = nodes.join(min_ids, "component").selectExpr("node AS doc_id", "smallest")
    link_counts = edges.groupBy("digest").agg(F.sum("links").alias("links"))
    set_results = (
        distinct_sets.join(labels, "doc_id", "left")
        .join(link_counts, "digest", "left")
        .selectExpr(
            "digest",
            "coalesce(smallest, doc_id) AS component_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    keyed_profiles = profiles.withColumn(
        "digest", when(isnotnull("doc_id"), col("digest"))
    )
    return keyed_profiles.join(stage(set_results), "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
