"""Mixing of corpus sources to target weights, using systematic sampling.

Each document has a fractional expected number of copies. These are accumulated within each source
and shifted by a single random offset, and a document is sampled once for every integer that the
running sum crosses at its row (Madow, "On the theory of systematic sampling II", 1949). Documents
are sorted by size, so a source misses its target by less than the size of its largest document.

Only DataFrame functions are used. Prefix sums are computed in slices to distribute large sources.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketflow.llm import rows
from marketflow.plans.running import Sum, with_running_aggregates
from marketflow.plans.staging import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Sum expected counts as exact decimals, so the result does not depend on how they are sliced.
_DECIMAL_TYPE = "decimal(16,12)"


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The ``None`` key matches the null source."""
    if min([*weights.values(), default]) < 0:
        raise ValueError("Weights cannot be negative.")
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(asc_nulls_last("source"))
        ranking_columns = {"place": monotonically_increasing_id(), "one": lit(1)}
        ordered = stage(ordered.withColumns(ranking_columns))
        ranked = with_running_aggregates(ordered, [], ["place"], {"rank": Sum("one")})
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            lit(list(map(float, weights)))[weight_index].alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the corpus word count.

    The word budget is allocated across ``source`` values by weight. Each source is capped at
    ``most_epochs`` times its size, and the excess is redistributed. Returns for each row ``doc_id``,
    ``key``, ``source``, ``size`` (words split on ASCII whitespace), ``source_size``, ``target``
    (per source), ``copies`` and ``taken`` (copies times size). The result is deterministic.

    Null is treated as a regular source, and null text has size 0. Ties in size are broken by a
    seeded hash. Duplicate rows and rows with a null id are counted like any other.
    Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    size = regexp_count(rows.sanitize_text(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    # Wrap the source in a struct to make joins and slicing null-safe.
    group = struct("source").alias("group")
    doc_sizes = stage(
        docs.select("doc_id", _source_row_key().alias("key"), group, size.alias("size"))
    )
    sources = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    weighted = stage(weight_fn(sources.withColumn("source", col("group.source"))))
    targets = _with_targets(rows.broadcast_if_small(weighted), share, most_epochs)

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    with_expected = doc_sizes.join(targets, "group").withColumns(
        {"expected": expected_copies, "tie": xxhash64(lit(seed), "key")}
    )
    cumulative = with_running_aggregates(
        with_expected, ["group"], ["size", "tie"], {"so_far": Sum("expected")}
    )
    offset = (pmod(xxhash64(lit(seed), "group"), lit(10**9)) / 10**9).cast(
        _DECIMAL_TYPE
    )
    shifted_sum = col("so_far") + offset
    copies = (floor(shifted_sum) - floor(shifted_sum - col("expected"))).cast("long")
    plan = cumulative.withColumn("copies", copies).withColumn(
        "taken", expr("copies * size")
    )
    return plan.select(
        "doc_id", "key", "source", "size", "source_size", "target", "copies", "taken"
    )


def mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    share: float = 1.0,
    most_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Emit each row as many times as :func:`plan_mix` samples it, with a 1-based ``copy`` index.

    Copies are split evenly among rows with the same id, text and source.
    """
    plan = plan_mix(docs, weight_fn, share, most_epochs, seed)
    copy_counts = plan.groupBy("key").agg(
        F.sum("copies").alias("copies"), count("*").alias("twins")
    )
    copy_counts = stage(copy_counts.filter("copies > 0"))
    row_struct = struct(*map(rows.quoted, docs.columns))
    keyed = docs.select(_source_row_key().alias("key"), row_struct.alias("row"))

    duplicate_keys = stage(copy_counts.filter("twins > 1"))
    if duplicate_keys.isEmpty():
        sampled = keyed.join(copy_counts, "key")
    else:
        duplicate_keys = rows.broadcast_if_small(duplicate_keys)
        unique_rows = keyed.join(duplicate_keys, "key", "left_anti").join(
            copy_counts, "key"
        )
        sampled = unique_rows.unionByName(
            _split_copies_among_duplicates(keyed.join(duplicate_keys, "key"))
        )

    copies_col = rows.unique_column_name()
    unpacked = sampled.filter("copies > 0").select(
        "row.*", col("copies").alias(copies_col)
    )
    return unpacked.withColumn("copy", explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )


def _split_copies_among_duplicates(duplicates: DataFrame) -> DataFrame:
    """Split each key's ``copies`` among its rows, ranking in slices to handle skewed keys."""
    indexed = stage(
        duplicates.withColumns({"place": monotonically_increasing_id(), "one": lit(1)})
    )
    ranked = with_running_aggregates(indexed, ["key"], ["place"], {"rank": Sum("one")})
    row_copies = expr("(copies + rank - 1) DIV twins")
    return ranked.withColumn("copies", row_copies).select(*duplicates.columns)


def _source_row_key() -> Column:
    return rows.row_key(col("source"))


def _with_targets(sources: DataFrame, share: float, most_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    cap = col("source_size").cast("double") * most_epochs
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, col("weight") * level))
        level = next_level
