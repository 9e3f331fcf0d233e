"""Range-partition ordered rows into contiguous slices of roughly equal size.

A window over a single key runs in one task, regardless of the key's row count. To mitigate this
skew, work is partitioned by key *and* slice, and the per-slice results are merged afterwards (see
:mod:`marketflow.plans.running`). Slice boundaries are quantiles of a small sample, as in a global
sort, so slices stay balanced despite gaps, bursts and ties in the ordering columns. Sampling only
affects where a row is processed; it never drops rows or changes the result.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from marketflow.plans.staging import stage

SLICE = "slice"
UNSLICED = -1

# Session config keys for the target minimum and maximum rows per slice.
MIN_ROWS_SETTING = "spark.marketflow.slice.minRows"
MAX_ROWS_SETTING = "spark.marketflow.slice.maxRows"

_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 24
# Limits the sample collected to the driver. Additional boundaries are computed on the executors.
_MOST_COLLECTED_CUTS = 1 << 17


def assign_slices(
    df: DataFrame, order_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``slice`` column that is non-decreasing in ``order_cols`` order within each key.

    ``order_cols`` must be numeric and together uniquely identify a row within its key. Without
    ``keys``, all rows share one set of slices. With ``keys``, only hot keys that exceed one slice
    are split, and all other rows are assigned ``UNSLICED``.

    This scans ``df`` twice, so stage it first if it is expensive to compute.
    """
    row_count = df.count()
    num_slices = _choose_slice_count(df.sparkSession, row_count)
    num_subslices = math.ceil(num_slices / _MOST_COLLECTED_CUTS)
    fraction = num_slices * _SAMPLES_PER_SLICE / max(row_count, 1)
    sample = _collect_sample(
        df.where(_sample_predicate_sql([*keys, *order_cols], fraction / num_subslices)),
        order_cols,
        keys,
    )
    samples_per_slice = max(len(sample) * num_subslices // num_slices, 1)

    should_slice = "true"
    if keys:
        hot_keys = _find_heavy_hitters(
            sample["_key"], max(samples_per_slice // num_subslices, 1)
        )
        if not hot_keys:
            return df.withColumn(SLICE, lit(UNSLICED).cast("long"))
        sample = sample[sample["_key"].isin(hot_keys)]
        should_slice = (
            f"{_hash_sql(keys)} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        )
    sliced_df, _ = _assign_slice_ids(df, sample, samples_per_slice, order_cols, SLICE)
    sliced_df = _subdivide_slices(
        sliced_df,
        f"{should_slice} AND {_sample_predicate_sql([*keys, *order_cols], fraction)}",
        order_cols,
        num_subslices,
    )
    return sliced_df.withColumn(SLICE, expr(f"if({should_slice}, {SLICE}, {UNSLICED})"))


def ensure_global_slices(df: DataFrame) -> DataFrame:
    """Assign slices by ``seq`` across all keys, unless ``df`` already has a ``slice`` column."""
    return df if SLICE in df.columns else assign_slices(df, ["seq"])


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Distribute whole slices round-robin across the shuffle partitions.

    Expects slices assigned without keys on a single ordering column, which have consecutive IDs.
    Hash partitioning so few groups would give some tasks twice as many slices as others.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(SLICE, col(SLICE).cast("int")).repartitionById(
        num_partitions, SLICE
    )


def _hash_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def _choose_slice_count(spark: SparkSession, row_count: int) -> int:
    """Choose enough slices for full parallelism, subject to the configured slice size limits."""
    num_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(
        num_slices, row_count // int(spark.conf.get(MIN_ROWS_SETTING, "4000"))
    )
    return max(
        num_slices,
        math.ceil(row_count / int(spark.conf.get(MAX_ROWS_SETTING, "1000000"))),
        1,
    )


def _sample_predicate_sql(columns: Sequence[str], fraction: float) -> str:
    """Build a deterministic, hash-based SQL sampling predicate that can be pushed below joins."""
    return f"{_hash_sql(columns)} <= {int(min(fraction, 1.0) * (1 << 64)) - (1 << 63) - 1}L"


def _collect_sample(
    sampled_df: DataFrame, order_cols: Sequence[str], keys: Sequence[str]
) -> pd.DataFrame:
    """Collect the sample's ordering columns and key hashes to the driver."""
    columns = [f"double({name}) AS {name}" for name in order_cols]
    if keys:
        columns.append(f"{_hash_sql(keys)} AS _key")
    return sampled_df.selectExpr(*columns).toArrow().to_pandas()


def _subdivide_slices(
    sliced_df: DataFrame,
    sample_predicate: str,
    order_cols: Sequence[str],
    num_subslices: int,
) -> DataFrame:
    """Split each slice into ``num_subslices`` at the quantiles of its sampled rows."""
    if num_subslices == 1:
        return sliced_df
    sort_key = f"struct({', '.join(order_cols)})"
    sorted_samples = expr(f"sort_array(collect_list({sort_key})) AS _drawn")
    samples_df = sliced_df.where(sample_predicate).groupBy(SLICE).agg(sorted_samples)
    quantiles = f"transform(sequence(1, {num_subslices - 1}), n -> _drawn[int(n * size(_drawn) / {num_subslices})])"
    boundaries_df = stage(samples_df.selectExpr(SLICE, f"{quantiles} AS _cuts"))
    subslice_index = f"coalesce(array_size(filter(_cuts, cut -> cut <= {sort_key})), 0)"
    slice_id = expr(f"{SLICE} * {num_subslices} + {subslice_index}")
    subdivided_df = sliced_df.join(boundaries_df, SLICE, "left").withColumn(
        SLICE, slice_id
    )
    return subdivided_df.select(*sliced_df.columns)


def _find_heavy_hitters(values: pd.Series, samples_per_slice: int) -> list:
    """Return the sampled values that occur too often to fit in one slice."""
    counts = values.value_counts()
    return counts.index[counts > samples_per_slice].tolist()


def _assign_slice_ids(
    df: DataFrame,
    sample: pd.DataFrame,
    samples_per_slice: int,
    order_cols: Sequence[str],
    output_col: str,
) -> tuple[DataFrame, int]:
    """Return ``df`` with slice IDs in ``output_col``, and the number of possible IDs."""
    leading_col, *remaining_cols = order_cols
    boundaries = np.unique(
        np.sort(sample[leading_col])[::samples_per_slice]
    ).tolist() or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=leading_col,
        outputCol=output_col,
    )
    df = bucketizer.transform(df).withColumn(
        output_col, expr(f"coalesce(bigint({output_col}), 0)")
    )
    num_buckets = len(boundaries) + 1

    heavy_hitters = _find_heavy_hitters(sample[leading_col], samples_per_slice)
    if not (heavy_hitters and remaining_cols):
        return df, num_buckets
    # A heavy hitter is always a boundary, so its rows sort first in their bucket. Subdivide them
    # by the next ordering column and put the bucket's remaining rows in a final subslice.
    subslice_col = f"{output_col}_part"
    df, num_subslices = _assign_slice_ids(
        df,
        sample[sample[leading_col].isin(heavy_hitters)],
        samples_per_slice,
        remaining_cols,
        subslice_col,
    )
    is_heavy_hitter = f"double({leading_col}) IN ({', '.join(f'{value!r}D' for value in heavy_hitters)})"
    slice_id = expr(
        f"{output_col} * {num_subslices + 1} + if({is_heavy_hitter}, {subslice_col}, {num_subslices})"
    )
    return df.withColumn(output_col, slice_id).drop(subslice_col), num_buckets * (
        num_subslices + 1
    )
