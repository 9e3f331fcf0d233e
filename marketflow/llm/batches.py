"""Helpers for processing Arrow text batches in bounded-size chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Bytes of text NumPy processes per chunk. Temporary arrays use about 20 times as much memory.
CHUNK_BYTES = 1 << 20
# Bytes of text sent to Python per batch. Each task holds several copies outside the JVM heap.
MAX_BATCH_BYTES = 8 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for the rest of the session, unless it is already configured.

    Spark's default suits narrow rows, but full documents exhaust the executor's memory overhead.
    The limit does not affect results, and a text that exceeds it is still transferred in full.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, MAX_BATCH_BYTES)


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch of texts into slices of about ``chunk_bytes``, without splitting any text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from a function over Arrow arrays whose first argument holds the texts.

    ``func`` is called once per chunk from :func:`iter_chunk_slices` and must return an Arrow array
    or a list.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_results = (
            func(*[column[chunk] for column in columns])
            for chunk in iter_chunk_slices(columns[0])
        )
        result_arrays = [pa.array(values, arrow_type) for values in chunk_results]
        return pa.chunked_array(result_arrays, arrow_type).combine_chunks()

    return arrow_udf(apply_in_chunks, spark_type)


def blank_non_matching(texts: pa.Array, pattern: str) -> list[str]:
    """Return the texts as strings, empty where a linear-time regex search finds no match."""
    match_mask = pc.match_substring_regex(texts, pattern).to_pylist()
    return [
        texts[row].as_py() if is_match else ""
        for row, is_match in enumerate(match_mask)
    ]


def build_list_array(row_indices: np.ndarray, n_rows: int, **fields) -> pa.ListArray:
    """Build a list of structs for each of ``n_rows`` rows from fields sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, build_struct_array(**fields))


def build_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them in sorted order. Ends are exclusive."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
