"""Shuffling log records as compressed columnar blocks.

In row format, a record with its IDs and text takes several times as many bytes as it does in
Parquet. Here each task sorts its rows by one column and emits a Parquet block for each range of
that column. The range bounds come from a sample, which only affects where a row is processed.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.plans.shipping import register_module_by_value

register_module_by_value(__name__)

_RANGE_ROWS = 300_000
_SAMPLES_PER_RANGE = 24
_MAX_SAMPLES = 1_000_000
# Bytes that a task buffers before splitting them into blocks.
_CHUNK_BYTES = 32 << 20
_HASH_RANGES = 128


class Sample(NamedTuple):
    """A sample out of ``total`` rows. Gives range bounds for any column without another scan."""

    rows: pa.Table
    total: int


def draw_sample(rows: DataFrame, sides: int = 1) -> Sample:
    """Count the rows and draw a sample large enough to partition ``sides`` tables of this size."""
    total = rows.count()
    num_ranges = _choose_range_count(rows.sparkSession, total * sides)
    fraction = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, total) / max(total, 1)
    return Sample(rows.sample(fraction, seed=0).toArrow(), total)


def in_ranges(rows: DataFrame, column: str, sample: Sample | None = None) -> DataFrame:
    """Range-partition the rows by a column, so that partitions hold ordered, disjoint ranges."""
    bounds = _compute_range_bounds(rows.select(column), sample)
    return _unpack(
        _pack(rows, column, bounds).repartitionById(len(bounds) + 1, "part"),
        rows.schema,
    )


def rebalance(rows: DataFrame, column: str) -> DataFrame:
    """Colocate the rows of each rare key in one partition, and let Spark split hot keys."""
    hashed = rows.withColumn("_hash", F.hash(column))
    bounds = pa.array(range(-(1 << 31), 1 << 31, (1 << 32) // _HASH_RANGES), pa.int32())
    blocks = _pack(hashed, "_hash", bounds).hint("rebalance", "part")
    return _unpack(blocks, hashed.schema).drop("_hash")


def has_duplicates(rows: DataFrame, column: str) -> bool:
    """Return whether a column contains duplicate values."""
    values = rows.select(column)
    decode = _make_block_decoder(values.schema)

    def count_duplicates(blocks: pa.Table) -> pa.Table:
        range_values = decode(blocks)[column]
        return pa.table({"repeats": [len(range_values) - len(range_values.unique())]})

    ranges = _pack(values, column, _compute_range_bounds(values)).groupBy("part")
    return bool(
        ranges.applyInArrow(count_duplicates, "repeats bigint")
        .agg(F.sum("repeats"))
        .first()[0]
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    column: str,
    combine: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    sample: Sample | None = None,
) -> DataFrame:
    """Cogroup both sides by ranges of ``column`` and apply ``combine`` to each range.

    A key is never split across ranges, so there must be no hot keys. If both sides have similar
    key distributions, a ``sample`` of either saves two passes over both.
    """
    combined_sample = Sample(sample.rows, 2 * sample.total) if sample else None
    bounds = _compute_range_bounds(
        left.select(column).union(right.select(column)), combined_sample
    )
    decode_left = _make_block_decoder(left.schema)
    decode_right = _make_block_decoder(right.schema)
    use_large_types = (
        left.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    output_schema = to_arrow_schema(
        schema.toNullable(), prefers_large_types=use_large_types
    )

    def combine_blocks(left_blocks: pa.Table, right_blocks: pa.Table) -> pa.Table:
        return (
            combine(decode_left(left_blocks), decode_right(right_blocks))
            .select(output_schema.names)
            .cast(output_schema)
        )

    left_groups, right_groups = (
        _pack(side, column, bounds).groupBy("part") for side in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        combine_blocks, schema.toNullable()
    )


def join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: Sample | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left outer`` join.

    The first join key must not be skewed; see :func:`cogroup`.
    """

    def join_tables(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return left_table.join(
            right_table, list(keys), join_type=how, use_threads=False
        )

    schema = StructType([*left.schema, *right.drop(*keys).schema])
    return cogroup(left, right, keys[0], join_tables, schema, sample)


def _choose_range_count(spark: SparkSession, total: int) -> int:
    """Choose one range per shuffle partition, or more if needed to keep ranges small."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total / _RANGE_ROWS),
    )


def _compute_range_bounds(values: DataFrame, sample: Sample | None = None) -> pa.Array:
    """Compute the range partition boundaries of a single column from a sample."""
    sampled_rows, total = sample or draw_sample(values)
    num_ranges = _choose_range_count(values.sparkSession, total)
    sorted_values = sampled_rows[values.columns[0]].drop_null().sort()
    bound_indices = np.arange(1, num_ranges) * len(sorted_values) // num_ranges
    return sorted_values.take(bound_indices[bound_indices > 0]).unique()


def _pack(rows: DataFrame, column: str, bounds: pa.Array) -> DataFrame:
    """Encode the rows as Parquet blocks, each with its range ID in ``part``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            values = chunk[column]
            # The sort is stable, so each bound sorts just before the rows of its range.
            merged = pa.chunked_array([bounds.cast(values.type), *values.chunks])
            order = pc.sort_indices(merged).to_numpy()
            is_bound = order < len(bounds)
            sorted_chunk = chunk.take(order[~is_bound] - len(bounds))
            offsets = np.r_[
                0, np.flatnonzero(is_bound) - np.arange(len(bounds)), len(chunk)
            ]
            parts = np.flatnonzero(np.diff(offsets)).astype(np.int32)
            encodings = _choose_encodings(chunk, column)
            blocks = [
                _encode(sorted_chunk[offsets[part] : offsets[part + 1]], encodings)
                for part in parts
            ]
            yield pa.record_batch({"part": parts, "block": blocks})

    return rows.mapInArrow(encode_batches, "part int, block binary")


def _unpack(blocks: DataFrame, schema: StructType) -> DataFrame:
    decode = _make_block_decoder(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from decode(batch.slice(i, 1)).to_batches()

    return blocks.mapInArrow(decode_batches, schema.toNullable())


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _choose_encodings(chunk: pa.Table, sorted_by: str) -> dict[str, str]:
    """Choose delta encodings for the columns where they are more compact than a dictionary."""
    head, encodings = chunk[:4096], {}
    for name, dtype in zip(chunk.column_names, chunk.schema.types):
        if dtype == pa.int64() or pa.types.is_timestamp(dtype):
            encodings[name] = "DELTA_BINARY_PACKED"
        elif dtype in (pa.string(), pa.binary()):
            if name == sorted_by or len(head[name].unique()) > len(head) / 2:
                encodings[name] = "DELTA_BYTE_ARRAY"
    return encodings


def _encode(rows: pa.Table, encodings: dict[str, str]) -> bytes:
    block = pa.BufferOutputStream()
    pq.write_table(
        rows,
        block,
        compression="zstd",
        compression_level=9,
        column_encoding=encodings,
        use_dictionary=[name for name in rows.column_names if name not in encodings],
        write_statistics=False,
        store_schema=False,
    )
    return block.getvalue().to_pybytes()


def _make_block_decoder(
    schema: StructType,
) -> Callable[[pa.Table | pa.RecordBatch], pa.Table]:
    return partial(_decode, schema=to_arrow_schema(schema.toNullable()))


def _decode(blocks: pa.Table | pa.RecordBatch, schema: pa.Schema) -> pa.Table:
    files = [
        pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks["block"]
    ]
    tables = [file.read(use_threads=False).cast(schema) for file in files]
    return pa.concat_tables(tables) if tables else schema.empty_table()
