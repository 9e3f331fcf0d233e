"""Tests that shuffling rows as compressed blocks matches Spark's native shuffles."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from marketflow.plans import packing
from marketflow.streaming.landing import LandingTable
from tests.support.compare import assert_tables_equal


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(packing, "_RANGE_ROWS", 200)
    monkeypatch.setattr(packing, "_CHUNK_BYTES", 1)


@pytest.fixture
def rows(spark):
    # The invalid UTF-8 bytes are synthetic test data.
    return spark.range(0, 2000, 1, 3).selectExpr(
        "if(id = 7, NULL, xxhash64(id)) AS seq",
        "timestamp_micros(id * 1001 - 5000) AS ts",
        "if(id % 11 = 0, NULL, concat(string(unhex('ff')), id % 5)) AS text",
        "array(0D, -0D, double('NaN'), NULL, 1.5D)[int(id % 5)] AS price",
    )


@pytest.mark.parametrize("column", ["seq", "text"])
@pytest.mark.parametrize("shuffle", [packing.in_ranges, packing.rebalance])
def test_shuffle_preserves_all_values(rows, shuffle, column):
    exact_exprs = ["seq", "ts", "hex(text) AS text", "string(price) AS price"]
    assert_tables_equal(
        shuffle(rows, column).selectExpr(*exact_exprs),
        rows.selectExpr(*exact_exprs).toArrow(),
    )
    assert shuffle(rows.filter("seq = 0"), column).count() == 0


def test_range_partitions_are_small_disjoint_and_ordered(rows):
    by_partition = packing.in_ranges(rows, "seq").groupBy(
        spark_partition_id().alias("task")
    )
    _, lows, highs, sizes = zip(
        *sorted(by_partition.agg(F.min("seq"), F.max("seq"), count("*")).collect())
    )
    assert all(high < low for high, low in zip(highs, lows[1:]))
    assert max(sizes) < 400


@pytest.mark.parametrize(("how", "plain"), [("inner", "inner"), ("left outer", "left")])
def test_join_matches_spark_for_unmatched_duplicate_and_null_keys(spark, how, plain):
    def make_join_input(num_rows, num_keys, value_column):
        key_expr = f"if(id % 13 = 0, NULL, string(id % {num_keys})) AS key"
        return spark.range(num_rows).selectExpr(
            key_expr, "string(id % 3) AS topic", f"id AS {value_column}"
        )

    left_df = make_join_input(900, 700, "ours")
    right_df = make_join_input(800, 100, "theirs")
    join_keys = ["key", "topic"]
    for other_df in (right_df, right_df.filter("theirs < 0")):
        assert_tables_equal(
            packing.join(left_df, other_df, join_keys, how),
            left_df.join(other_df, join_keys, plain).toArrow(),
        )


def test_shared_sample_bounds_range_sizes_for_each_column(rows):
    sample = packing.draw_sample(rows, sides=2)
    partition_sizes_df = (
        packing.in_ranges(rows, "seq", sample).groupBy(spark_partition_id()).count()
    )

    def count_rows(left, right):
        return pa.table({"count": [len(left) + len(right)]})

    range_sizes_df = packing.cogroup(
        rows, rows, "ts", count_rows, partition_sizes_df.select("count").schema, sample
    )
    for sizes_df, expected_total in (
        (partition_sizes_df, 2000),
        (range_sizes_df, 4000),
    ):
        sizes = sizes_df.toArrow()["count"].to_pylist()
        assert sum(sizes) == expected_total and max(sizes) < 400


def test_wide_landing_table_deduplicates_within_and_across_batches(spark, tmp_path):
    schema = "seq bigint, body string"
    landing = LandingTable(spark, str(tmp_path), schema, wide=True)
    batches = [([1, 2], [1, 2]), ([3, 2, 3, 4, 3], [3, 4]), ([4], [])]
    for batch_id, (input_seqs, expected_seqs) in enumerate(batches):
        batch_df = spark.createDataFrame([(seq, "a") for seq in input_seqs], schema)
        assert_tables_equal(
            landing.admit(batch_df, batch_id), [(seq, "a") for seq in expected_seqs]
        )
    assert not list(tmp_path.glob("_draft*"))
