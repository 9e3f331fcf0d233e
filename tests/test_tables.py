"""Tests for append, versioned and landing tables: idempotency, failed writes and file retention."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from marketflow.sources.tables import AppendTable, VersionedTable
from marketflow.streaming.landing import LandingTable
from tests.support.compare import assert_tables_equal

SCHEMA = "seq bigint, day string"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


def test_retried_batch_writes_only_missing_partitions(
    spark, tmp_path, rows, stop_at_commit
):
    table = AppendTable(spark, str(tmp_path), SCHEMA, partition_by="day")
    batch = [(1, "a"), (2, "b"), (3, "c")]
    with stop_at_commit(tmp_path):
        table.append(rows(*batch), 0)
    assert table.read().count() == 1
    for _ in range(2):
        table.append(rows(*batch), 0)
    assert_tables_equal(spark.read.parquet(str(tmp_path)).select("seq", "day"), batch)


def test_failed_write_leaves_append_and_versioned_tables_unchanged(
    spark, tmp_path, rows
):
    failing_df = rows((2, "a")).withColumn("day", raise_error("broken").cast("string"))
    append_table = AppendTable(spark, f"{tmp_path}/appended", SCHEMA)
    versioned_table = VersionedTable(spark, f"{tmp_path}/versioned", SCHEMA)
    for table, write in (
        (append_table, append_table.append_new),
        (versioned_table, versioned_table.replace),
    ):
        write(rows((1, "a")))
        with pytest.raises(Exception, match="broken"):
            write(failing_df)
        assert_tables_equal(table.read(), [(1, "a")])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    def sum_by_day(combined_df):
        return combined_df.groupBy("day").agg(F.sum("seq").alias("seq"))

    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="day")
    table.merge(rows((1, "a"), (2, "b")), sum_by_day, 0)
    unaffected_dir = table.folders()["a"]
    for _ in range(2):
        table.merge(rows((10, "b"), (20, "c")), sum_by_day, 1)

    assert_tables_equal(table.read(), [(1, "a"), (12, "b"), (20, "c")])
    assert_tables_equal(table.read(before=1), [(1, "a"), (2, "b")])
    assert table.folders()["a"] == unaffected_dir
    assert table.rewritten(1) == ["b", "c"]


def test_replacing_partition_with_no_rows_drops_it(spark, tmp_path, rows):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by="day")
    table.replace(rows((1, "a"), (2, "b")))
    table.replace(rows((3, "c")), partitions=["b"])
    assert_tables_equal(table.read(), [(1, "a"), (3, "c")])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_old_versions_are_deleted_only_by_the_run_that_wrote_them(
    spark, tmp_path, rows, partition_by
):
    VersionedTable(spark, str(tmp_path), SCHEMA, partition_by).replace(rows((0, "a")))
    table = VersionedTable(spark, str(tmp_path), SCHEMA, partition_by)
    for seq in range(1, 5):
        table.replace(rows((seq, "a")))
    assert sorted(path.name[:2] for path in tmp_path.glob("v*")) == ["v0", "v3", "v4"]


def test_landing_deduplicates_out_of_order_sequence_numbers(spark, tmp_path, rows):
    batches = [[5, 5, 1 << 60], [], [-(1 << 60), 5, 6], [6, 1 << 60], [4, -(1 << 60)]]
    expected_batches = [[5, 1 << 60], [], [-(1 << 60), 6], [], [4]]
    for batch_id, (input_seqs, expected_seqs) in enumerate(
        zip(batches, expected_batches)
    ):
        landing = LandingTable(spark, str(tmp_path), SCHEMA)
        deduplicated_df = landing.admit(
            rows(*[(seq, "a") for seq in input_seqs]), batch_id
        )
        assert_tables_equal(deduplicated_df, [(seq, "a") for seq in expected_seqs])


def test_landing_shuffles_when_duplicate_candidates_exceed_broadcast_limit(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr("marketflow.streaming.landing._BROADCAST_KEYS", 0)
    landing = LandingTable(spark, str(tmp_path), SCHEMA)
    landing.admit(rows((1, "a"), (3, "a")), 0)
    assert_tables_equal(
        landing.admit(rows((1, "a"), (2, "a"), (3, "a")), 1), [(2, "a")]
    )


def test_landing_prunes_batches_outside_lookup_ranges(spark, tmp_path, rows):
    landing = LandingTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(4):
        landing.store(
            rows((1000 * batch_id, "a"), (1000 * batch_id + 9, "a")), batch_id
        )
    in_range_df = landing.around(
        rows((9, "a"), (2995, "a")), ["day"], "seq", 4, above=5
    )
    assert_tables_equal(in_range_df, [(9, "a"), (3000, "a")])
    assert {Path(file).parent.name for file in in_range_df.inputFiles()} == {
        "batch=0",
        "batch=3",
    }


def test_landing_scans_only_matching_batches_for_scattered_duplicates(
    spark, tmp_path, rows
):
    for batch_id in range(70):
        stored_batch = pa.table(
            {"seq": [1000 * batch_id, 1000 * batch_id + 900], "day": ["a", "a"]}
        )
        (tmp_path / f"batch={batch_id}").mkdir()
        pq.write_table(stored_batch, tmp_path / f"batch={batch_id}/part-0")
    landing = LandingTable(spark, str(tmp_path), SCHEMA)
    matching_batch_ids = range(0, 70, 2)
    batch_df = rows(
        *[(1000 * batch_id + 900, "a") for batch_id in matching_batch_ids],
        (1950, "a"),
        (70_000, "a"),
    )

    scanned_files = landing.around(batch_df, ["seq"], "seq", 70).inputFiles()
    assert {Path(file).parent.name for file in scanned_files} == {
        f"batch={batch_id}" for batch_id in matching_batch_ids
    }
    assert_tables_equal(landing.admit(batch_df, 70), [(1950, "a"), (70_000, "a")])


def test_landing_tracks_sequence_numbers_per_topic(spark, tmp_path, rows):
    landing = LandingTable(spark, str(tmp_path), SCHEMA, topic=["day"])
    landing.admit(rows((1, "a"), (900, "b")), 0)
    assert (
        landing.around(
            rows((2, "a"), (901, "b")), ["day", "seq"], "seq", 1
        ).inputFiles()
        == []
    )
    assert_tables_equal(landing.admit(rows((1, "a"), (1, "b")), 1), [(1, "b")])
