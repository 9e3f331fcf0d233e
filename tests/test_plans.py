"""Tests for the shared query plan helpers: correctness and handling of skewed keys."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, collect_list, desc, last, lit
from marketflow.plans.components import connected_components
from marketflow.plans.copies import drop_duplicate_rows
from marketflow.plans.lookup import lookup_join
from marketflow.plans.parallel import run_in_parallel
from marketflow.plans.running import Last, Max, Min, Sum, with_running_aggregates
from marketflow.plans.slicing import MAX_ROWS_SETTING, SLICE, UNSLICED, assign_slices
from marketflow.plans.staging import create_scratch_folder, scratch_scope, stage
from marketflow.session import clone_session
from tests.support.compare import assert_tables_equal
from tests.support.markets import timestamp_at

NUM_ROWS = 30_000
ORDER_KEY_EXPRESSIONS = {
    "even": "id",
    "one far outlier": "if(id = 0, -4000000000000000000, id)",
    "beyond the precision of a double": "4000000000000000000 + id",
    "a third tied": "if(id % 3 = 1, 15000, id)",
    "all tied": "5L",
}


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("shape", ORDER_KEY_EXPRESSIONS)
def test_slices_are_small_and_follow_sort_order(spark, shape, keys):
    df = spark.range(NUM_ROWS).selectExpr(
        "id", f"{ORDER_KEY_EXPRESSIONS[shape]} AS t", "if(id % 2 = 0, 0, id) key"
    )
    sliced = (
        assign_slices(df, ["t", "id"], keys)
        .toArrow()
        .to_pandas()
        .sort_values(["t", "id"])
    )
    assert len(sliced) == NUM_ROWS
    assert sliced.groupby([SLICE, *keys]).size().max() < NUM_ROWS / 8
    assert (sliced[sliced.key == 0] if keys else sliced)[SLICE].is_monotonic_increasing
    if keys:
        assert set(sliced[sliced.key != 0][SLICE]) == {UNSLICED}


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("collected_cuts", [7, 1000])
def test_slice_size_stays_bounded_for_large_inputs(
    spark, monkeypatch, collected_cuts, keys
):
    monkeypatch.setattr("marketflow.plans.slicing._MOST_COLLECTED_CUTS", collected_cuts)
    spark.conf.set(MAX_ROWS_SETTING, 100)
    try:
        df = spark.range(NUM_ROWS).withColumn("key", lit(0))
        sliced = assign_slices(df, ["id"], keys).toArrow().to_pandas().sort_values("id")
        assert len(sliced) == NUM_ROWS and sliced[SLICE].is_monotonic_increasing
        assert sliced[SLICE].value_counts().max() < 250
    finally:
        spark.conf.unset(MAX_ROWS_SETTING)


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_native_window_functions(spark, keys, backward):
    df = spark.range(2000).selectExpr(
        "id",
        "if(id % 3 = 0, id % 50, -1) AS key",
        "id DIV 400 AS t",
        "if(id % 700 BETWEEN 300 AND 330, hash(id) % 100, NULL) AS x",
    )
    window = Window.partitionBy(*keys).orderBy(
        *map(desc if backward else asc, ["t", "id"])
    )
    native_aggs = {
        Sum: F.sum("x"),
        Max: F.max("x"),
        Min: F.min("x"),
        Last: last("x", True),
    }
    aggregates, expected_columns = {}, {}
    for agg_class, native_agg in native_aggs.items():
        for exclusive in (False, True):
            name = f"{agg_class.__name__}_{exclusive}"
            frame = window.rowsBetween(
                Window.unboundedPreceding, -1 if exclusive else 0
            )
            aggregates[name], expected_columns[name] = agg_class(
                "x", exclusive
            ), native_agg.over(frame)
    actual_df = with_running_aggregates(df, keys, ["t", "id"], aggregates, backward)
    assert_tables_equal(actual_df, df.withColumns(expected_columns).toArrow())


def test_clone_session_inherits_modifiable_config_without_changing_original(spark):
    SparkSession.builder.config("spark.executor.memory", "2g").getOrCreate()
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": "5"})
    assert clone.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (spark, clone)
    ] == ["2", "5"]


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(5).sample(range(400), 400)
    components = [nodes[:300], nodes[300:398], nodes[398:]]
    edges = [edge for component in components for edge in zip(component, component[1:])]
    labels_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    actual = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, components)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(spark, how):
    fact_df = spark.createDataFrame(
        [("a", 1), ("A", 2), (None, 3), ("", 4)], "key string, n int"
    )
    dim_df = spark.createDataFrame(
        [("a", 5), ("a", 6), (None, 7), ("", 8)], "key string, m int"
    )
    assert_tables_equal(
        lookup_join(fact_df, dim_df, "key", how),
        fact_df.join(dim_df, "key", how).toArrow(),
    )


def test_deduplication_preserves_signed_zero(spark):
    df = spark.createDataFrame(
        [(1, -0.0), (1, -0.0), (2, 0.0)], "seq long, price double"
    )
    assert [repr(row.price) for row in sorted(drop_duplicate_rows(df).collect())] == [
        "-0.0",
        "0.0",
    ]


def test_scratch_scope_removes_only_tables_staged_inside_it(spark):
    def get_staging_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = stage(spark.range(3))
    with scratch_scope():
        inner_dirs = [
            get_staging_dir(df)
            for df in run_in_parallel(spark, lambda: stage(outer_df))
        ]
        assert all(path.exists() for path in inner_dirs)
    assert not any(path.exists() for path in inner_dirs)
    assert outer_df.count() == 3


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    path = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "test")
