"""Tests for the physical plan properties that let queries scale on a large cluster."""

import re

import pytest

from marketflow.queries import catalog
from tests.support.compare import assert_tables_equal, run_expected_sql

QUERIES = catalog()


@pytest.fixture
def plan_of(spark, awkward_tables, capsys):
    def explain(name):
        QUERIES[name](spark, awkward_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["symbol_stats", "market_cap", "latest_shares"])
def test_snapshots_shuffle_once_after_partial_hash_aggregation(
    plan_of, no_automatic_broadcast, name
):
    operators = extract_operators(plan_of(name))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("approx_busiest_prices")
    assert "ReadSchema: struct<symbol:string,volume:int,price:double>" in plan
    assert "GreaterThan(volume,0)" in plan


def test_closing_prices_are_aggregated_without_sorting_trades(plan_of):
    assert "Sort" not in extract_operators(plan_of("price_bars"))


def test_top_trades_apply_window_group_limit_before_shuffle(plan_of):
    operators = extract_operators(plan_of("largest_trades"))
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


@pytest.mark.parametrize(
    "name",
    [
        "running_worth",
        "running_total",
        "shares_history",
        "market_cap_changelog",
        "trade_cap_as_of",
        "index_level_series",
        "price_band_breaches",
        "request_reply_match",
        "reply_audit",
        "trade_log_health",
        "metric_log_regressions",
    ],
)
def test_history_queries_partition_windows_by_slice_and_run_in_jvm(plan_of, name):
    plan = plan_of(name)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("slice#" in window for window in windows)
    operators = " ".join(extract_operators(plan))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", operators)


@pytest.mark.parametrize("name", ["running_total", "total_worth"])
def test_totals_scan_trades_once_and_use_single_broadcast_join(plan_of, name):
    plan = plan_of(name)
    assert plan.count("trades.parquet") == 1
    assert [op for op in extract_operators(plan) if op.endswith("Join")] == [
        "BroadcastHashJoin"
    ]


@pytest.mark.parametrize("name", ["symbol_stats", "index_level_series"])
def test_large_dimensions_use_shuffle_join_with_same_result(
    spark, awkward_tables, plan_of, no_automatic_broadcast, monkeypatch, name
):
    monkeypatch.setattr("marketflow.market.BROADCAST_BYTES", 0)
    assert "BroadcastExchange" not in extract_operators(plan_of(name))
    assert_tables_equal(
        QUERIES[name](spark, awkward_tables), run_expected_sql(awkward_tables, name)
    )
