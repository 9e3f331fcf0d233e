"""Tests for invariants that must hold between results for any input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from marketflow import Market
from marketflow.operators import (
    bars,
    capitalisation,
    index_analytics,
    indexes,
    returns,
    worth,
)
from tests.support.compare import assert_tables_equal
from tests.support.markets import INDEX_DEFS, INSTRUMENTS, timestamp_at


@pytest.fixture
def market(spark, awkward_tables):
    return Market(spark, awkward_tables)


def get_latest_by_key(df, key_col, value_col, order_col="seq"):
    return df.groupBy(key_col).agg(max_by(value_col, order_col).alias(value_col))


def test_index_levels_equal_base_levels_at_base_prices(market_of):
    market = market_of(
        trades=[
            (n, timestamp_at(0), row[0], 0, row[4]) for n, row in enumerate(INSTRUMENTS)
        ]
    )
    levels = indexes.index_levels(
        worth.get_latest_prices(market.trades), market.members
    )
    base_levels = [(name, level) for name, _, _, level in INDEX_DEFS]
    assert_tables_equal(levels.select("index_name", "index_level"), base_levels)


def test_latest_running_worth_matches_snapshot(market):
    latest = get_latest_by_key(
        worth.running_worth(market.trades), "symbol", "running_worth"
    )
    snapshot = worth.symbol_stats(market.trades).selectExpr(
        "symbol", "worth AS running_worth"
    )
    assert_tables_equal(latest, snapshot.toArrow())


def test_latest_index_level_matches_snapshot(market):
    series = indexes.level_series(market.trades, market.members)
    snapshot = indexes.index_levels(
        worth.get_latest_prices(market.trades), market.members
    )
    latest = get_latest_by_key(series, "index_name", "index_level")
    assert_tables_equal(latest, snapshot.select(*latest.columns).toArrow())


def test_latest_market_cap_in_changelog_matches_snapshot(market):
    feeds = (market.trades, market.read("share_updates"))
    changelog = capitalisation.cap_changelog(capitalisation.union_cap_events(*feeds))
    latest = get_latest_by_key(changelog, "symbol", "market_cap", "step").dropna()
    assert_tables_equal(
        latest, capitalisation.market_cap(*feeds).select(*latest.columns).toArrow()
    )


def test_open_share_history_intervals_match_latest_shares(market):
    updates = market.read("share_updates")
    open_intervals = capitalisation.shares_history(updates).filter("to_seq IS NULL")
    current = capitalisation.latest_shares(updates).select("symbol", "shares")
    assert_tables_equal(open_intervals.select(*current.columns), current.toArrow())


def test_weight_capping_preserves_index_value(market):
    prices = worth.get_latest_prices(market.positive_trades)
    components = indexes.index_components(prices, market.members)
    reweighted = index_analytics.capped_weights(components).join(prices, "symbol")
    assert reweighted.filter("capped_share < raw_share - 0.01").count() > 0
    after = reweighted.groupBy("index_name").agg(
        expr("sum(new_weight * last_price) AS worth")
    )
    before = components.groupBy("index_name").agg(F.sum("component").alias("worth"))
    assert_tables_equal(after, before.toArrow())


def test_volatility_is_independent_of_price_scale(market):
    trades_in_cents = market.positive_trades.withColumn("price", col("price") * 100)
    expected = returns.realized_volatility(market.positive_trades)
    assert_tables_equal(
        returns.realized_volatility(trades_in_cents), expected.toArrow()
    )


def test_running_total_is_independent_of_input_order_and_partitioning(market):
    shuffled = market.trades.repartition(7).sortWithinPartitions(F.hash("seq"))
    assert_tables_equal(
        worth.running_total(shuffled), worth.running_total(market.trades).toArrow()
    )


@pytest.mark.parametrize(
    "report", [bars.price_grid, bars.window_worth, returns.realized_volatility]
)
def test_rejects_interval_not_aligned_with_time_grid(market, report):
    with pytest.raises(ValueError, match="1000 s"):
        report(market.positive_trades, seconds=1000)
