"""Queries on market indexes."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.clock import HOUR
from marketflow.market import Market
from marketflow.operators import (
    daily,
    index_analytics,
    indexes,
    returns,
    throttle,
    worth,
)


def index_divisors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each index's divisor from its members' base prices and weights."""
    market = Market(spark, folder)
    return indexes.index_divisors(market.read("index_defs"), market.instruments)


def weighted_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each trade's weighted price in every index that contains its symbol."""
    market = Market(spark, folder)
    components = indexes.weighted_components(market.trades, market.members)
    return components.select("index_name", "seq", "symbol", "weight", "component")


def index_member_trades(
    spark: SparkSession, folder: str, index_name: str = "leaders-12"
) -> DataFrame:
    """Return the trades of the given index's members, with their weighted prices."""
    market = Market(spark, folder)
    return indexes.member_trades(market.trades, market.members, index_name)


def index_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest weighted price of each traded member of each index."""
    market = Market(spark, folder)
    return indexes.index_components(
        worth.get_latest_prices(market.trades), market.members
    )


def index_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each index's current level and its number of priced members."""
    market = Market(spark, folder)
    return indexes.index_levels(
        worth.get_latest_prices(market.trades), market.members
    ).drop("last_seq")


def index_price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each index with no price yet, or none in its last trading hour."""
    market = Market(spark, folder)
    return index_analytics.price_coverage(
        market.trades, market.members, market.instruments
    )


def index_level_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each index's level after every member trade."""
    market = Market(spark, folder)
    series = indexes.level_series(market.trades, market.members)
    return series.select("index_name", "seq", "symbol", "index_level", "members_priced")


def index_throttled(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index updates emitted with ten-second and one-hour throttle intervals."""
    market = Market(spark, folder)
    throttle_intervals = (throttle.DEFAULT_LIMIT_SECONDS, HOUR)
    updates, _ = throttle.throttle(market.trades, market.members, throttle_intervals)
    return updates.drop("ts", "step")


def index_daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily OHLC bars for each index."""
    market = Market(spark, folder)
    return indexes.daily_bars(indexes.level_series(market.trades, market.members))


def index_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each member's daily contribution to its indexes, in index points."""
    market = Market(spark, folder)
    return index_analytics.attribution(
        daily.daily_closes(market.trades), market.members
    )


def member_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each member's beta to its index from hourly returns."""
    market = Market(spark, folder)
    return returns.compute_member_beta(
        returns.hourly_returns(market.positive_trades), market.members
    )


def capped_index_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalance weights so that no member exceeds its index's weight cap."""
    market = Market(spark, folder)
    prices = worth.get_latest_prices(market.positive_trades)
    return index_analytics.capped_weights(
        indexes.index_components(prices, market.members)
    )


def chained_cap_index(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each index as a cap-weighted series, chain-linked daily."""
    market = Market(spark, folder)
    board = daily.daily_board(market.positive_trades, market.read("share_updates"))
    return index_analytics.chained_cap_index(board, market.members)
