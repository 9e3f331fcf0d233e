"""Queries on shares outstanding and market capitalisation."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.market import Market
from marketflow.operators import capitalisation


def latest_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current shares outstanding per symbol after applying all updates and deletes."""
    return capitalisation.latest_shares(Market(spark, folder).read("share_updates"))


def shares_history(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the share feed into validity intervals for each share count."""
    return capitalisation.shares_history(Market(spark, folder).read("share_updates"))


def market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Multiply the latest price by the latest share count for each symbol that has both."""
    market = Market(spark, folder)
    return capitalisation.market_cap(market.trades, market.read("share_updates"))


def market_cap_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Emit a market cap per price or share count update, and a delete when a count is deleted."""
    market = Market(spark, folder)
    events = capitalisation.union_cap_events(
        market.trades, market.read("share_updates")
    )
    return capitalisation.cap_changelog(events).drop("step")


def trade_cap_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade with the share count as of its timestamp and the implied market cap."""
    market = Market(spark, folder)
    return capitalisation.trade_cap_as_of(market.trades, market.read("share_updates"))
