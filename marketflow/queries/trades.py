"""Queries on the typed trade feed: validation, traded value (``worth``) and price extremes."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.jobs import ingest
from marketflow.market import Market
from marketflow.operators import quality, validation, worth
from marketflow.plans.staging import create_scratch_folder


def resolve_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each trade's instrument by ticker, falling back to the instrument code."""
    market = Market(spark, folder)
    return validation.resolve_instruments(market.read("trades"), market.instruments)


def valid_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the feed and return each trade's price and traded value, or its rejection reason."""
    return ingest.ingest_trade_feed(
        Market(spark, folder), create_scratch_folder(spark, "feed")
    )


def resent_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Report resent trades and the traded value they add to the totals, per symbol and day."""
    return quality.resent_trades(Market(spark, folder).trades)


def trade_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the traded value (price times volume) of each valid trade."""
    return worth.with_worth(Market(spark, folder).trades).select(
        "seq", "symbol", "worth"
    )


def price_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price of each valid trade, regardless of volume."""
    return Market(spark, folder).trades.select("seq", "ts", "symbol", "price")


def symbol_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's traded value and high, low and latest price in a single pass."""
    return worth.symbol_stats(Market(spark, folder).trades)


def worth_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total traded value per symbol."""
    return symbol_stats(spark, folder).select("symbol", "worth")


def max_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest price per symbol."""
    return symbol_stats(spark, folder).select("symbol", "high_price")


def min_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest price per symbol."""
    return symbol_stats(spark, folder).select("symbol", "low_price")


def latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's latest trade price by arrival order."""
    return worth.get_latest_prices(Market(spark, folder).trades)


def total_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the simple and compounded grand totals of traded value."""
    return worth.compute_grand_total(
        worth.compute_symbol_totals(Market(spark, folder).trades)
    ).drop("trade_count")


def total_worth_compounded(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's contribution to the simple and compounded grand totals."""
    return worth.compute_symbol_totals(Market(spark, folder).trades)


def running_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's cumulative traded value after every trade."""
    return worth.running_worth(Market(spark, folder).trades)


def running_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's running high and low after every trade."""
    return worth.running_extremes(Market(spark, folder).trades)


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the simple and compounded market-wide running totals after every trade."""
    return worth.running_total(Market(spark, folder).trades)
