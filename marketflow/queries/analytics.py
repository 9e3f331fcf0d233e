"""Price time series queries: bars, daily reports, risk and co-movement."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.clock import HOUR
from marketflow.market import Market
from marketflow.operators import bars, comovement, daily, price_paths, returns, sketches
from marketflow.plans.staging import stage


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trades into minute, hour and day OHLCV bars with average prices."""
    return bars.price_bars(Market(spark, folder).positive_trades)


def price_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill prices onto a 15-minute grid and report each price's staleness."""
    return bars.price_grid(Market(spark, folder).positive_trades)


def rolling_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade with its symbol's trailing five-minute volume-weighted average price."""
    return bars.rolling_vwap(Market(spark, folder).positive_trades)


def smoothed_price(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exponential moving average (EMA) of the price after each trade."""
    return price_paths.price_ema(Market(spark, folder).positive_trades)


def price_band_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find trades that deviate by more than 12% from the base price or previous trade price."""
    market = Market(spark, folder)
    return price_paths.find_band_breaches(market.positive_trades, market.instruments)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery."""
    return price_paths.max_drawdown(Market(spark, folder).positive_trades)


def daily_symbol_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return an end-of-day snapshot of the instrument board for each trading day."""
    market = Market(spark, folder)
    return daily.daily_board(market.trades, market.read("share_updates")).drop("day")


def daily_cap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank instruments by market cap at the end of each trading day."""
    market = Market(spark, folder)
    return daily.rank_by_market_cap(
        daily.daily_board(market.trades, market.read("share_updates"))
    )


def daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily share turnover and its fraction of the day's traded value."""
    market = Market(spark, folder)
    return daily.turnover(market.positive_trades, market.read("share_updates"))


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return daily.top_movers(Market(spark, folder).positive_trades)


def largest_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five trades by traded value per symbol and day."""
    return daily.largest_trades(Market(spark, folder).positive_trades)


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily realised volatility from five-minute closes."""
    return returns.realized_volatility(Market(spark, folder).positive_trades)


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly return correlations for symbol pairs with enough overlapping observations."""
    hourly_returns = returns.hourly_returns(Market(spark, folder).positive_trades)
    return comovement.return_correlations(hourly_returns)


def comovement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols linked by correlated returns, directly or transitively."""
    closes = stage(bars.time_bucket_closes(Market(spark, folder).positive_trades, HOUR))
    symbols = closes.select("symbol").distinct()
    return comovement.find_comovement_groups(
        symbols, returns.compute_returns_from_closes(closes)
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th price percentiles per symbol, daily and overall."""
    return sketches.estimate_price_quantiles(Market(spark, folder).trades)


def approx_busiest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Find each symbol's most frequent trade prices, with approximate counts."""
    return sketches.find_frequent_prices(Market(spark, folder).positive_trades)
