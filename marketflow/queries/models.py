"""Queries that fit a model to historical data and return its output."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.market import Market
from marketflow.models import activity, factors, peers, timeouts, tracking
from marketflow.operators.returns import hourly_returns


def activity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each symbol's hourly trade count one day ahead for the last five trading days."""
    return activity.forecast_activity(Market(spark, folder).trades)


def timeout_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the timeout risk of each request in the last five days."""
    market = Market(spark, folder)
    return timeouts.predict_timeout_risk(
        market.read("trade_log"), market.read("reply_log")
    )


def instrument_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster instruments into six peer groups by activity, trade size and base price deviation."""
    market = Market(spark, folder)
    return peers.cluster_peers(
        peers.build_trading_profiles(market.positive_trades, market.instruments)
    )


def return_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's loadings on the top three factors explaining hourly returns."""
    return factors.compute_factor_loadings(
        hourly_returns(Market(spark, folder).positive_trades)
    )


def index_tracking_basket(spark: SparkSession, folder: str) -> DataFrame:
    """Select and weight five members of each large index to track it out of sample."""
    market = Market(spark, folder)
    return tracking.build_tracking_baskets(market.positive_trades, market.members)
