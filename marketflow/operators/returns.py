"""Close-to-close log returns, realized volatility and beta. Prices must be positive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, ln

from marketflow.functions.clock import HOUR, MINUTE, time_bucket_to_date
from marketflow.operators.bars import time_bucket_closes

# Minimum number of hourly returns required to report a statistic.
MIN_RETURNS = 20


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and ``hour`` bucket where the previous hour has a close."""
    return compute_returns_from_closes(time_bucket_closes(trades, HOUR))


def compute_returns_from_closes(closes: DataFrame) -> DataFrame:
    """Compute the same result as :func:`hourly_returns` from precomputed hourly closes."""
    previous_hour_window = (
        Window.partitionBy("symbol").orderBy("slot").rangeBetween(-1, -1)
    )
    return (
        closes.withColumn("previous_close", F.max("close").over(previous_hour_window))
        .filter("previous_close IS NOT NULL")
        .selectExpr(
            "symbol",
            "slot AS hour",
            "close",
            "previous_close",
            "ln(close / previous_close) AS log_return",
        )
    )


def realized_volatility(trades: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute realized volatility per symbol and date.

    This is the square root of the sum of squared log returns between non-empty time buckets.
    """
    previous_close = lag("close").over(
        Window.partitionBy("symbol", "trade_date").orderBy("slot")
    )
    return (
        time_bucket_closes(trades, seconds)
        .withColumn("trade_date", time_bucket_to_date(seconds, "slot"))
        .withColumn("log_return", ln(col("close") / previous_close))
        .filter("log_return IS NOT NULL")
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("return_count"),
            expr("sqrt(sum(log_return * log_return))").alias("volatility"),
        )
    )


def compute_member_beta(
    returns: DataFrame, members: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each member's beta against its index from :func:`hourly_returns` output.

    An index's hourly return includes only the members that have a return in that hour. Beta is
    null if the index's returns are constant.
    """
    hour_window = Window.partitionBy("index_name", "hour")
    closing_value = expr("sum(weight * close)").over(hour_window)
    opening_value = expr("sum(weight * previous_close)").over(hour_window)
    beta_sql = "if(min(index_return) < max(index_return), regr_slope(log_return, index_return), NULL)"
    return (
        returns.join(members.select("index_name", "symbol", "weight"), "symbol")
        .withColumn("index_return", ln(closing_value / opening_value))
        .groupBy("index_name", "symbol")
        .agg(count("*").alias("return_count"), expr(beta_sql).alias("beta"))
        .filter(col("return_count") >= min_returns)
    )
