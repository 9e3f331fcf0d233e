"""A day-ahead forecast of each symbol's hourly trade count, for capacity planning.

The forecast is a daily count times each hour's historical share of market trades. The daily count
comes from a regression, pooled over all symbols, on a symbol's last day, last week and full history.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit

from marketflow.functions.clock import (
    HOUR,
    time_bucket_id,
    time_bucket_to_timestamp,
    utc_date,
)
from marketflow.models.holdout import TEST_DAYS, in_test_period
from marketflow.operators.daily import DAILY_KEY_COLUMNS, cross_join_trade_dates
from marketflow.plans.staging import stage

# Each feature is the mean daily count over a lookback window, given in trading days.
_LOOKBACKS = {"last_day": -1, "last_week": -5, "whole_past": Window.unboundedPreceding}
# Shrink the regression towards the historical mean, with a prior worth this many trades.
_PRIOR = np.array([0.0, 0.0, 1.0])
_PRIOR_TRADES = 100


def forecast_activity(trades: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return actual and forecast hourly trades in the test period, for symbols seen in training."""
    bucketed = trades.withColumns(
        {"trade_date": utc_date(), "hour": time_bucket_id(HOUR)}
    )
    hourly = stage(
        bucketed.groupBy(*DAILY_KEY_COLUMNS, "hour").agg(count("*").alias("trades"))
    )
    is_test = in_test_period(hourly, "trade_date", test_days)
    train_df = hourly.filter(~is_test)
    daily_features = _build_daily_features(hourly, train_df.select("symbol").distinct())

    predictions = daily_features.filter(is_test).select(
        "symbol",
        greatest(_fit_daily_count(daily_features.filter(~is_test)), lit(0.0)).alias(
            "daily_count"
        ),
        expr("24L * unix_date(trade_date)").alias("midnight"),
        expr("explode(sequence(0, 23))").alias("hour_of_day"),
    )
    return (
        predictions.withColumn("hour", expr("midnight + hour_of_day"))
        .join(_hourly_profile(train_df), "hour_of_day", "left")
        .join(hourly, ["symbol", "hour"], "left")
        .select(
            "symbol",
            time_bucket_to_timestamp(HOUR, "hour").alias("hour_start"),
            expr("coalesce(trades, 0)").alias("actual_trades"),
            expr("daily_count * coalesce(share, 0)").alias("forecast_trades"),
        )
    )


def _build_daily_features(hourly: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return trade counts per symbol and trading day, with features from earlier days only."""
    counts = hourly.groupBy(*DAILY_KEY_COLUMNS).agg(F.sum("trades").alias("trades"))
    daily = (
        cross_join_trade_dates(symbols, hourly)
        .join(counts, DAILY_KEY_COLUMNS, "left")
        .fillna({"trades": 0})
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    features = {
        name: avg("trades").over(symbol_window.rowsBetween(start, -1))
        for name, start in _LOOKBACKS.items()
    }
    return stage(daily.withColumns(features).filter("day > 0"))


def _fit_daily_count(train_df: DataFrame) -> Column:
    """Fit a ridge regression from aggregated sums and return the predicted daily count column."""
    # The variance of a count grows with its level. Unweighted, the busiest symbol would dominate.
    sum_exprs = [
        f"coalesce(sum({a} * {b} / (1 + whole_past)), 0)"
        for a in _LOOKBACKS
        for b in (*_LOOKBACKS, "trades")
    ]
    sums = np.reshape(train_df.selectExpr(*sum_exprs).first(), (len(_LOOKBACKS), -1))
    ridge = _PRIOR_TRADES * np.eye(len(_LOOKBACKS))
    coefficients = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1] + ridge @ _PRIOR)
    return sum(
        col(name) * float(value) for name, value in zip(_LOOKBACKS, coefficients)
    )


def _hourly_profile(hourly: DataFrame) -> DataFrame:
    """Return the share of all trades in each hour of the day."""
    total = hourly.agg(F.sum("trades")).scalar()
    by_hour = hourly.groupBy(expr("pmod(hour, 24)").alias("hour_of_day"))
    counts = by_hour.agg(F.sum("trades").alias("in_hour"))
    return counts.select("hour_of_day", (col("in_hour") / total).alias("share"))
