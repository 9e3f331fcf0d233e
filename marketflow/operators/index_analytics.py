"""Index attribution, price coverage and reweighting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    least,
    lit,
    product,
    row_number,
)

from marketflow.functions.clock import HOUR
from marketflow.operators.daily import cross_join_trade_dates


def attribution(closes: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each member's contribution in index points from the change in its daily close."""
    return closes.join(members, "symbol").selectExpr(
        "index_name",
        "symbol",
        "trade_date",
        "close_price",
        "previous_close",
        "weight * (close_price - coalesce(previous_close, 0)) / divisor AS points",
    )


def price_coverage(
    trades: DataFrame,
    members: DataFrame,
    instruments: DataFrame,
    stale_seconds: int = HOUR,
) -> DataFrame:
    """Report each index's unpriced and stale members, by count and share of value at base prices.

    A member is unpriced if it has never traded, and stale if its last trade is more than
    ``stale_seconds`` older than the most recent trade of any member of the index.
    """
    last_trade_times = trades.groupBy("symbol").agg(F.max("ts").alias("last_ts"))
    index_last_ts = F.max("last_ts").over(Window.partitionBy("index_name"))
    member_freshness = (
        members.join(instruments.select("symbol", "base_price"), "symbol")
        .join(last_trade_times, "symbol", "left")
        .withColumn("clock_ts", index_last_ts)
        .selectExpr(
            "*",
            "base_price * weight / base_worth AS share",
            f"last_ts + INTERVAL {stale_seconds} SECONDS < clock_ts AS stale",
        )
    )
    return member_freshness.groupBy("index_name", "clock_ts").agg(
        expr("count_if(last_ts IS NULL)").alias("members_unpriced"),
        expr("sum(if(last_ts IS NULL, share, 0))").alias("unpriced_share"),
        count_if("stale").alias("members_stale"),
        expr("sum(if(stale, share, 0))").alias("stale_share"),
    )


def capped_weights(components: DataFrame, max_share: float = 0.10) -> DataFrame:
    """Reweight each index so that no positive component's share exceeds ``max_share``.

    For an index of ``n`` members, the cap is raised to ``2 / n`` if that is higher. Iteratively
    redistributing the excess scales all uncapped shares by one factor, which is computed directly:
    capping the ``k`` largest shares implies a factor, and the solution is the maximum over ``k``.
    """
    index_window = Window.partitionBy("index_name")
    ascending_window = index_window.orderBy("component", "symbol")
    member_count = count("*").over(index_window)
    component_shares = components.withColumns(
        {
            "raw_share": col("component") / F.sum("component").over(index_window),
            "cap": greatest(lit(max_share), 2 / member_count),
            "larger": member_count - row_number().over(ascending_window),
        }
    )
    implied_factor = expr("1 - larger * cap") / F.sum("raw_share").over(
        ascending_window
    )
    scale_factor = F.max("implied").over(index_window)
    return (
        component_shares.withColumn("implied", implied_factor)
        .withColumn("capped_share", least("cap", scale_factor * col("raw_share")))
        .selectExpr(
            "index_name",
            "symbol",
            "raw_share",
            "capped_share",
            "weight * capped_share / raw_share AS new_weight",
        )
    )


def chained_cap_index(board: DataFrame, members: DataFrame) -> DataFrame:
    """Compute a chain-linked, market-cap-weighted series for each index from a daily ``board``.

    Each daily return uses the previous day's members and share counts, so share count changes and
    newly priced members cause no discontinuity in the level. Prices must be positive.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    holdings = board.select(
        "symbol",
        "day",
        "last_price",
        lag("last_price").over(symbol_window).alias("previous_price"),
        lag("shares").over(symbol_window).alias("held"),
    ).filter("held > 0")
    gross_returns = (
        holdings.join(members.select("index_name", "symbol"), "symbol")
        .groupBy("index_name", "day")
        .agg(
            expr("sum(held * last_price) / sum(held * previous_price)").alias("move"),
            count("*").alias("used"),
        )
    )
    index_dates = cross_join_trade_dates(
        members.select("index_name", "base_level").distinct(), board
    )
    cumulative_growth = product("move").over(
        Window.partitionBy("index_name").orderBy("day")
    )
    return index_dates.join(gross_returns, ["index_name", "day"], "left").select(
        "index_name",
        "trade_date",
        (col("base_level") * coalesce(cumulative_growth, lit(1.0))).alias(
            "index_level"
        ),
        coalesce("used", lit(0)).alias("members_used"),
    )
