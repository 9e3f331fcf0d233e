"""End-of-day reports. Late records are assigned to the date of their event time (``ts``).

Trades and share updates are first aggregated to one row per symbol and date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    desc,
    expr,
    lag,
    last,
    max_by,
    posexplode,
    row_number,
    struct,
    try_divide,
)

from marketflow.functions.clock import event_order_key, utc_date
from marketflow.operators.bars import aggregate_bars
from marketflow.operators.worth import with_worth
from marketflow.plans.staging import stage

DAILY_KEY_COLUMNS = ["symbol", "trade_date"]


def daily_bars(trades: DataFrame) -> DataFrame:
    """Aggregate trades into one OHLC bar per symbol and trade date."""
    return aggregate_bars(
        trades.withColumn("trade_date", utc_date()), DAILY_KEY_COLUMNS
    )


def daily_closes(trades: DataFrame) -> DataFrame:
    """Return each daily close with the symbol's previous close, regardless of gaps between dates."""
    previous_close = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    return daily_bars(trades).select(
        *DAILY_KEY_COLUMNS, "close_price", previous_close.alias("previous_close")
    )


def cross_join_trade_dates(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Cross join ``df`` with each distinct ``trade_date`` in ``dates``, indexed from 0 as ``day``."""
    calendar = dates.agg(array_sort(collect_set("trade_date"))).scalar()
    return df.withColumn("_calendar", calendar).select(
        *df.columns, posexplode("_calendar").alias("day", "trade_date")
    )


def _with_closing_shares(daily_stats: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``shares`` as of the end of each row's date, or null if missing or deleted."""
    share_counts = (
        updates.filter("symbol IS NOT NULL")
        .groupBy("symbol", utc_date().alias("trade_date"))
        .agg(
            struct(max_by("shares", event_order_key()).alias("shares")).alias("_count")
        )
    )
    running_window = Window.partitionBy("symbol").orderBy("trade_date")
    return (
        daily_stats.unionByName(share_counts, allowMissingColumns=True)
        .withColumn(
            "shares", last("_count", ignorenulls=True).over(running_window)["shares"]
        )
        .filter("_count IS NULL")
        .drop("_count")
    )


def daily_board(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Snapshot the board at the end of every trading ``day``, from each symbol's first trade on."""
    bars = stage(
        daily_bars(trades).select(
            *DAILY_KEY_COLUMNS, "worth", "high_price", "low_price", "close_price"
        )
    )
    grid = cross_join_trade_dates(bars.select("symbol").distinct(), bars).join(
        bars, DAILY_KEY_COLUMNS, "left"
    )
    running_window = Window.partitionBy("symbol").orderBy("trade_date")
    date_if_traded = expr("if(close_price IS NULL, NULL, trade_date)")
    board = grid.select(
        "day",
        "trade_date",
        "symbol",
        F.sum("worth").over(running_window).alias("worth"),
        F.max("high_price").over(running_window).alias("high_price"),
        F.min("low_price").over(running_window).alias("low_price"),
        last("close_price", ignorenulls=True).over(running_window).alias("last_price"),
        F.max(date_if_traded).over(running_window).alias("last_trade_date"),
    ).filter("last_price IS NOT NULL")
    with_shares = _with_closing_shares(board, updates)
    return with_shares.withColumn("market_cap", expr("last_price * shares"))


def rank_by_market_cap(board: DataFrame) -> DataFrame:
    """Rank positive market caps in a :func:`daily_board` per day, adding the previous day's rank."""
    day_window = Window.partitionBy("day")
    ranked = board.filter("market_cap > 0").withColumns(
        {
            "place": row_number().over(
                day_window.orderBy(desc("market_cap"), "symbol")
            ),
            "market_share": col("market_cap") / F.sum("market_cap").over(day_window),
        }
    )
    previous_day_window = (
        Window.partitionBy("symbol").orderBy("day").rangeBetween(-1, -1)
    )
    previous_rank = F.max("place").over(previous_day_window).alias("previous_place")
    return ranked.select(
        "trade_date", "symbol", "market_cap", "place", "market_share", previous_rank
    )


def turnover(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each symbol's daily share turnover and its fraction of the day's traded value."""
    worth_share = try_divide(
        "worth", F.sum("worth").over(Window.partitionBy("trade_date"))
    )
    daily_stats = daily_bars(trades).select(
        *DAILY_KEY_COLUMNS, "volume", worth_share.alias("worth_share")
    )
    with_shares = _with_closing_shares(daily_stats, updates)
    return with_shares.withColumn(
        "turnover", expr("if(shares > 0, volume / shares, NULL)")
    )


def top_movers(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's top gainers and losers by close-to-close return. Prices must be positive."""
    price_changes = (
        daily_closes(trades)
        .withColumn("price_change", expr("close_price / previous_close - 1"))
        .filter("price_change != 0")
        .withColumn("direction", expr("if(price_change > 0, 'up', 'down')"))
    )
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.abs("price_change").desc(), "symbol"
    )
    rank = row_number().over(rank_window).alias("place")
    return price_changes.select(
        "trade_date",
        "direction",
        rank,
        "symbol",
        "close_price",
        "previous_close",
        "price_change",
    ).filter(col("place") <= top_n)


def largest_trades(trades: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the largest trades by traded value per symbol and date.

    Spark also applies the limit on ``place`` before the shuffle, so each task shuffles only its
    local ``top_n`` trades per symbol and date.
    """
    rank_window = Window.partitionBy("trade_date", "symbol").orderBy(
        desc("worth"), "seq"
    )
    rank = row_number().over(rank_window).alias("place")
    enriched = with_worth(trades).withColumn("trade_date", utc_date())
    ranked = enriched.select(
        *DAILY_KEY_COLUMNS, rank, "seq", "volume", "price", "worth"
    )
    return ranked.filter(col("place") <= top_n)
