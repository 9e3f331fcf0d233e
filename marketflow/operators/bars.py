"""Time-based trade aggregations: OHLC bars, price grids, rolling VWAP, rankings and bursts.

Trades are grouped by event time (``ts``), even if they arrive late. Each computation pre-aggregates
into time buckets, so window sizes scale with the time range rather than the number of trades.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from marketflow.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    event_order_key,
    time_bucket_to_date,
    time_bucket_id,
    time_bucket_start,
    time_bucket_to_timestamp,
)

BAR_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Bars store the event order keys of their open and close so that they can be merged.
BAR_SCHEMA = (
    "open_price double, high_price double, low_price double, close_price double,"
    " trade_count bigint, volume bigint, worth double,"
    " open_order decimal(38, 0), close_order decimal(38, 0)"
)
BURST_SCHEMA = "symbol string, first_ts timestamp, last_ts timestamp, trade_count bigint, volume bigint"


def aggregate_bars(trades: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate trades into one OHLC bar per key, with the columns in :data:`BAR_SCHEMA`."""
    with_order_key = trades.withColumn("position", event_order_key())
    return with_order_key.groupBy(*keys).agg(
        min_by("price", "position").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "position").alias("close_price"),
        count("*").alias("trade_count"),
        F.sum("volume").alias("volume"),
        expr("sum(price * volume)").alias("worth"),
        F.min("position").alias("open_order"),
        F.max("position").alias("close_order"),
    )


def merge_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bars computed from disjoint sets of trades. Input order does not matter."""
    return bars.groupBy(*keys).agg(
        min_by("open_price", "open_order").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "close_order").alias("close_price"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("volume").alias("volume"),
        F.sum("worth").alias("worth"),
        F.min("open_order").alias("open_order"),
        F.max("close_order").alias("close_order"),
    )


def price_bars(trades: DataFrame) -> DataFrame:
    """Return minute bars and their hour and day rollups. Trade volumes must be positive."""
    minute_bars = aggregate_bars(
        trades.withColumn("minute", time_bucket_start(MINUTE)), ["symbol", "minute"]
    )
    bar_keys = [
        struct(
            lit(size).alias("bar_size"),
            time_bucket_start(seconds, "minute").alias("bar_start"),
        )
        for size, seconds in BAR_SECONDS.items()
    ]
    exploded = minute_bars.select("*", inline(array(*bar_keys)))
    return (
        merge_bars(exploded, ["symbol", "bar_size", "bar_start"])
        .withColumn("vwap", expr("worth / volume"))
        .drop("worth", "open_order", "close_order")
    )


def time_bucket_closes(trades: DataFrame, seconds: int) -> DataFrame:
    """Return each symbol's ``close`` and ``trade_count`` per non-empty time bucket (``slot``)."""
    return trades.groupBy("symbol", time_bucket_id(seconds).alias("slot")).agg(
        max_by("price", event_order_key()).alias("close"),
        count("*").alias("trade_count"),
    )


def price_grid(trades: DataFrame, seconds: int = 15 * MINUTE) -> DataFrame:
    """Forward-fill closes into every bucket between a symbol's first and last trade of each date."""
    symbol_date_window = Window.partitionBy(
        "symbol", time_bucket_to_date(seconds, "slot")
    )
    valid_until = lead("slot").over(symbol_date_window.orderBy("slot")) - 1
    filled = (
        time_bucket_closes(trades, seconds)
        .withColumn("valid_until", coalesce(valid_until, "slot"))
        .selectExpr(
            "*", "posexplode(sequence(slot, valid_until)) AS (stale_slots, filled)"
        )
    )
    return filled.select(
        "symbol",
        time_bucket_to_timestamp(seconds, "filled").alias("slot_start"),
        expr("if(stale_slots = 0, trade_count, 0)").alias("trade_count"),
        col("close").alias("price"),
        "stale_slots",
    )


def rolling_vwap(trades: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute each trade's volume-weighted average price over a trailing window, bounds inclusive.

    Time is split into blocks of the window length. Each window is then a prefix of the current
    block plus a suffix of the previous block, starting at the same offset. Both are running sums,
    so the cost is linear. Avoiding subtraction prevents precision loss after a very large trade.
    """
    window_micros = seconds * MICROS_PER_SECOND
    measures = ["trades", "volume", "worth"]
    totals_by_ts = trades.groupBy("symbol", "ts").agg(
        count("*").alias("trades"),
        F.sum("volume").alias("volume"),
        expr("sum(price * volume)").alias("worth"),
    )
    # Emit each row twice: in its own block (echo = 0) and in the next block (echo = 1).
    exploded = totals_by_ts.selectExpr(
        "*",
        f"pmod(unix_micros(ts), {window_micros}) AS offset",
        "explode(array(0, 1)) AS echo",
    ).withColumn("block", time_bucket_id(seconds) + col("echo"))

    block_window = Window.partitionBy("block", "symbol").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("offset", "echo")
    suffix_window = block_window.orderBy(desc("offset"), desc("echo"))
    sums = {
        f"window_{name}": expr(f"sum(if(echo = 0, {name}, 0))").over(prefix_window)
        + expr(f"sum(if(echo = 1, {name}, 0))").over(suffix_window)
        for name in measures
    }
    window_totals = (
        exploded.withColumns(sums).filter("echo = 0").select("symbol", "ts", *sums)
    )
    return trades.join(window_totals, ["ts", "symbol"], "left").selectExpr(
        "seq",
        "symbol",
        "price",
        "window_trades",
        "window_volume",
        "window_worth / window_volume AS vwap",
    )


def window_worth(
    trades: DataFrame, seconds: int = HOUR, step_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Compute each symbol's traded value (``worth``) and trade count over sliding windows.

    ``seconds`` must be a multiple of ``step_seconds``.
    """
    if seconds % step_seconds:
        raise ValueError(
            f"A window of {seconds} s is not a number of {step_seconds} s steps."
        )
    step_totals = trades.groupBy(
        "symbol", time_bucket_id(step_seconds).alias("step")
    ).agg(expr("sum(price * volume)").alias("worth"), count("*").alias("trade_count"))
    exploded = step_totals.selectExpr(
        "*",
        f"explode(sequence(step - {seconds // step_seconds - 1}, step)) AS first_step",
    )
    partial_totals = exploded.withColumn(
        "window_start", time_bucket_to_timestamp(step_seconds, "first_step")
    )
    return merge_window_worth(partial_totals)


def merge_window_worth(partial_totals: DataFrame) -> DataFrame:
    """Merge :func:`window_worth` results computed from disjoint sets of trades."""
    return partial_totals.groupBy("window_start", "symbol").agg(
        F.sum("worth").alias("worth"), F.sum("trade_count").alias("trade_count")
    )


def top_symbols_per_window(window_totals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top symbols by traded value in each window of :func:`window_worth`."""
    rank_window = Window.partitionBy("window_start").orderBy(desc("worth"), "symbol")
    rank = row_number().over(rank_window).alias("place")
    ranked = window_totals.select(
        "window_start", rank, "symbol", "worth", "trade_count"
    )
    return ranked.filter(col("place") <= top_n)


def find_trading_bursts(trades: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Sessionise each symbol's trades into bursts, splitting at gaps longer than ``gap_seconds``."""
    # Trades in the same bucket of gap_seconds always belong to one burst, so pre-aggregate them.
    partial_bursts = _aggregate_bursts(
        trades.selectExpr(
            "*", "ts AS first_ts", "ts AS last_ts", "1 AS trade_count"
        ).withColumn("burst", time_bucket_id(gap_seconds))
    )
    return merge_bursts(partial_bursts, gap_seconds)


def merge_bursts(bursts: DataFrame, gap_seconds: int = MINUTE) -> DataFrame:
    """Merge each symbol's bursts that overlap or are at most ``gap_seconds`` apart."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_ts", "last_ts")
    previous_end = F.max("last_ts").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = f"unix_micros(first_ts) - unix_micros(reached) > {gap_seconds * MICROS_PER_SECOND}"
    with_burst_id = bursts.withColumn("reached", previous_end).withColumn(
        "burst", expr(f"count_if({exceeds_gap})").over(symbol_window)
    )
    return _aggregate_bursts(with_burst_id)


def _aggregate_bursts(partial_bursts: DataFrame) -> DataFrame:
    return (
        partial_bursts.groupBy("symbol", "burst")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("volume").alias("volume"),
        )
        .drop("burst")
    )
