"""Shares outstanding and market capitalisation.

``updates`` have the columns ``seq, ts, symbol, shares``. An update with null ``shares`` is a
tombstone that deletes the symbol's share count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, unix_micros

from marketflow.plans.as_of import as_of
from marketflow.plans.running import (
    Last,
    Max,
    Sum,
    with_running_aggregates,
    with_sliced_running_aggregates,
)
from marketflow.plans.slicing import SLICE, assign_slices
from marketflow.plans.staging import stage


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each symbol, including tombstones."""
    return (
        updates.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(
            F.max("seq").alias("seq"),
            max_by("ts", "seq").alias("ts"),
            max_by("shares", "seq").alias("shares"),
        )
    )


def latest_shares(updates: DataFrame) -> DataFrame:
    """Return current share counts, excluding symbols whose latest update is a tombstone."""
    return latest_updates(updates).filter("shares IS NOT NULL")


def shares_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of share counts.

    Consecutive equal counts collapse into one row, valid until the next change or tombstone.
    """
    # Wrap shares in a struct, which is never null, so that tombstones are carried between rows.
    wrapped = updates.filter("symbol IS NOT NULL").selectExpr(
        "*", "struct(shares) AS held", "1 AS one"
    )
    sliced = assign_slices(wrapped, ["seq"], ["symbol"])
    keys, order_by = ["symbol"], ["seq"]

    with_remaining = with_sliced_running_aggregates(
        sliced, keys, order_by, {"remaining": Sum("one")}, backward=True
    )
    previous_agg = {"previous": Last("held", exclusive=True)}
    changes = (
        with_sliced_running_aggregates(
            with_remaining, keys, order_by, previous_agg, digest=sliced
        )
        .filter("NOT previous <=> held")
        .selectExpr("*", "struct(seq, ts, remaining) AS start")
    )
    next_agg = {"next": Last("start", exclusive=True)}
    return (
        with_sliced_running_aggregates(changes, keys, order_by, next_agg, backward=True)
        .filter("shares IS NOT NULL")
        .selectExpr(
            "symbol",
            "seq AS from_seq",
            "ts AS from_ts",
            "next.seq AS to_seq",
            "next.ts AS to_ts",
            "shares",
            "remaining - coalesce(next.remaining, 0) AS updates",
        )
    )


def union_cap_events(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Union batch or streaming trades and share updates, keeping the slice column if both have it."""
    slice_columns = (
        [SLICE] if SLICE in trades.columns and SLICE in updates.columns else []
    )
    trade_events = trades.selectExpr(
        "symbol", "1 AS is_trade", "seq", "ts", "price", *slice_columns
    )
    share_events = updates.filter("symbol IS NOT NULL").selectExpr(
        "symbol", "0 AS is_trade", "seq", "ts", "shares", *slice_columns
    )
    return trade_events.unionByName(share_events, allowMissingColumns=True)


def compact_cap_events(events: DataFrame) -> DataFrame:
    """Keep each symbol's latest trade and latest share update, dropping the timestamp."""
    return events.groupBy("symbol", "is_trade").agg(
        F.max("seq").alias("seq"),
        max_by("price", "seq").alias("price"),
        max_by("shares", "seq").alias("shares"),
    )


def latest_caps(events: DataFrame) -> DataFrame:
    """Return each symbol's latest price, share count and market cap from :func:`union_cap_events`.

    The market cap is null if either input is missing or deleted. Using one aggregation instead of
    joining two lets this run on streaming DataFrames as well.
    """
    trade_seq = expr("if(is_trade = 1, seq, NULL)")
    shares_seq = expr("if(is_trade = 0, seq, NULL)")
    latest = events.groupBy("symbol").agg(
        F.max(trade_seq).alias("trade_seq"),
        max_by("price", trade_seq).alias("last_price"),
        F.max(shares_seq).alias("shares_seq"),
        max_by("shares", shares_seq).alias("shares"),
    )
    return latest.withColumn("market_cap", expr("last_price * shares"))


def market_cap(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current market cap of every symbol that has both a price and a share count."""
    caps = latest_caps(union_cap_events(trades, updates)).filter(
        "market_cap IS NOT NULL"
    )
    return caps.select("symbol", "last_price", "shares", "market_cap")


def cap_changelog(events: DataFrame, digest: DataFrame | None = None) -> DataFrame:
    """Build a market cap changelog from the output of :func:`union_cap_events`.

    A row is emitted for each event after which the symbol has both a price and a share count.
    A tombstone for a symbol that had a market cap emits one row with a null cap.

    Sequence numbers are not comparable across feeds, so events are merged by ``clock_ts``, the
    running maximum timestamp per symbol and feed, with share updates first on ties. This preserves
    each feed's arrival order even when timestamps are out of order. ``step`` increases in each
    symbol's merged order.

    If both feeds are already sliced by ``seq``, pass a ``digest`` to scan ``events`` only once. It
    is a smaller set of events with the same maximum timestamp per slice, symbol and feed.
    """
    feed_keys = ["symbol", "is_trade"]
    clock_agg = {"clock": Max("micros")}
    with_micros = events.withColumn("micros", unix_micros("ts"))
    if digest is None:
        with_clock = with_running_aggregates(
            with_micros.drop(SLICE), feed_keys, ["seq"], clock_agg
        )
    else:
        digest = digest.withColumn("micros", unix_micros("ts"))
        with_clock = with_sliced_running_aggregates(
            with_micros, feed_keys, ["seq"], clock_agg, digest=digest
        ).drop(SLICE)
    # Encode tombstones as NaN, because a null would be forward-filled with the previous count.
    encoded = stage(with_clock.drop("ts", "micros")).selectExpr(
        "*",
        "if(is_trade = 0, coalesce(double(shares), double('NaN')), NULL) AS held",
        "1 AS one",
    )
    aggregates = {
        "price_now": Last("price"),
        "held_now": Last("held"),
        "held_before": Last("held", exclusive=True),
        "step": Sum("one"),
    }
    has_shares = "nanvl(held_now, NULL) IS NOT NULL"
    supersedes_shares = "is_trade = 0 AND nanvl(held_before, NULL) IS NOT NULL"
    return (
        with_running_aggregates(
            encoded, ["symbol"], ["clock", "is_trade", "seq"], aggregates
        )
        .filter(f"price_now IS NOT NULL AND ({has_shares} OR {supersedes_shares})")
        .selectExpr(
            "if(is_trade = 1, 'trade', 'shares') AS side",
            "seq",
            "symbol",
            "timestamp_micros(clock) AS clock_ts",
            "price_now * nanvl(held_now, NULL) AS market_cap",
            "step",
        )
    )


def trade_cap_as_of(trades: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the share count and market cap as of each trade's event time, including late data."""
    share_counts = updates.filter("symbol IS NOT NULL").select(
        "symbol", "seq", "ts", "shares"
    )
    return as_of(trades, share_counts, ["symbol"], "in_force").selectExpr(
        "seq",
        "symbol",
        "in_force.seq AS update_seq",
        "in_force.shares AS shares",
        "price * in_force.shares AS market_cap",
    )
