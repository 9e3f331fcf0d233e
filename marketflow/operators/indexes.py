"""Share-weighted indexes: the level is the sum of price times weight, divided by the divisor.

A member that has not traded yet contributes zero, so the level is understated until all members
have a price. ``members`` is the result of :func:`index_members`.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
)

from marketflow.functions.clock import utc_date
from marketflow.plans.lookup import lookup_join
from marketflow.plans.slicing import SLICE, repartition_by_slice, ensure_global_slices
from marketflow.plans.staging import stage

# Each component is split into a multiple of this unit and a remainder, summed separately. The
# multiples sum exactly, so an extreme price leaves no rounding error after a trade replaces it.
COARSE_UNIT = 1 << 20


def _explode_constituents(index_defs: DataFrame) -> DataFrame:
    return index_defs.selectExpr(
        "index_name",
        "base_level",
        "inline(arrays_zip(constituents, weights)) AS (symbol, weight)",
    )


def index_divisors(index_defs: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each index's member count, worth at base prices and divisor for its base level."""
    return (
        _explode_constituents(index_defs)
        .join(instruments, "symbol")
        .groupBy("index_name")
        .agg(
            count("*").alias("members_total"),
            expr("sum(base_price * weight)").alias("base_worth"),
            expr("sum(base_price * weight) / max(base_level)").alias("divisor"),
        )
    )


def index_members(index_defs: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one row per index and member, with its weight and :func:`index_divisors` columns."""
    # Spark eliminates an outer join to an aggregate when none of the aggregate's columns are used.
    divisors = index_divisors(index_defs, instruments)
    return _explode_constituents(index_defs).join(divisors, "index_name", "left")


def weighted_components(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per trade and index containing its symbol, with the weighted price."""
    weighted = lookup_join(
        trades, members.select("index_name", "symbol", "weight"), "symbol"
    )
    return weighted.withColumn("component", expr("price * weight"))


def member_trades(trades: DataFrame, members: DataFrame, index_name: str) -> DataFrame:
    """Return the :func:`weighted_components` of one index, or no rows if the name is unknown."""
    selected_members = members.filter(col("index_name") == index_name)
    return weighted_components(trades, selected_members).drop("index_name")


def index_components(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each member's weighted price from ``prices`` (``symbol, last_seq, last_price``)."""
    return prices.join(members, "symbol").selectExpr(
        "index_name",
        "symbol",
        "weight",
        "last_seq",
        "last_price",
        "last_price * weight AS component",
    )


def index_levels(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the level of every index with at least one member in ``prices``."""
    return (
        prices.join(members, "symbol")
        .groupBy("index_name")
        .agg(
            expr("sum(last_price * weight) / max(divisor)").alias("index_level"),
            count("*").alias("members_priced"),
            F.max("members_total").alias("members_total"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def sliced_member_trades(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Return the trades of index members, assigned to global slices shared by all symbols."""
    sliced = ensure_global_slices(_filter_to_members(trades, members))
    return sliced.select("seq", "ts", "symbol", "price", SLICE)


def _filter_to_members(df: DataFrame, members: DataFrame) -> DataFrame:
    return lookup_join(df, members.select("symbol"), "symbol", "left_semi")


def slice_closes(sliced: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the latest ``seq`` and price, max timestamp and trade count per slice and symbol.

    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    return sliced.groupBy(SLICE, "symbol").agg(
        F.max("seq").alias("seq"),
        F.max("ts").alias("ts"),
        max_by("price", "seq").alias("price"),
        count("*").alias("trades"),
        *extra_aggs,
    )


def carry_forward_prices(closes: DataFrame) -> DataFrame:
    """Compute each slice's opening state from the :func:`slice_closes` of all earlier slices."""
    symbol_window = Window.partitionBy("symbol").orderBy(SLICE)
    last_slice = closes.agg(F.max(SLICE)).scalar()
    return (
        closes.withColumns(
            {
                "ts": F.max("ts").over(symbol_window),
                "trades": F.sum("trades").over(symbol_window),
                "next_slice": lead(SLICE).over(symbol_window),
            }
        )
        .withColumn("stands_until", coalesce("next_slice", last_slice))
        .filter(f"{SLICE} < stands_until")
        .withColumn(SLICE, expr(f"explode(sequence({SLICE} + 1, stands_until))"))
        .select(*closes.columns)
    )


def level_series(
    trades: DataFrame, members: DataFrame, closes: DataFrame | None = None
) -> DataFrame:
    """Compute every index's level after each member trade.

    ``clock_ts`` is the index's running max trade timestamp; ``step`` is its running trade count.

    A trade moves its index by the change in its own component, so the level is a running sum. Each
    slice is seeded with the prices carried forward from earlier slices, so it can be processed
    independently. A trade is shuffled once, regardless of how many indexes contain its symbol.

    If the trades are already sliced, supply their staged :func:`slice_closes` to save a pass.
    """
    sliced = sliced_member_trades(trades, members)
    closes = (
        stage(slice_closes(sliced))
        if closes is None
        else _filter_to_members(closes, members)
    )
    opening_prices = carry_forward_prices(closes).withColumn("is_new", lit(False))
    prices = sliced.selectExpr("*", "1L AS trades", "true AS is_new").unionByName(
        opening_prices
    )
    price_changes = repartition_by_slice(prices).withColumn(
        "previous", lag("price").over(_slice_window("symbol"))
    )

    new = "price * weight"
    old = "coalesce(previous, 0) * weight"
    new_coarse, old_coarse = (
        f"rint({x} / {COARSE_UNIT}) * {COARSE_UNIT}" for x in (new, old)
    )
    running_window = _slice_window("index_name").rowsBetween(
        Window.unboundedPreceding, 0
    )
    coarse_sum = expr(f"sum({new_coarse} - {old_coarse})").over(running_window)
    remainder_sum = expr(f"sum(({new} - {new_coarse}) - ({old} - {old_coarse}))").over(
        running_window
    )
    levels = lookup_join(price_changes, members, "symbol").select(
        "index_name",
        "seq",
        "ts",
        "symbol",
        "is_new",
        ((coarse_sum + remainder_sum) / col("divisor")).alias("index_level"),
        count_if(isnull("previous")).over(running_window).alias("members_priced"),
        F.max("ts").over(running_window).alias("clock_ts"),
        F.sum("trades").over(running_window).alias("step"),
    )
    return levels.filter("is_new").drop("is_new")


def _slice_window(key: str) -> WindowSpec:
    return Window.partitionBy(SLICE, key).orderBy("seq")


def daily_bars(series: DataFrame) -> DataFrame:
    """Aggregate a :func:`level_series` into daily OHLC bars.

    A late trade counts toward the day on which it moved the index.
    """
    return series.groupBy("index_name", utc_date("clock_ts").alias("trade_date")).agg(
        min_by("index_level", "seq").alias("open_level"),
        F.max("index_level").alias("high_level"),
        F.min("index_level").alias("low_level"),
        max_by("index_level", "seq").alias("close_level"),
        count("*").alias("updates"),
    )
