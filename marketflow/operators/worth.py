"""Traded worth and price extremes, as snapshots and as running values after every trade.

Trades are aggregated in arrival order, so a late trade counts at its arrival position.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, least, lit, max_by

from marketflow import topics
from marketflow.operators.indexes import slice_closes
from marketflow.plans.running import (
    Max,
    Min,
    Sum,
    with_running_aggregates,
    aggregate_prior_slices,
)
from marketflow.plans.slicing import (
    SLICE,
    repartition_by_slice,
    ensure_global_slices,
    assign_slices,
)
from marketflow.plans.staging import stage

# The state needed to resume a symbol's running aggregates after a range of its trades.
SUMMARY_SCHEMA = (
    "symbol string, trade_count bigint, total_worth double, compounded_worth double,"
    " high_price double, low_price double"
)
# Slice ID for the summaries that a computation resumes from. Sorts before all other slices.
_PRIOR_STATE_SLICE = -2


def with_worth(trades: DataFrame) -> DataFrame:
    """Add ``worth``, the price times the volume."""
    return trades.withColumn("worth", expr("price * volume"))


def symbol_stats(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade count, worth and high, low and last price. Supports streaming."""
    return merge_symbol_stats(
        trades.selectExpr(
            "symbol",
            "1 AS trade_count",
            "price * volume AS worth",
            "price AS high_price",
            "price AS low_price",
            "price AS last_price",
            "seq AS last_seq",
        )
    )


def merge_symbol_stats(stats: DataFrame) -> DataFrame:
    """Merge :func:`symbol_stats` results for disjoint sets of trades, in any order."""
    return stats.groupBy("symbol").agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("worth").alias("worth"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("last_price", "last_seq").alias("last_price"),
        F.max("last_seq").alias("last_seq"),
    )


def get_latest_prices(trades: DataFrame) -> DataFrame:
    """Return each symbol's latest price and its sequence number.

    Supports streaming, and duplicates do not affect the result.
    """
    return trades.groupBy("symbol").agg(
        F.max("seq").alias("last_seq"), max_by("price", "seq").alias("last_price")
    )


def running_worth(trades: DataFrame) -> DataFrame:
    """Compute each symbol's cumulative worth after every trade."""
    running_totals = with_running_aggregates(
        with_worth(trades), ["symbol"], ["seq"], {"running_worth": Sum("worth")}
    )
    return running_totals.select("seq", "symbol", "worth", "running_worth")


def running_extremes(trades: DataFrame) -> DataFrame:
    """Compute each symbol's running high and low price after every trade."""
    aggregates = {"running_high": Max("price"), "running_low": Min("price")}
    return with_running_aggregates(trades, ["symbol"], ["seq"], aggregates).select(
        "seq", "symbol", *aggregates
    )


def find_new_extremes(trades: DataFrame, prior_stats: DataFrame) -> DataFrame:
    """Return the trades that set a new high or low for their symbol, with the previous extreme.

    ``prior_stats`` is the :func:`symbol_stats` result for all earlier trades. A price within
    those extremes can neither set a new one nor prevent one, so most trades are filtered out before
    the shuffle.
    """
    joined = trades.join(
        prior_stats.select("symbol", "high_price", "low_price"), "symbol", "left"
    )
    candidates = joined.filter("(price BETWEEN low_price AND high_price) IS NOT TRUE")
    aggregates = {
        "high": Max("price", exclusive=True),
        "low": Min("price", exclusive=True),
    }
    return (
        with_running_aggregates(candidates, ["symbol"], ["seq"], aggregates)
        .withColumns(
            {"high": greatest("high", "high_price"), "low": least("low", "low_price")}
        )
        .filter("price > high OR price < low")
        .selectExpr(
            "seq",
            "symbol",
            "if(price > high, 'high', 'low') AS kind",
            "price",
            "if(price > high, high, low) AS previous_extreme",
        )
    )


def compute_symbol_summaries(
    trades: DataFrame, prior_summaries: DataFrame | None = None
) -> DataFrame:
    """Compute one ``SUMMARY_SCHEMA`` row per symbol, resuming from ``prior_summaries`` if given."""
    return _merge_slice_summaries(
        _with_prior_slice_totals(
            _summarize_slices(assign_slices(trades, ["seq"], ["symbol"])),
            prior_summaries,
        )
    )


def compute_symbol_totals(trades: DataFrame) -> DataFrame:
    """Compute each symbol's contribution to the :func:`grand total <compute_grand_total>`."""
    return compute_symbol_summaries(trades).drop("high_price", "low_price")


def compute_grand_total(totals: DataFrame) -> DataFrame:
    """Sum :func:`compute_symbol_totals` across the market. Return no rows if nothing has traded.

    ``total_worth`` is the plain sum. ``compounded_worth`` adds up every running per-symbol total,
    which is what a consumer gets by summing the worth log: trades worth 10 and 20 give 40.
    """
    return totals.groupBy(lit(topics.TOTAL_KEY).alias("record_key")).agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_worth").alias("total_worth"),
        F.sum("compounded_worth").alias("compounded_worth"),
    )


def running_total(trades: DataFrame) -> DataFrame:
    """Compute both forms of the :func:`grand total <compute_grand_total>` after every trade."""
    return compute_running_metrics(trades)[0].select(
        "seq", "total_worth", "compounded_worth"
    )


def stage_summaries_and_closes(sliced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage the summaries and the closes per slice and symbol in one pass over the trades.

    The summaries are for :func:`compute_running_metrics` with ``compounded=False``.
    """
    staged = stage(
        _with_zero_compounded_worth(_summarize_slices(sliced, with_closes=True))
    )
    summary_columns = [
        "trade_count",
        "total_worth",
        "compounded_worth",
        "high_price",
        "low_price",
    ]
    return staged.select(SLICE, "symbol", *summary_columns), staged.drop(
        *summary_columns
    )


def compute_running_metrics(
    trades: DataFrame,
    prior_summaries: DataFrame | None = None,
    compounded: bool = True,
    summaries: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the running metrics after every trade, and the updated summaries.

    The metrics are the symbol's worth, high and low, and both market totals. A small table of
    summaries per slice and symbol provides each slice's initial values. These are unioned in as
    seed rows that sort before the trades, which avoids joining the trades. With
    ``compounded=False``, the compounded total is omitted and the summaries need no sort.

    Trades that are already sliced may come with that table as ``summaries``; see
    :func:`stage_summaries_and_closes`.
    """
    sliced = ensure_global_slices(trades)
    if summaries is None:
        summaries = _summarize_slices(sliced)
        summaries = stage(
            summaries if compounded else _with_zero_compounded_worth(summaries)
        )
    elif compounded:
        raise ValueError("Shared summaries do not hold the compounded total.")
    slice_summaries = _with_prior_slice_totals(summaries, prior_summaries)
    total_aggs = {"plain": Sum("total_worth"), "carried": Sum("compounded_worth")}
    seed_rows = slice_summaries.selectExpr(
        SLICE,
        "symbol",
        "worth_before AS own",
        "high_before AS high",
        "low_before AS low",
    ).unionByName(
        aggregate_prior_slices(slice_summaries, [], [SLICE], total_aggs),
        allowMissingColumns=True,
    )

    input_exprs = ["worth AS own", "price AS high", "price AS low", "worth AS plain"]
    trade_rows = with_worth(sliced).selectExpr(
        SLICE, "seq", "ts", "symbol", *input_exprs
    )
    all_rows = trade_rows.unionByName(
        seed_rows.filter(f"{SLICE} != {_PRIOR_STATE_SLICE}"), allowMissingColumns=True
    )
    symbol_aggs = {
        "running_worth": F.sum("own"),
        "running_high": F.max("high"),
        "running_low": F.min("low"),
    }
    market_aggs = {"total_worth": F.sum("plain")}
    if compounded:
        market_aggs["compounded_worth"] = expr(
            "sum(if(seq IS NULL, carried, running_worth))"
        )
    metrics = (
        repartition_by_slice(all_rows)
        .withColumns(
            {
                name: agg.over(_cumulative_window("symbol"))
                for name, agg in symbol_aggs.items()
            }
        )
        .withColumns(
            {name: agg.over(_cumulative_window()) for name, agg in market_aggs.items()}
        )
        .filter("seq IS NOT NULL")
    )
    return metrics.select(
        "seq", "ts", "symbol", *symbol_aggs, *market_aggs
    ), _merge_slice_summaries(slice_summaries)


def _cumulative_window(*keys: str) -> WindowSpec:
    """Return a window over a slice's rows up to the current one. A null ``seq`` sorts first."""
    return (
        Window.partitionBy(SLICE, *keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _summarize_slices(sliced: DataFrame, with_closes: bool = False) -> DataFrame:
    """Compute one ``SUMMARY_SCHEMA`` row per slice and symbol, ignoring earlier slices."""
    trades = with_worth(sliced).withColumn(
        "running_worth", F.sum("worth").over(_cumulative_window("symbol"))
    )
    aggregates = [
        count("*").alias("trade_count"),
        F.sum("worth").alias("total_worth"),
        F.sum("running_worth").alias("compounded_worth"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
    ]
    if with_closes:
        return slice_closes(trades, *aggregates)
    return trades.groupBy(SLICE, "symbol").agg(*aggregates)


def _with_zero_compounded_worth(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("compounded_worth", lit(0.0))


def _with_prior_slice_totals(
    summaries: DataFrame, prior_summaries: DataFrame | None
) -> DataFrame:
    """Add the symbol's worth, high and low before each slice, and adjust ``compounded_worth``."""
    if prior_summaries is not None:
        summaries = summaries.unionByName(
            prior_summaries.withColumn(SLICE, lit(_PRIOR_STATE_SLICE))
        )
    prior_window = (
        Window.partitionBy("symbol")
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_totals = summaries.withColumns(
        {
            "worth_before": coalesce(F.sum("total_worth").over(prior_window), lit(0.0)),
            "high_before": F.max("high_price").over(prior_window),
            "low_before": F.min("low_price").over(prior_window),
        }
    )
    # The running total of each of the slice's trades also includes all of the earlier worth.
    compounded = expr("compounded_worth + trade_count * worth_before")
    return with_prior_totals.withColumn("compounded_worth", compounded)


def _merge_slice_summaries(slice_summaries: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("trade_count", "total_worth", "compounded_worth")
    ]
    extremes = [
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
    ]
    return slice_summaries.groupBy("symbol").agg(*sums, *extremes)
