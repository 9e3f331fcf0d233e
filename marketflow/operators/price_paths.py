"""Path-dependent metrics over each symbol's trade prices. Prices must be positive."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, unix_micros, when

from marketflow.functions.clock import event_order_key
from marketflow.plans.lookup import lookup_join
from marketflow.plans.running import (
    Last,
    Max,
    with_running_aggregates,
    with_sliced_running_aggregates,
)
from marketflow.plans.shipping import register_module_by_value
from marketflow.plans.slicing import SLICE, UNSLICED, assign_slices
from marketflow.plans.staging import stage

register_module_by_value(__name__)


def find_band_breaches(
    trades: DataFrame, instruments: DataFrame, band: float = 0.12
) -> DataFrame:
    """Return trades priced outside the band around the base price or the previous trade's price."""
    with_previous = with_running_aggregates(
        trades, ["symbol"], ["seq"], {"previous": Last("price", exclusive=True)}
    )
    breaches_base = F.abs("from_base") > band
    breaches_previous = F.abs("from_previous") > band
    breach_type = (
        when(breaches_base & breaches_previous, "both")
        .when(breaches_base, "base")
        .otherwise("previous")
    )
    return (
        lookup_join(with_previous, instruments.select("symbol", "base_price"), "symbol")
        .selectExpr(
            "seq",
            "symbol",
            "price",
            "price / base_price - 1 AS from_base",
            "price / previous - 1 AS from_previous",
        )
        .where(breaches_base | breaches_previous)
        .withColumn("breach", breach_type)
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown from its running high, in event-time order.

    Also returns the ``seq`` of the peak, trough and recovery, all null if the price never fell.
    """
    order_cols = ["micros", "seq"]
    sliced = assign_slices(
        trades.withColumn("micros", unix_micros("ts")), order_cols, ["symbol"]
    )
    with_peak = with_sliced_running_aggregates(
        sliced, ["symbol"], order_cols, {"peak": Max("price")}
    )
    drawdown_sql = "struct(-(1 - price / peak) AS negated, timestamp_micros(micros) AS ts, seq, peak)"
    troughs = stage(
        with_peak.groupBy(SLICE, "symbol")
        .agg(expr(f"min({drawdown_sql})").alias("trough"))
        .groupBy("symbol")
        .agg(F.min("trough").alias("trough"))
        .select("symbol", "trough.*")
        .select(
            "symbol",
            "peak",
            F.abs("negated").alias("max_drawdown"),
            expr("if(negated < 0, seq, NULL)").alias("trough_seq"),
            event_order_key().alias("trough_position"),
        )
    )
    # The peak is the first trade to reach the peak price; the recovery is the first to reach it
    # after the trough.
    turning_points = (
        lookup_join(trades, troughs.where("max_drawdown > 0"), "symbol")
        .where("price >= peak")
        .withColumn("position", event_order_key())
        .groupBy("symbol")
        .agg(
            min_by("seq", "position").alias("peak_seq"),
            expr(
                "min_by(seq, if(position > trough_position, position, NULL)) AS recovery_seq"
            ),
        )
    )
    return troughs.join(turning_points, "symbol", "left").select(
        "symbol", "max_drawdown", "peak_seq", "trough_seq", "recovery_seq"
    )


def price_ema(trades: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Compute the exponential moving average (EMA) at each trade, over the symbol's full history.

    For high-volume symbols, a local EMA is first computed independently for each slice. The true
    EMA differs from it by a term that decays from the slice's opening value. Those opening values
    are propagated across slices using one summary row per slice.
    """

    def compute_ema(prices: np.ndarray, opening_ema: float) -> np.ndarray:
        local_ema = pd.Series(prices).ewm(alpha=alpha, adjust=False).mean().to_numpy()
        return local_ema + (1 - alpha) ** np.arange(1, len(prices) + 1) * (
            opening_ema - prices[0]
        )

    def summarize_slice(slice_trades: pa.Table) -> pa.Table:
        prices = slice_trades.sort_by("seq")["price"].to_numpy()
        closing_ema = compute_ema(prices, prices[0])[-1:]
        summary = {"first": prices[:1], "trades": [len(prices)], "ending": closing_ema}
        return pa.table(
            {
                SLICE: slice_trades[SLICE][:1],
                "symbol": slice_trades["symbol"][:1],
                **summary,
            }
        )

    def propagate_opening_emas(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by(SLICE)
        boundary_emas = [summaries["first"][0].as_py()]
        for row in summaries.to_pylist():
            decay = (1 - alpha) ** row["trades"]
            boundary_emas.append(
                row["ending"] + decay * (boundary_emas[-1] - row["first"])
            )
        return summaries.select([SLICE, "symbol"]).append_column(
            "opening", [boundary_emas[:-1]]
        )

    def compute_slice_ema(slice_trades: pa.Table, initial_state: pa.Table) -> pa.Table:
        slice_trades = slice_trades.sort_by("seq")
        prices = slice_trades["price"].to_numpy()
        ema = compute_ema(
            prices,
            initial_state["opening"][0].as_py() if len(initial_state) else prices[0],
        )
        return slice_trades.select(["seq", "symbol"]).append_column(
            "smoothed_price", [ema]
        )

    key_schema = f"{SLICE} bigint, symbol string"
    sliced = assign_slices(trades.select("seq", "symbol", "price"), ["seq"], ["symbol"])
    opening_emas = (
        sliced.where(f"{SLICE} != {UNSLICED}")
        .groupBy(SLICE, "symbol")
        .applyInArrow(
            summarize_slice, f"{key_schema}, first double, trades bigint, ending double"
        )
        .groupBy("symbol")
        .applyInArrow(propagate_opening_emas, f"{key_schema}, opening double")
    )
    cogrouped = sliced.groupBy(SLICE, "symbol").cogroup(
        opening_emas.groupBy(SLICE, "symbol")
    )
    return cogrouped.applyInArrow(
        compute_slice_ema, "seq bigint, symbol string, smoothed_price double"
    )
