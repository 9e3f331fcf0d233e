"""Approximate aggregations that merge bounded-size sketches instead of raw rows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from marketflow.functions.clock import utc_date

ID_SKETCH_COLUMNS = (
    "reply_topic string, request_date date, deliveries bigint, ids binary"
)

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
_ID_SKETCH_BITS = 14


def _compute_quantiles_by_period(
    df: DataFrame,
    key_col: str,
    value_col: str,
    count_col: str,
    quantiles: dict[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute each key's count and quantiles within ``rank_error``, daily and for ``all`` dates."""
    estimate = percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    summary = (
        df.withColumn("date", utc_date())
        .groupingSets([[key_col, "date"], [key_col]], key_col, "date")
        .agg(count("*").alias(count_col), estimate.alias("quantiles"))
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)
    ]
    return summary.select(
        key_col,
        expr("coalesce(string(date), 'all') AS period"),
        count_col,
        *quantile_cols,
    )


def estimate_price_quantiles(trades: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each symbol's 1st, 50th and 99th price percentiles, a range robust to outliers."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    return _compute_quantiles_by_period(
        trades, "symbol", "price", "trade_count", quantiles, rank_error
    )


def estimate_latency_quantiles(
    outcomes: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate median and tail latency per reply topic for requests that received a reply."""
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    replied = outcomes.filter("status = 'replied'")
    return _compute_quantiles_by_period(
        replied, "reply_topic", "latency_ms", "replied", quantiles, rank_error
    )


def find_frequent_prices(trades: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Find every price that occurs in at least a ``min_support`` fraction of its symbol's trades.

    Prices at or below half that frequency are never returned. A frequent-items sketch with ``m``
    counters has an error of at most ``3.5 / m`` of the trade count. The sketch is sized to limit
    this to a quarter of ``min_support``, and the threshold is midway between the two bounds.
    """
    num_counters = math.ceil(3.5 / (min_support / 4))
    num_candidates = math.ceil(2 / min_support)
    top_prices = trades.groupBy("symbol").agg(
        count("*").alias("symbol_trades"),
        expr(f"approx_top_k(price, {num_candidates}, {num_counters})").alias("busiest"),
    )
    return (
        top_prices.selectExpr("*", "inline(busiest) AS (price, estimated_trades)")
        .filter(col("estimated_trades") >= 0.75 * min_support * col("symbol_trades"))
        .select("symbol", "price", "symbol_trades", "estimated_trades")
    )


def build_request_id_sketches(requests: DataFrame) -> DataFrame:
    """Count deliveries and build an HLL sketch of correlation ids per reply topic and date."""
    # Hash the ids first: the sketch ignores empty strings, but an empty id is valid.
    id_sketch = hll_sketch_agg(xxhash64("correlation_id"), _ID_SKETCH_BITS)
    return requests.groupBy("reply_topic", utc_date().alias("request_date")).agg(
        count("*").alias("deliveries"), id_sketch.alias("ids")
    )


def estimate_distinct_requests(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct id counts from :func:`build_request_id_sketches`."""
    cumulative_sketch = hll_union_agg("ids").over(
        Window.partitionBy("reply_topic").orderBy("request_date")
    )
    return sketches.select(
        "reply_topic",
        "request_date",
        "deliveries",
        hll_sketch_estimate("ids").alias("distinct_ids"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_ids_to_date"),
    )
