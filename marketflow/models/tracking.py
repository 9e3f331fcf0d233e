"""Sparse index tracking: approximate each large index with a small basket of its members.

Greedy forward selection fits the basket's price changes over about one trading day to the index's.
Weights must be positive, and the basket's value is anchored to the index level at the end of
training. Fitting changes rather than levels avoids spurious regression between trending series.

Every member is a candidate. Spark aggregates each candidate's cross-products with the index and
with the selected members, so Python only needs a few values per member to select the next one.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    median,
    row_number,
    sequence,
    when,
)

from marketflow.functions.clock import HOUR, time_bucket_to_date
from marketflow.models.holdout import TEST_DAYS, in_test_period
from marketflow.operators.bars import time_bucket_closes
from marketflow.plans.shipping import register_module_by_value
from marketflow.plans.staging import stage

register_module_by_value(__name__)

_MEMBER_KEY_COLUMNS = ["index_name", "symbol"]
_MOVE_HOURS = 8
# Weight of the final index level in the fit, relative to one price change observation.
_ANCHOR_WEIGHT = 100
# Shrinkage intensity towards a model of independent, equally volatile members.
# A few weeks of closes contain many spurious correlations, and an illiquid member appears to have
# zero volatility until its next trade.
_SHRINKAGE = 0.5
# A close that differs from both neighbours by more than this factor is treated as a bad print.
_BAD_PRINT_FACTOR = 2


def build_tracking_baskets(
    trades: DataFrame,
    members: DataFrame,
    basket_size: int = 5,
    min_members: int = 20,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Fit a tracking basket for each large index and return one row per index and basket member.

    The sum of weight times price estimates the index level. ``tracking_error`` is the median
    relative error against the hourly index level over the last ``test_days`` dates, which are held
    out from training. ``baseline_error`` is the same metric for a basket of the index's largest
    components. Baskets are fitted on hourly closes rather than individual trades.
    """
    eligible_members = members.where(col("members_total") >= min_members)
    index_weights = eligible_members.selectExpr(
        *_MEMBER_KEY_COLUMNS, "weight / divisor AS points"
    )
    closes = stage(
        time_bucket_closes(trades, HOUR).withColumn(
            "date", time_bucket_to_date(HOUR, "slot")
        )
    )
    hours = closes.select(
        "slot", in_test_period(closes, "date", test_days).alias("held_out")
    )
    hours = stage(
        hours.distinct().withColumn("hour", row_number().over(Window.orderBy("slot")))
    )
    closes = closes.join(hours, "slot")
    train_hours, total_hours = hours.selectExpr(
        "count_if(NOT held_out)", "count(*)"
    ).first()

    prices = _fill_hourly_closes(
        drop_bad_prints(closes.where("NOT held_out")), 1, train_hours, backfill=True
    )
    price_change = col("close") - lag("close", _MOVE_HOURS).over(
        _symbol_history_window()
    )
    price_changes = stage(prices.withColumn("move", coalesce(price_change, lit(0.0))))
    candidates = _build_candidates(price_changes, index_weights)
    for rank in range(basket_size):
        candidates = (
            _with_cross_products(candidates, price_changes, rank)
            if rank
            else candidates
        )
        candidates = stage(
            candidates.groupBy("index_name").applyInPandas(
                _select_next_member, candidates.schema
            )
        )

    basket = candidates.where("place > 0").select(
        "index_name", "place", "symbol", "basket_weight"
    )
    errors = _compute_tracking_errors(
        candidates,
        index_weights,
        _fill_hourly_closes(closes, train_hours + 1, total_hours),
        basket_size,
    )
    return basket.join(errors, "index_name", "left")


def drop_bad_prints(closes: DataFrame) -> DataFrame:
    """Drop closes that are outliers against both nearest neighbours, preserving level shifts."""
    neighbours = {
        offset: lead("close", offset).over(_symbol_history_window())
        for offset in (-2, -1, 1, 2)
    }
    ratios = [
        col("close") / coalesce(neighbours[offset], neighbours[-2 * offset])
        for offset in (-1, 1)
    ]
    within_bounds = [
        ratio.between(1 / _BAD_PRINT_FACTOR, _BAD_PRINT_FACTOR) for ratio in ratios
    ]
    return (
        closes.withColumn("near", greatest(*within_bounds))
        .where("near IS NOT FALSE")
        .drop("near")
    )


def _symbol_history_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("hour")


def _fill_hourly_closes(
    closes: DataFrame, first_hour: int, last_hour: int, backfill: bool = False
) -> DataFrame:
    """Forward-fill each symbol's ``close`` over a range of trading hours.

    ``fresh`` marks the hours with an observed close.
    """
    valid_from = greatest("hour", lit(first_hour))
    if backfill:
        valid_from = when(
            row_number().over(_symbol_history_window()) == 1, first_hour
        ).otherwise(valid_from)
    valid_to = coalesce(lead("hour").over(_symbol_history_window()) - 1, lit(last_hour))
    intervals = closes.withColumns({"since": valid_from, "until": valid_to}).where(
        "since <= until"
    )
    exploded = intervals.withColumn("each", explode(sequence("since", "until")))
    return exploded.selectExpr(
        "symbol", "each AS hour", "close", "each = hour AS fresh"
    )


def _build_candidates(price_changes: DataFrame, index_weights: DataFrame) -> DataFrame:
    """Compute each member's cross-product with itself (``own``) and the index (``target``)."""
    member_changes = price_changes.join(index_weights, "symbol")
    index_changes = member_changes.groupBy("index_name", "hour").agg(
        F.expr("sum(points * move) AS index_move")
    )
    member_stats = (
        member_changes.join(index_changes, ["index_name", "hour"])
        .groupBy(*_MEMBER_KEY_COLUMNS, "points")
        .agg(
            max_by("close", "hour").alias("final"),
            count_if("fresh").alias("closes"),
            F.expr("sum(move * move) AS squares"),
            F.expr("sum(move * index_move) AS with_index"),
        )
    )

    def sum_over_index(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(Window.partitionBy("index_name"))

    final_price = col("final")
    index_level = sum_over_index("points * final")
    pooled_squares = sum_over_index(
        "closes * squares / final / final"
    ) / sum_over_index("closes")
    shrinkage_term = _SHRINKAGE * final_price**2 * pooled_squares
    target = _regularised_cross_product(
        col("with_index"), final_price, index_level
    ) + shrinkage_term * col("points")
    return member_stats.select(
        *_MEMBER_KEY_COLUMNS,
        "points",
        "final",
        (
            _regularised_cross_product(col("squares"), final_price, final_price)
            + shrinkage_term
        ).alias("own"),
        target.alias("target"),
        array().cast("array<double>").alias("with_picks"),
        lit(0).alias("place"),
        lit(0.0).alias("basket_weight"),
    )


def _regularised_cross_product(
    observed: Column, final_value: Column, other_final_value: Column
) -> Column:
    return (
        1 - _SHRINKAGE
    ) * observed + _ANCHOR_WEIGHT * final_value * other_final_value


def _with_cross_products(
    candidates: DataFrame, price_changes: DataFrame, rank: int
) -> DataFrame:
    """Append each candidate's cross-product with its index's member selected at ``rank``, if any."""
    selected = candidates.where(col("place") == rank).join(price_changes, "symbol")
    selected_changes = selected.selectExpr(
        "index_name", "hour", "move AS their_move", "final AS their_final"
    )
    cross_product = _regularised_cross_product(
        F.expr("sum(move * their_move)"), F.max("final"), F.max("their_final")
    )
    cross_products = (
        candidates.join(price_changes, "symbol")
        .join(selected_changes, ["index_name", "hour"])
        .groupBy(*_MEMBER_KEY_COLUMNS)
        .agg(array(cross_product).alias("more"))
    )
    appended = concat("with_picks", coalesce("more", array()))
    joined = candidates.join(cross_products, _MEMBER_KEY_COLUMNS, "left")
    return joined.withColumn("with_picks", appended).drop("more")


def _select_next_member(members: pd.DataFrame) -> pd.DataFrame:
    """Add the member that most improves the least-squares fit while all weights stay positive."""
    members = members.sort_values(["place", "symbol"], ignore_index=True)
    selected = members.index[members["place"] > 0].tolist()
    best_weights = None
    best_score = 0.0
    for candidate in members.index[members["place"] == 0]:
        basket = members.loc[[*selected, candidate]]
        gram = np.zeros((len(basket), len(basket)))
        gram[:, :-1] = np.stack(basket["with_picks"].tolist())
        gram[:-1, -1] = gram[-1, :-1]
        np.fill_diagonal(gram, basket["own"].to_numpy())
        weights = np.linalg.lstsq(gram, basket["target"])[0]
        if (weights > 0).all() and weights @ basket["target"] > best_score:
            best_weights = pd.Series(weights, basket.index)
            best_score = weights @ basket["target"]
    if best_weights is not None:
        members.loc[best_weights.index, "basket_weight"] = best_weights
        members.loc[best_weights.index[-1], "place"] = len(best_weights)
    return members


def _compute_tracking_errors(
    candidates: DataFrame, index_weights: DataFrame, prices: DataFrame, basket_size: int
) -> DataFrame:
    """Compute each index's error for the fitted basket and a baseline of its largest components."""
    index_window = Window.partitionBy("index_name")
    rank = row_number().over(index_window.orderBy(F.expr("-points * final"), "symbol"))
    baseline_weight = when(rank <= basket_size, col("points"))
    scale = F.expr("sum(points * final)").over(index_window) / F.expr(
        "sum(held * final)"
    ).over(index_window)
    basket_weights = candidates.withColumn("held", baseline_weight).select(
        *_MEMBER_KEY_COLUMNS,
        F.expr("basket_weight AS tracking"),
        (col("held") * scale).alias("baseline"),
    )
    basket_names = ("tracking", "baseline")
    hourly_errors = (
        prices.join(index_weights, "symbol")
        .join(basket_weights, _MEMBER_KEY_COLUMNS, "left")
        .groupBy("index_name", "hour")
        .agg(
            bool_or("fresh").alias("moved"),
            *[
                F.expr(f"abs(sum({name} * close) / sum(points * close) - 1) AS {name}")
                for name in basket_names
            ],
        )
    )
    medians = [median(name).alias(f"{name}_error") for name in basket_names]
    return hourly_errors.where("moved").groupBy("index_name").agg(*medians)
