"""Pairwise correlations of hourly returns, and groups of correlated symbols."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, size, struct

from marketflow.operators.returns import MIN_RETURNS
from marketflow.plans.components import connected_components
from marketflow.plans.shipping import register_module_by_value
from marketflow.plans.staging import stage

register_module_by_value(__name__)

_CORRELATION_SCHEMA = (
    "symbol_a string, symbol_b string, common_hours bigint, correlation double"
)


def return_correlations(
    returns: DataFrame,
    min_hours: int = MIN_RETURNS,
    block_size: int = 100,
    at_least: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of each symbol pair over the hours where both have a return.

    The correlation is null if either symbol's returns are constant over those hours. To avoid a
    self-join on hour, symbols are hashed into blocks of about ``block_size``, and each task computes
    one tile of the correlation matrix from two blocks. If ``at_least`` is set, pairs below that
    threshold are filtered out within the task.
    """
    series = stage(
        returns.groupBy("symbol")
        .agg(collect_list(struct("hour", "log_return")).alias("points"))
        .where(size("points") >= min_hours)
        .selectExpr("symbol", "points.hour AS hours", "points.log_return AS returns")
    )
    num_blocks = max(math.ceil(series.count() / block_size), 1)
    tiled = series.selectExpr(
        "*",
        f"pmod(hash(symbol), {num_blocks}) AS block",
        f"explode(sequence(0, {num_blocks - 1})) AS other",
    ).selectExpr(
        "*", "least(block, other) AS tile_row", "greatest(block, other) AS tile_column"
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        pairs = _correlate_tile(tile, min_hours)
        return pairs if at_least is None else pairs[pairs["correlation"] >= at_least]

    # Tiles are small but CPU-heavy, so repartition to stop Spark coalescing them into one task.
    tiles = tiled.repartition(
        num_blocks * (num_blocks + 1) // 2, "tile_row", "tile_column"
    )
    return tiles.groupBy("tile_row", "tile_column").applyInPandas(
        correlate, _CORRELATION_SCHEMA
    )


def _correlate_tile(tile: pd.DataFrame, min_hours: int) -> pd.DataFrame:
    """Compute correlations between a tile's two blocks, or within the block of a diagonal tile."""
    tile = tile.sort_values("symbol")
    symbols = tile["symbol"].to_numpy()
    block_ids = tile["block"].to_numpy()
    hours = np.unique(np.concatenate(tile["hours"].tolist()))
    matrix = np.full((len(tile), len(hours)), np.nan)
    for row, (symbol_hours, returns) in enumerate(zip(tile["hours"], tile["returns"])):
        matrix[row, np.searchsorted(hours, symbol_hours)] = returns
    has_return = ~np.isnan(matrix)
    common_hours = (has_return.astype(float) @ has_return.T.astype(float)).astype(
        np.int64
    )

    in_tile = tile["other"].to_numpy()[:, None] == block_ids[None, :]
    pair_mask = np.triu(in_tile & (common_hours >= min_hours), 1)
    correlation = np.full(pair_mask.shape, np.nan)
    for row in np.flatnonzero(pair_mask.any(axis=1)):
        returns_b = matrix[np.ix_(pair_mask[row], has_return[row])]
        returns_a = np.where(np.isnan(returns_b), np.nan, matrix[row, has_return[row]])
        correlation[row, pair_mask[row]] = (
            _standardise(returns_a) * _standardise(returns_b)
        ).sum(axis=1)

    indices_a, indices_b = np.nonzero(pair_mask)
    return pd.DataFrame(
        {
            "symbol_a": symbols[indices_a],
            "symbol_b": symbols[indices_b],
            "common_hours": common_hours[pair_mask],
            "correlation": correlation[pair_mask].clip(-1, 1),
        }
    )


def _standardise(rows: np.ndarray) -> np.ndarray:
    """Centre each row, fill missing values with 0 and scale to unit norm. Constant rows become NaN."""
    centred = np.nan_to_num(rows - np.nanmean(rows, axis=1, keepdims=True))
    has_variance = np.nanmin(rows, axis=1) < np.nanmax(rows, axis=1)
    return (
        centred
        / np.where(has_variance, np.linalg.norm(centred, axis=1), np.nan)[:, None]
    )


def find_comovement_groups(
    symbols: DataFrame, returns: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Group ``symbols`` into connected components of the return correlation graph.

    Two symbols share an edge if their correlation is at least ``threshold``. Each group is
    identified by its minimum symbol, and an isolated symbol forms a singleton group.
    """
    correlated_pairs = return_correlations(returns, at_least=threshold)
    edges = stage(correlated_pairs.selectExpr("symbol_a AS a", "symbol_b AS b"))
    degrees = (
        edges.selectExpr("explode(array(a, b)) AS symbol").groupBy("symbol").count()
    )
    labels = connected_components(edges).withColumnRenamed("node", "symbol")
    groups = labels.groupBy("component").agg(
        F.min("symbol").alias("lowest"), count("*").alias("size")
    )
    connected_symbols = labels.join(groups, "component").join(degrees, "symbol")
    return symbols.join(connected_symbols, "symbol", "left").selectExpr(
        "symbol",
        "coalesce(lowest, symbol) AS group_symbol",
        "coalesce(size, 1) AS group_size",
        "coalesce(count, 0) AS links",
    )
