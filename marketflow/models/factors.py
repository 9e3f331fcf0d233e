"""Statistical factors of hourly returns: the leading principal components across symbols.

The hours-by-symbols matrix stays distributed. Each iteration multiplies its covariance by a narrow
block of vectors, and the residuals of the current eigenvector estimates form the next block
(a restarted block Lanczos method). Only a few values per symbol are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, greatest, least, lit, struct

from marketflow.operators.returns import MIN_RETURNS
from marketflow.plans.shipping import register_module_by_value
from marketflow.plans.staging import stage

register_module_by_value(__name__)

# Extra vectors per block, beyond the number of factors, to speed up convergence.
_OVERSAMPLING_DIMENSIONS = 13
# Stop iterating once the relative gain in explained variance falls below this.
_CONVERGENCE_TOLERANCE = 1e-4


def compute_factor_loadings(
    returns: DataFrame,
    num_factors: int = 3,
    clip: float = 0.05,
    min_returns: int = MIN_RETURNS,
) -> DataFrame:
    """Return each symbol's loadings on orthonormal factors, by decreasing explained variance.

    Returns are clipped so that bad prints do not become factors, and missing returns count as 0.
    """
    spark = returns.sparkSession
    clipped = least(greatest("log_return", lit(-clip)), lit(clip)).alias("value")
    clipped_returns = stage(returns.select("symbol", "hour", clipped))
    symbol_stats = clipped_returns.groupBy("symbol").agg(
        count("*").alias("return_count"), F.sum("value").alias("total")
    )
    symbol_stats = symbol_stats.where(col("return_count") >= min_returns)
    loading_cols = [f"loading_{number}" for number in range(1, num_factors + 1)]
    schema = ", ".join(
        ["symbol string", "return_count bigint", *[f"{n} double" for n in loading_cols]]
    )
    symbols = symbol_stats.toArrow().sort_by("symbol").to_pandas()
    if len(symbols) < num_factors:
        return spark.createDataFrame([], schema)

    symbol_indices = spark.createDataFrame(
        pa.table({"symbol": symbols["symbol"], "place": symbols.index})
    )
    sparse_rows = stage(
        clipped_returns.join(symbol_indices, "symbol")
        .groupBy("hour")
        .agg(collect_list(struct("place", "value")).alias("row"))
        .selectExpr("row.place AS places", "row.value AS values")
    )
    loadings = _top_eigenvectors(sparse_rows, symbols["total"].to_numpy(), num_factors)
    result = symbols.drop(columns="total").assign(**dict(zip(loading_cols, loadings.T)))
    return spark.createDataFrame(pa.Table.from_pandas(result), schema)


def _top_eigenvectors(
    sparse_rows: DataFrame, column_sums: np.ndarray, num_factors: int
) -> np.ndarray:
    """Return the top eigenvectors of the scatter matrix, centring the rows via ``column_sums``."""
    means = column_sums / sparse_rows.count()
    block_size = num_factors + _OVERSAMPLING_DIMENSIONS
    basis = scatter_product = np.empty((len(column_sums), 0))
    residuals = np.random.default_rng(0).standard_normal((len(column_sums), block_size))
    prev_variance, explained_variance = -np.inf, 0.0
    while (
        explained_variance - prev_variance > _CONVERGENCE_TOLERANCE * explained_variance
        and basis.shape[1] < len(column_sums)
    ):
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        scatter_product = np.hstack(
            [
                scatter_product,
                _multiply_gram_matrix(sparse_rows, block)
                - np.outer(column_sums, means @ block),
            ]
        )
        eigenvalues, rotation = np.linalg.eigh(basis.T @ scatter_product)
        eigenvalues = eigenvalues[::-1][: 2 * block_size]
        rotation = rotation[:, ::-1][:, : 2 * block_size]
        basis = basis @ rotation
        scatter_product = scatter_product @ rotation
        residuals = (scatter_product - basis * eigenvalues)[:, :block_size]
        prev_variance = explained_variance
        explained_variance = eigenvalues[:num_factors].sum()
    eigenvectors = basis[:, :num_factors]
    # The sign of an eigenvector is arbitrary. Normalise it so that results are reproducible.
    return eigenvectors * np.where(eigenvectors.sum(axis=0) < 0, -1, 1)


def _multiply_gram_matrix(sparse_rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``X'X @ block``, where ``sparse_rows`` holds the rows of ``X``."""
    broadcast_block = sparse_rows.sparkSession.sparkContext.broadcast(block)

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(broadcast_block.value)
        for batch in batches:
            for indices, values in zip(batch["places"], batch["values"]):
                product[indices] += np.outer(
                    values, values @ broadcast_block.value[indices]
                )
        yield pd.DataFrame({"place": np.arange(len(product)), "product": list(product)})

    summed = (
        sparse_rows.mapInPandas(
            compute_partial_product, "place bigint, product array<double>"
        )
        .groupBy("place")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("product"))).alias("product")
        )
        .toArrow()
    )
    broadcast_block.destroy()
    return np.stack(summed.sort_by("place")["product"].to_numpy())
