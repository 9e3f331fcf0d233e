"""K-means clustering of instruments into peer groups by trading behaviour."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop, struct

from marketflow.plans.lookup import lookup_join
from marketflow.plans.parallel import run_in_parallel
from marketflow.plans.staging import stage

_FEATURES = ["activity", "trade_size", "price_drift"]


def build_trading_profiles(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build log-scale features per symbol: trade count, trade size and drift from base price."""
    return (
        lookup_join(trades, instruments.select("symbol", "base_price"), "symbol")
        .groupBy("symbol")
        .agg(
            expr("ln(count(*))").alias("activity"),
            expr("avg(ln(volume))").alias("trade_size"),
            expr("avg(abs(ln(price / base_price)))").alias("price_drift"),
        )
    )


def cluster_peers(
    profiles: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Add a ``cluster_id`` to the output of :func:`build_trading_profiles`.

    Features are standardised so that they have equal weight. K-means can converge to a poor local
    optimum, so it runs with several seeds and the model with the lowest training cost is used.
    """
    profiles = stage(profiles)
    feature_stats = profiles.agg(
        *[struct(avg(name), stddev_pop(name)) for name in _FEATURES]
    )
    # Treat a feature as constant if its standard deviation is within floating-point error of zero.
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, feature_stats.first())
        if stddev and stddev > 1e-12
    ]
    if not standardised:
        return profiles.withColumn("cluster_id", lit(0))

    features = profiles.withColumn("features", array_to_vector(array(*standardised)))
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-2, predictionCol="cluster_id"
        )
        for seed in range(num_runs)
    ]
    models = run_in_parallel(
        features.sparkSession, *[partial(kmeans.fit, features) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
