"""Tests for model accuracy on held-out days or against exact solutions, and for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from marketflow import Market
from marketflow.models import activity, factors, timeouts, tracking
from marketflow.operators.returns import hourly_returns
from marketflow.queries import models
from tests.support.compare import assert_tables_equal, run_expected_sql
from tests.support.markets import INSTRUMENTS, timestamp_at, request_headers


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_activity_forecast_beats_mean_baseline_without_data_leakage(
    spark, medium_tables
):
    trades = run_expected_sql(medium_tables, "good_trades").to_pandas()
    dates = sorted(trades.trade_date.unique())
    train_counts = trades[trades.trade_date < dates[-5]].groupby("symbol").size()
    forecast_df = models.activity_forecast(spark, medium_tables)
    forecast = to_pandas(forecast_df).set_index(["symbol", "hour_start"])

    assert forecast.index.is_unique and len(forecast) == len(train_counts) * 5 * 24
    hourly_counts = trades.groupby(["symbol", trades.ts.dt.floor("h")]).size()
    assert (
        forecast.actual_trades == hourly_counts.reindex(forecast.index, fill_value=0)
    ).all()
    assert (forecast.forecast_trades >= 0).all()
    baseline_error = forecast.actual_trades.sub(
        train_counts / (24 * (len(dates) - 5)), level="symbol"
    )
    forecast_error = forecast.actual_trades - forecast.forecast_trades
    assert (forecast_error**2).sum() <= 0.3 * (baseline_error**2).sum()

    last_day_start = trades.ts.max().floor("D").to_pydatetime()
    trade_filter = (col("ts") < last_day_start) | (col("volume") < 50)
    subset_forecast_df = activity.forecast_activity(
        Market(spark, medium_tables).trades.where(trade_filter)
    )
    assert_tables_equal(
        subset_forecast_df.drop("actual_trades"),
        forecast_df.drop("actual_trades").toArrow(),
    )


def test_timeout_risk_is_a_probability_for_malformed_and_unseen_requests(market_of):
    # The payloads are synthetic and deliberately malformed.
    requests = [
        (
            n,
            timestamp_at(n * 40_000),
            f"key-{n}" if n % 2 else None,
            b"\xff",
            request_headers(str(n)),
        )
        for n in range(24)
    ]
    replies = [
        (n, ts, "desk", None, None, headers) for n, ts, _, _, headers in requests[::3]
    ]
    market = market_of(trade_log=requests, reply_log=replies)
    scored = to_pandas(
        timeouts.predict_timeout_risk(
            market.read("trade_log"), market.read("reply_log")
        )
    )
    assert len(scored) == 11 and scored.risk.between(0, 1).all()


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_clusters_are_compact_and_assign_symbols_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    clusters = (
        to_pandas(models.instrument_clusters(spark, data_dir))
        .set_index("symbol")
        .sort_index()
    )
    trades = run_expected_sql(data_dir, "positive_trades").to_pandas()
    base_prices = (
        pd.read_parquet(f"{data_dir}/instruments.parquet")
        .set_index("symbol")
        .base_price
    )
    log_volume = np.log(trades.volume)
    drift = np.log(trades.price / trades.symbol.map(base_prices)).abs()
    np.testing.assert_allclose(
        clusters.activity, np.log(trades.groupby("symbol").size())
    )
    np.testing.assert_allclose(
        clusters.trade_size, log_volume.groupby(trades.symbol).mean()
    )
    np.testing.assert_allclose(
        clusters.price_drift, drift.groupby(trades.symbol).mean()
    )

    features = clusters.drop(columns="cluster_id")
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters.cluster_id).mean()
    assert list(centroids.index) == list(range(6))
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        distances[np.arange(len(clusters)), clusters.cluster_id].sum()
        <= 0.45 * scaled_features.size
    )
    assert (distances.argmin(axis=1) == clusters.cluster_id).mean() >= 0.9


@pytest.mark.parametrize(("volumes", "groups"), [([5], 1), ([5, 5], 1), ([5, 9], 2)])
def test_cluster_count_is_limited_by_distinct_feature_vectors(
    spark, market_of, volumes, groups
):
    trades = [
        (seq, timestamp_at(0), symbol, volume, base_price)
        for seq, (volume, (symbol, *_, base_price, _)) in enumerate(
            zip(volumes, INSTRUMENTS)
        )
    ]
    clusters = to_pandas(
        models.instrument_clusters(spark, market_of(trades=trades).folder)
    )
    assert (len(clusters), clusters.cluster_id.nunique()) == (len(volumes), groups)


def test_factor_loadings_match_pca_explained_variance(spark, medium_tables):
    returns = run_expected_sql(medium_tables, "hourly_returns").to_pandas()
    pivoted = returns.pivot(index="hour", columns="symbol", values="log_return").clip(
        -0.05, 0.05
    )
    pivoted = pivoted.loc[:, pivoted.count() >= 20].dropna(how="all")
    centered_returns = (pivoted.fillna(0) - pivoted.fillna(0).mean()).to_numpy()

    returns_df = hourly_returns(Market(spark, medium_tables).positive_trades)
    actual = to_pandas(factors.compute_factor_loadings(returns_df)).sort_values(
        "symbol"
    )
    assert dict(zip(actual.symbol, actual.return_count)) == pivoted.count().to_dict()
    loadings = actual[["loading_1", "loading_2", "loading_3"]].to_numpy()
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    expected = np.linalg.svd(centered_returns, compute_uv=False)[:3] ** 2
    np.testing.assert_allclose(
        ((centered_returns @ loadings) ** 2).sum(axis=0), expected, rtol=1e-3
    )


@pytest.mark.parametrize("tables", ["medium_tables", "large_tables"])
def test_baskets_track_indexes_on_held_out_days(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    members = (
        run_expected_sql(data_dir, "members").to_pandas().query("members_total >= 20")
    )
    trades = (
        run_expected_sql(data_dir, "positive_trades")
        .to_pandas()
        .sort_values(["ts", "seq"])
    )
    closes = trades.groupby([trades.ts.dt.floor("h"), "symbol"]).price.last().unstack()
    first_test_day = sorted(trades.ts.dt.floor("D").unique())[-5]

    baskets = to_pandas(models.index_tracking_basket(spark, data_dir))
    assert set(baskets.index_name) == set(members.index_name)
    for index_name, basket in baskets.groupby("index_name"):
        index_members = members[members.index_name == index_name].set_index("symbol")
        assert len(basket) <= 5 and (basket.basket_weight > 0).all()
        prices = (
            closes.reindex(columns=index_members.index)
            .dropna(how="all")
            .ffill()
            .fillna(0)
        )
        test_prices = prices[prices.index >= first_test_day]
        level = test_prices @ (index_members.weight / index_members.divisor)
        error = (
            (test_prices[basket.symbol] @ basket.basket_weight.to_numpy() / level - 1)
            .abs()
            .median()
        )
        assert basket.tracking_error.to_numpy() == pytest.approx(error)
        assert error < 0.02
    assert baskets.tracking_error.mean() < baskets.baseline_error.mean()


def test_drop_bad_prints_removes_isolated_spikes_and_keeps_level_shifts(spark):
    prices = [10.0, 100.0, 11.0, 10.0, 10.0, 30.0, 31.0]
    rows = [("ASH", hour, price) for hour, price in enumerate(prices)] + [
        ("BAY", 0, 5.0)
    ]
    closes_df = spark.createDataFrame(rows, "symbol string, hour int, close double")
    assert_tables_equal(tracking.drop_bad_prints(closes_df), rows[:1] + rows[2:])


def test_basket_of_all_members_recovers_index_weights(market_of):
    noise = np.random.default_rng(2).uniform(0.95, 1.05, (8 * 24, 3))
    trades = [
        (3 * hour + n, timestamp_at(3600 * hour), symbol, 1, 50 * noise[hour, n])
        for hour in range(len(noise))
        for n, symbol in enumerate(["ASH", "BAY", ".CED.B"])
    ]
    market = market_of(trades=trades)
    baskets_df = tracking.build_tracking_baskets(
        market.trades, market.members, min_members=3
    )
    actual_df = baskets_df.where("index_name = 'leaders-12'").select(
        "symbol", "basket_weight"
    )
    assert_tables_equal(
        actual_df, [("ASH", 50 / 6), ("BAY", 10 / 6), (".CED.B", 25 / 6)]
    )


def test_models_handle_short_history_with_few_symbols(spark, awkward_tables):
    market = Market(spark, awkward_tables)
    assert models.activity_forecast(spark, awkward_tables).isEmpty()
    last_day_forecast = to_pandas(
        activity.forecast_activity(market.trades, test_days=1)
    )
    assert (
        len(last_day_forecast) == 6 * 24
        and (last_day_forecast.forecast_trades >= 0).all()
    )
    assert set(to_pandas(models.timeout_risk_model(spark, awkward_tables)).risk) == {
        0.5
    }
    assert (
        to_pandas(models.instrument_clusters(spark, awkward_tables))
        .cluster_id.between(0, 5)
        .all()
    )
    assert (
        to_pandas(models.return_factors(spark, awkward_tables)).notna().all(axis=None)
    )
    baskets_df = tracking.build_tracking_baskets(
        market.positive_trades, market.members, min_members=1
    )
    assert baskets_df.isEmpty()
