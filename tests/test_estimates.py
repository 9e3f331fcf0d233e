"""Results that SQL cannot state, against exact computations and their promised error bounds."""

import numpy as np
import pandas as pd
import pytest

from marketflow import Market
from marketflow.operators import comovement, sketches
from marketflow.operators.returns import hourly_returns
from marketflow.queries import analytics
from tests.support import replay
from tests.support.compare import assert_tables_equal, run_expected_sql
from tests.support.markets import timestamp_at


def group_values_by_period(
    rows: pd.DataFrame, key: str, value: str
) -> dict[tuple, np.ndarray]:
    both = pd.concat(
        [rows.assign(period=rows.ts.dt.date.astype(str)), rows.assign(period="all")]
    )
    return {
        name: np.sort(group) for name, group in both.groupby([key, "period"])[value]
    }


def assert_quantiles(result, groups, quantiles):
    rows = result.collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for key, period, count, *estimates in rows:
        values = groups[key, period]
        assert count == len(values)
        for quantile, estimate in zip(quantiles, estimates, strict=True):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_smoothed_price_follows_the_recurrence(spark, tables):
    assert_tables_equal(
        analytics.smoothed_price(spark, tables), replay.compute_smoothed_prices(tables)
    )


def test_price_quantiles_are_within_their_rank_error(spark, tables):
    groups = group_values_by_period(
        run_expected_sql(tables, "good_trades").to_pandas(), "symbol", "price"
    )
    assert_quantiles(
        analytics.approx_price_quantiles(spark, tables), groups, (0.01, 0.5, 0.99)
    )


def assert_top_prices(result, trades: pd.DataFrame):
    totals = trades.groupby("symbol").size()
    counts = trades.groupby(["symbol", "price"]).size()
    shares = (counts / totals).to_dict()
    rows = result.collect()
    reported = {row[:2] for row in rows}
    assert len(reported) == len(rows)
    assert reported >= {key for key, share in shares.items() if share >= 0.02}
    for symbol, price, total, estimate in rows:
        assert total == totals[symbol]
        assert shares[symbol, price] >= 0.01
        assert abs(estimate / total - shares[symbol, price]) <= 0.005


def test_busiest_prices_are_within_their_bounds(spark, tables):
    trades = run_expected_sql(tables, "positive_trades").to_pandas()
    assert_top_prices(analytics.approx_busiest_prices(spark, tables), trades)


def test_busiest_prices_stand_out_from_far_more_prices_than_the_sketch_holds(spark):
    price = "CASE WHEN id % 50 = 0 THEN 1 WHEN id % 103 = 1 THEN 2 ELSE id + 3 END"
    trades = spark.range(100_000).selectExpr(
        "'ASH' AS symbol", f"double({price}) AS price"
    )
    assert_top_prices(
        sketches.find_frequent_prices(trades), trades.toArrow().to_pandas()
    )


def assert_distinct_counts(result, requests: pd.DataFrame):
    requests = requests.assign(date=requests.ts.dt.date)
    rows = result.collect()
    deliveries = requests.groupby(["reply_topic", "date"]).size().to_dict()
    assert {row[:2]: row.deliveries for row in rows} == deliveries
    for topic, date, _, on_date, to_date in rows:
        own = requests[requests.reply_topic == topic]
        for estimate, dates in (
            (on_date, own.date == date),
            (to_date, own.date <= date),
        ):
            exact = own[dates].correlation_id.nunique()
            assert abs(estimate - exact) <= 0.05 * exact + 1


def test_request_sketches_stay_small_and_combine_across_days(spark):
    requests = spark.range(600_000).selectExpr(
        "'desk' AS reply_topic",
        "timestamp_seconds(id) AS ts",
        "string(id % 200000) correlation_id",
    )
    stored = sketches.build_request_id_sketches(requests)
    assert max(len(row.ids) for row in stored.collect()) < 20_000
    assert_distinct_counts(
        sketches.estimate_distinct_requests(stored), requests.toArrow().to_pandas()
    )


def test_a_chain_of_links_makes_one_group_though_its_ends_are_unrelated(
    spark, market_of
):
    first, second, other = np.random.default_rng(4).normal(0, 0.01, (3, 200))
    moves = {
        "DOG": first,
        "BAY": 2 * first + second,
        "ELM": first + 2 * second,
        "FIR": second,
    }
    paths = {
        symbol: np.exp(np.cumsum(each))
        for symbol, each in (moves | {"ASH": other}).items()
    }
    ticks = [
        (timestamp_at(3600 * h), name, 1, path[h])
        for name, path in paths.items()
        for h in range(200)
    ]
    market = market_of(trades=[(seq, *tick) for seq, tick in enumerate(ticks)])
    links = {"DOG": 1, "BAY": 2, "ELM": 2, "FIR": 1}
    wanted = [
        ("ASH", "ASH", 1, 0),
        *[(symbol, "BAY", 4, count) for symbol, count in links.items()],
    ]
    assert_tables_equal(analytics.comovement_groups(spark, market.folder), wanted)


@pytest.mark.parametrize("block_size", [7, 1000])
def test_correlations_do_not_depend_on_the_tiling(spark, medium_tables, block_size):
    hourly = hourly_returns(Market(spark, medium_tables).positive_trades)
    tiled = comovement.return_correlations(hourly, block_size=block_size)
    assert_tables_equal(tiled, run_expected_sql(medium_tables, "return_correlations"))
