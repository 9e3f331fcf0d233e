"""Tests for the sliced index level and throttle operators against a trade-by-trade replay."""

import random

import pytest

from marketflow.operators import indexes
from marketflow.operators.throttle import throttle
from marketflow.queries.indexes import index_throttled
from tests.support import replay
from tests.support.compare import assert_tables_equal
from tests.support.markets import timestamp_at


def replay_releases(data_dir, limits=(10, 3600)):
    return [
        (limit, *release)
        for limit in limits
        for release in replay.releases(data_dir, limit)
    ]


def test_timers_match_hand_computed_releases(market_of):
    market = market_of(
        trades=[
            (1, timestamp_at(0), "ASH", 10, 100.0),
            (2, timestamp_at(2), "BAY", 5, 50.0),
            (3, timestamp_at(4), "ASH", 20, 106.0),
            (4, timestamp_at(11), "DOG", 2, 400.0),
            (5, timestamp_at(12), ".CED.B", 0, 20.0),
            (6, timestamp_at(1), "ASH", 1, 94.0),
            (7, timestamp_at(21.999), "BAY", 3, 56.0),
            (8, timestamp_at(22), "BAY", 3, 62.0),
        ]
    )
    releases_df, _ = throttle(
        market.trades, market.members.filter("index_name = 'leaders-12'")
    )
    assert_tables_equal(
        releases_df.select("seq", "released_symbol", "index_level"),
        [
            # The non-member trade at 11 s does not advance stream time, and ASH's second trade
            # does not reset its timer.
            (5, "ASH", 1050.0),
            (5, "BAY", 1050.0),
            # A trade that is late by more than the time limit fires its own timer.
            (6, "ASH", 950.0),
            (8, ".CED.B", 970.0),
        ],
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables"])
def test_matches_replay(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_tables_equal(index_throttled(spark, data_dir), replay_releases(data_dir))


EVENT_TIME_PATTERNS = {
    "slices much shorter than the limit": lambda seq: seq * 0.05,
    "clock stuck after a trade from the future": lambda seq: (
        10**7 if seq == 100 else seq
    ),
    "long ties": lambda seq: seq // 150 * 10,
    "time running backwards": lambda seq: -seq * 0.1,
}


@pytest.mark.parametrize("shape", EVENT_TIME_PATTERNS)
def test_matches_replay_for_event_time_edge_cases(spark, market_of, shape):
    rng = random.Random(1)
    symbols = rng.choices(
        ["ASH", "BAY", ".CED.B", "DOG", "FIR"], [60, 25, 10, 4, 1], k=800
    )
    trades = [
        (
            seq,
            timestamp_at(EVENT_TIME_PATTERNS[shape](seq)),
            symbol,
            1,
            rng.uniform(1, 99),
        )
        for seq, symbol in enumerate(symbols)
    ]
    data_dir = market_of(trades=trades).folder
    assert_tables_equal(index_throttled(spark, data_dir), replay_releases(data_dir))


def test_extreme_price_causes_no_precision_loss_in_later_levels(market_of):
    prices = [100.01, 3.3e17, 99.97, 7.7e19, 100.03, 100.07, 99.99, 101.11]
    trades = [
        (n, timestamp_at(n), "ASH" if n % 3 else "BAY", 1, price)
        for n, price in enumerate(prices)
    ]
    market = market_of(trades=trades)
    levels_df = indexes.level_series(market.trades, market.members)
    expected = [
        (name, t["seq"], level)
        for name, t, level in replay.compute_index_levels(market.folder)
    ]
    assert_tables_equal(levels_df.select("index_name", "seq", "index_level"), expected)
