"""Test how often long-running jobs scan their input, and that sharing a scan preserves results."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from marketflow import Market, topics
from marketflow.jobs.backfill import backfill_metrics
from marketflow.operators import capitalisation, indexes, metrics, records, worth
from marketflow.operators.throttle import (
    PRICES_SCHEMA,
    TIMERS_SCHEMA,
    ThrottleState,
    partition_member_trades,
    throttle,
)
from marketflow.plans.caching import kept_on_disk
from marketflow.streaming.intake import TradeLogIngestor
from marketflow.streaming.publisher import FeedToIndexBoard
from tests.support.compare import assert_tables_equal
from tests.support.markets import timestamp_at

TRADES = [
    (seq, timestamp_at(seq * 7 % 50), ("ASH", "BAY")[seq % 3 // 2], 2, seq + 0.5)
    for seq in range(60)
]
UPDATES = [
    (seq, timestamp_at(seq * 11 % 60), "ASH", seq % 4 or None) for seq in range(20)
]
DIRTY_TRADES = [
    *TRADES,
    *TRADES[::7],
    (-1, None, "DOG", 1, 1.0),
    (60, timestamp_at(1), None, 1, 1.0),
    (61, timestamp_at(2), "ASH", None, 1.0),
    (62, timestamp_at(3), "ASH", 1, None),
    (63, timestamp_at(4), "ASH", 1, float("nan")),
    (64, None, "BAY", 1, 3.0),
    (1000, timestamp_at(99), "DOG", 0, -2.0),
]
DIRTY_UPDATES = [
    *UPDATES,
    UPDATES[1],
    (20, timestamp_at(0), None, 5),
    (21, None, "DOG", 5),
]


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Count the rows Spark scans from a method's result, for calls that match a predicate."""

    def instrument(owner, method_name, predicate):
        original = getattr(owner, method_name)
        counter = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                counter.add(len(batch))
                yield batch

        def wrapper(*args):
            df = original(*args)
            return df.mapInArrow(count_rows, df.schema) if predicate(*args) else df

        monkeypatch.setattr(owner, method_name, wrapper)
        return counter

    return instrument


def test_backfill_prepares_trades_once_for_all_logs(market_of, rows_read, tmp_path):
    rows_scanned = rows_read(Market, "read", lambda _, table: table == "trades")
    backfill_metrics(market_of(trades=TRADES, share_updates=UPDATES), f"{tmp_path}/out")
    # One scan each for the count, sample and summaries, then one for each of the three outputs.
    assert rows_scanned.value == 6 * len(TRADES)


@pytest.mark.parametrize(
    ("trades", "updates"), [(DIRTY_TRADES, DIRTY_UPDATES), (TRADES, []), ([], UPDATES)]
)
def test_backfill_matches_standalone_operators(market_of, tmp_path, trades, updates):
    market = market_of(trades=trades, share_updates=updates)
    running_metrics, _ = worth.compute_running_metrics(market.trades)
    events = capitalisation.union_cap_events(
        market.trades, market.read("share_updates")
    )
    operator_outputs = [
        metrics.trade_metrics(running_metrics, {topics.TOTAL_WORTH: "total_worth"}),
        metrics.index_metrics(
            indexes.level_series(market.trades, market.members), market.members
        ),
        metrics.cap_metrics(capitalisation.cap_changelog(events), market.instruments),
    ]
    expected = reduce(DataFrame.unionByName, operator_outputs)
    actual = records.decode_metric_log(backfill_metrics(market, f"{tmp_path}/out"))
    assert_tables_equal(actual.select(*expected.columns), expected.toArrow())


def test_index_pipeline_shuffles_ingested_trades_once(market_of, rows_read, tmp_path):
    rows_scanned = rows_read(TradeLogIngestor, "read", lambda *_: True)
    FeedToIndexBoard(market_of(trades=TRADES), f"{tmp_path}/out").run(
        f"{tmp_path}/progress"
    )
    # One scan each for the count, sample and shuffle.
    assert rows_scanned.value == 3 * len(TRADES)


@pytest.mark.parametrize("trades", [[trade for trade in DIRTY_TRADES if trade[1]], []])
def test_throttle_gives_same_result_on_persisted_trades_without_reshuffle(
    spark, market_of, capsys, trades
):
    market = market_of(trades=trades)
    state = ThrottleState(
        spark.createDataFrame([("DOG", -5, timestamp_at(-1), 4.0)], PRICES_SCHEMA),
        spark.createDataFrame([], TIMERS_SCHEMA),
    )
    releases, next_state = throttle(market.trades, market.members, state=state)
    expected_tables = [df.toArrow() for df in (releases, *next_state)]

    with kept_on_disk(
        partition_member_trades(market.trades, market.members)
    ) as partitioned_trades:
        releases, next_state = throttle(
            partitioned_trades, market.members, state=state, dealt=True
        )
        for df, expected in zip((releases, *next_state), expected_tables):
            assert_tables_equal(df, expected)
        releases.explain()
        assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out or not trades
        assert not partitioned_trades.storageLevel.useMemory
    assert not partitioned_trades.storageLevel.useDisk
