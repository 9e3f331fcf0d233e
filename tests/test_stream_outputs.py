"""Tests for the incremental output that streaming jobs publish after each micro-batch."""

import struct

import pytest

from marketflow import Market, topics
from marketflow.queries.streams import stream_market_cap_changelog
from marketflow.streaming import aggregator, bars, boards, caps, indexes
from tests.support import markets
from tests.support.compare import assert_tables_equal, run_expected_sql
from tests.support.markets import timestamp_at, trade_payload


def trade(seq, code, price, seconds=0, headers=None):
    return (seq, timestamp_at(seconds), code, trade_payload(code, 2, price), headers)


def count(seq, symbol, shares, seconds=0):
    return (
        seq,
        timestamp_at(seconds),
        symbol,
        None if shares is None else struct.pack(">i", shares),
    )


def make_metric_row(seq, topic, key, value):
    return (
        seq,
        timestamp_at(0),
        topic,
        key,
        None if value is None else struct.pack(">d", value),
    )


def read_lines(base_dir, pattern):
    files = sorted(base_dir.glob(f"{pattern}/*.txt"))
    return [line for file in files for line in file.read_text("utf-8").splitlines()]


@pytest.fixture
def deliver(market_of, tmp_path):
    """Return a function that appends input rows and processes them with a new job instance."""

    def run_job(job_class, **tables):
        job = job_class(market_of(**tables), f"{tmp_path}/out")
        job.catch_up(f"{tmp_path}/progress")
        return job

    return run_job


def test_aggregator_emits_changes_and_tombstones_only_published_market_caps(deliver):
    deliver(
        aggregator.TradeAggregator,
        trade_log=[trade(1, "ASH", 10.0), trade(2, "BAY", 5.0), trade(3, "NEW", 1.0)],
        shares_log=[count(1, "ASH", 100), (2, timestamp_at(0), "ASH", b"\1")],
    )
    job = deliver(
        aggregator.TradeAggregator,
        trade_log=[trade(4, "ASH", 12.0)],
        shares_log=[count(3, "ASH", None), count(4, "BAY", None)],
    )
    assert_tables_equal(
        job.log.read_batches([1]).select("topic", "record_key", "payload"),
        [
            (topics.WORTH, "ASH", struct.pack(">d", 44)),
            (topics.HIGH_PRICE, "ASH", struct.pack(">d", 12)),
            (topics.TOTAL_WORTH, "TOTAL", struct.pack(">d", 54)),
            (topics.MARKET_CAP, "ASH", None),
        ],
    )
    rejected = (3, timestamp_at(0), "unknown_instrument", trade_payload("NEW", 2, 1.0))
    assert_tables_equal(job.trades.quarantine.read(), [rejected])
    assert_tables_equal(
        job.shares.quarantine.read(), [(2, timestamp_at(0), "ASH", "malformed", b"\1")]
    )


def test_tombstone_removes_market_cap_until_newer_share_update(deliver):
    def ingest_and_get_caps(**tables):
        return [
            row.market_cap
            for row in deliver(caps.LiveMarketCap, **tables).result().collect()
        ]

    assert ingest_and_get_caps(trades=[(1, timestamp_at(0), "ASH", 1, 2.0)]) == []
    assert ingest_and_get_caps(share_updates=[(1, timestamp_at(0), "ASH", 10)]) == [20]
    assert ingest_and_get_caps(share_updates=[(5, timestamp_at(0), "ASH", None)]) == []
    assert ingest_and_get_caps(share_updates=[(4, timestamp_at(9), "ASH", 20)]) == []
    assert ingest_and_get_caps(share_updates=[(6, timestamp_at(0), "ASH", 30)]) == [60]


def test_market_cap_follows_arrival_order_despite_earlier_event_time(deliver):
    deliver(caps.LiveCapChangelog, trade_log=[trade(1, "ASH", 10.0, seconds=100)])
    deliver(caps.LiveCapChangelog, shares_log=[count(1, "ASH", 3, seconds=50)])
    job = deliver(
        caps.LiveCapChangelog,
        trade_log=[
            trade(1, "ASH", 10.0, seconds=100),
            trade(2, "ASH", 20.0, seconds=10),
        ],
        shares_log=[
            count(2, "ASH", None, seconds=20),
            count(3, "ASH", None, seconds=30),
        ],
    )
    assert_tables_equal(
        job.result().select("side", "seq", "market_cap"),
        [("shares", 1, 30), ("trade", 2, 60), ("shares", 2, None)],
    )


def test_single_micro_batch_of_market_caps_matches_batch_changelog(
    spark, awkward_tables, market_of
):
    trades = run_expected_sql(awkward_tables, "logged_trades").to_pylist()
    updates = run_expected_sql(awkward_tables, "shares_log_ingest").to_pylist()
    decoded_market = market_of(
        trades=[
            (t["seq"], t["ts"], t["symbol"], t["volume"], t["price"]) for t in trades
        ],
        share_updates=[
            (u["seq"], u["ts"], u["symbol"], u["shares"])
            for u in updates
            if u["status"] != "malformed"
        ],
    )
    actual_df = stream_market_cap_changelog(spark, awkward_tables)
    assert_tables_equal(
        actual_df, run_expected_sql(decoded_market.folder, "market_cap_changelog")
    )


def test_index_components_stay_readable_while_timers_are_pending(deliver):
    deliver(indexes.IndexCalculator, trade_log=[trade(1, "CED", 4.0)])
    job = deliver(indexes.IndexCalculator, trade_log=[trade(2, "CED", 6.0, seconds=9)])
    assert job.result().isEmpty()
    assert_tables_equal(
        job.components.read(), [("leaders-12", ".CED.B", 25, 2, 6.0, 150.0)]
    )


def test_text_boards_list_instrument_codes_in_display_order(deliver, tmp_path):
    values = {"ASH": 1.005, "ELM": 3e9, "DOG": -2.0, "NEW": 1.0, "BAY": None}
    metric_rows = [
        make_metric_row(seq, topics.WORTH, *entry)
        for seq, entry in enumerate(values.items())
    ]
    deliver(boards.SymbolBoard, metric_log=metric_rows)
    lines = read_lines(tmp_path, f"out/text/{topics.WORTH}/v0-*")
    assert lines == ["41 = -2.00", "ASH = 1.01", "DOG = 3000000000.00"]
    assert read_lines(tmp_path, f"out/text/{topics.LOW_PRICE}/v0-*") == []


def test_index_board_text_omits_tombstoned_index(deliver, tmp_path):
    first_batch = [
        make_metric_row(1, topics.INDEXES, "søle", 2.0),
        make_metric_row(2, topics.INDEXES, "wide", 3.0),
    ]
    deliver(boards.IndexBoard, metric_log=first_batch)
    deliver(
        boards.IndexBoard, metric_log=[make_metric_row(3, topics.INDEXES, "wide", None)]
    )
    assert read_lines(tmp_path, "out/text/v0-*") == ["søle = 2.00", "wide = 3.00"]
    assert read_lines(tmp_path, "out/text/v1-*") == ["søle = 2.00"]


def test_report_lines_are_appended_once_and_in_order(deliver, tmp_path):
    duplicate_row = make_metric_row(2, topics.WORTH, "ASH", 2.5)
    deliver(
        boards.WorthReport,
        metric_log=[duplicate_row, make_metric_row(1, topics.WORTH, None, 1.0)],
    )
    deliver(
        boards.WorthReport,
        metric_log=[
            duplicate_row,
            make_metric_row(2, topics.TOTAL_WORTH, "TOTAL", 9.0),
        ],
    )
    assert read_lines(tmp_path, f"out/text/{topics.WORTH}/*") == [
        "W: null = 1.00",
        "W: ASH = 2.50",
    ]
    assert read_lines(tmp_path, f"out/text/{topics.TOTAL_WORTH}/*") == [
        "W: TOTAL = 9.00"
    ]


def test_upsert_rewrites_only_changed_buckets(spark, market_of, tmp_path):
    def run_job(state_partitions, *metric_rows):
        job = boards.LatestByKey(
            market_of(metric_log=metric_rows), f"{tmp_path}/out", state_partitions
        )
        job.catch_up(f"{tmp_path}/progress")
        return job

    run_job(11, *[make_metric_row(seq, "t", f"key-{seq}", 1.0) for seq in range(200)])
    job = run_job(3, make_metric_row(200, "t", "key-7", 2.0))
    assert (len(job.table.folders()), len(job.table.rewritten(1))) == (11, 1)
    assert sorted(row.metric_value for row in job.result().collect()) == [1.0] * 199 + [
        2.0
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_running_job_processes_one_new_file_per_micro_batch(
    spark, awkward_rows, tmp_path
):
    input_dir = markets.write_tables(tmp_path / "input", markets.DIMENSIONS)
    job = bars.TradingBursts(
        Market(spark, input_dir, files_per_batch=1), f"{tmp_path}/out"
    )
    query = job.start(f"{tmp_path}/progress", interval="100 milliseconds")
    try:
        for batch in markets.deliveries(awkward_rows, 4, in_order=True):
            markets.write_tables(input_dir, {"trades": batch["trades"]})
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.bursts.latest() == 4
    assert_tables_equal(
        job.result(), run_expected_sql(input_dir, "stream_trading_bursts")
    )


def test_rejects_output_and_checkpoint_from_different_runs(deliver, tmp_path):
    job = deliver(boards.LatestByKey)
    with pytest.raises(ValueError, match="does not hold the progress"):
        job.catch_up(f"{tmp_path}/other-progress")
    with pytest.raises(ValueError, match="does not hold the progress"):
        boards.LatestByKey(job.market, f"{tmp_path}/other-out").catch_up(
            f"{tmp_path}/progress"
        )
