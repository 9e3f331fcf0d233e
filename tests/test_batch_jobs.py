"""Tests for batch job output, crash recovery and idempotency."""

import json
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketflow import Market, topics
from marketflow.jobs import backfill, ingest, repairs
from marketflow.jobs.daily_stats import DailyStats
from marketflow.jobs.feed_to_board import feed_to_board
from marketflow.streaming.aggregator import LiveTotalWorth
from marketflow.streaming.boards import SymbolBoard, WorthReport
from marketflow.streaming.forward import forward_log
from tests.support import markets
from tests.support.compare import assert_tables_equal, run_expected_sql
from tests.support.markets import timestamp_at, request_headers, trade_payload


@pytest.fixture
def market(spark, awkward_tables):
    return Market(spark, awkward_tables)


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_trade_feed,
        ingest.ingest_trade_log,
        ingest.ingest_shares_log,
        ingest.ingest_metric_log,
        backfill.compact_metric_log,
        backfill.summarise_requests,
    ],
)
def test_reruns_on_growing_input_after_crash_match_single_run(
    market, market_of, awkward_rows, tmp_path, job, stop_at_commit
):
    first_batch, second_batch = markets.deliveries(awkward_rows, 2, in_order=False)
    with stop_at_commit(tmp_path):
        job(market_of(**first_batch), f"{tmp_path}/reruns")
    job(market_of(**second_batch), f"{tmp_path}/reruns")
    assert_tables_equal(
        job(market, f"{tmp_path}/reruns"), job(market, f"{tmp_path}/once").toArrow()
    )


@pytest.mark.parametrize(
    ("job", "log", "key"),
    [
        (ingest.ingest_trade_log, "trade_log", ["seq"]),
        (ingest.ingest_shares_log, "shares_log", ["seq"]),
        (ingest.ingest_metric_log, "metric_log", ["topic", "seq"]),
    ],
)
def test_rejected_records_are_quarantined_with_payload(
    spark, market, tmp_path, job, log, key
):
    statuses = job(market, str(tmp_path))
    rejected = statuses.filter(
        "status IN ('malformed', 'unknown_instrument', 'not_finite')"
    )
    expected = (
        market.read(log)
        .join(rejected, key)
        .select(*key, "status", "payload")
        .distinct()
    )
    assert expected.count() > 0
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine")
    assert_tables_equal(quarantined.select(*expected.columns), expected.toArrow())


def test_log_compaction_is_idempotent(market, tmp_path):
    expected = backfill.compact_metric_log(market, f"{tmp_path}/once")
    compacted = market.with_locations(metric_log=f"{tmp_path}/once/log")
    assert_tables_equal(
        backfill.compact_metric_log(compacted, f"{tmp_path}/twice"), expected.toArrow()
    )


def test_backfill_preserves_per_key_order_and_overwrites_previous_run(market, tmp_path):
    backfill.backfill_metrics(market, str(tmp_path))
    log = (
        backfill.backfill_metrics(market, str(tmp_path))
        .orderBy("record_key", "seq")
        .collect()
    )
    assert len({(record.topic, record.seq) for record in log}) == len(log)

    queries_by_topic = {
        topics.WORTH: ("running_worth", ["symbol", "seq"], "running_worth"),
        topics.HIGH_PRICE: ("running_extremes", ["symbol", "seq"], "running_high"),
        topics.LOW_PRICE: ("running_extremes", ["symbol", "seq"], "running_low"),
        topics.TOTAL_WORTH: ("running_total", ["seq"], "total_worth"),
        topics.INDEXES: ("index_level_series", ["index_name", "seq"], "index_level"),
        topics.MARKET_CAP: (
            "market_cap_changelog",
            ["symbol", "clock_ts", "side", "seq"],
            "market_cap",
        ),
    }
    for topic, (query, sort_keys, column) in queries_by_topic.items():
        history = run_expected_sql(market.folder, query).sort_by(
            [(key, "ascending") for key in sort_keys]
        )
        payloads = [record.payload for record in log if record.topic == topic]
        values = [payload and struct.unpack(">d", payload)[0] for payload in payloads]
        actual = pa.table({"place": range(len(values)), "value": values})
        assert_tables_equal(actual, list(enumerate(history[column].to_pylist())))
        assert list(tmp_path.glob(f"*/v1-*/*={topic}/*.parquet"))


def test_all_readers_see_only_latest_backfill(spark, tmp_path):
    incorrect = [
        (1, timestamp_at(0), "ASH", 1, 999.0),
        (9, timestamp_at(0), "BAY", 1, 5.0),
    ]
    corrected = [(1, timestamp_at(0), "ASH", 2, 10.0)]
    for name, trades in (("wrong", incorrect), ("corrected", corrected)):
        folder = markets.write_tables(
            tmp_path / name, markets.DIMENSIONS | {"trades": trades}
        )
        backfill.backfill_metrics(Market(spark, folder), f"{tmp_path}/logs")

    all_metrics = Market(spark, folder, {"metric_log": f"{tmp_path}/logs"})
    board = SymbolBoard(all_metrics, f"{tmp_path}/board")
    trade_metrics = all_metrics.with_locations(metric_log=f"{tmp_path}/logs/trades")
    report = WorthReport(trade_metrics, f"{tmp_path}/report")
    for job in (board, report):
        job.catch_up(f"{job.output}-progress")
    sink = {"path": f"{tmp_path}/sent"}
    query = forward_log(
        spark, f"{tmp_path}/logs", f"{tmp_path}/forward", sink, None, "parquet"
    )
    query.awaitTermination()
    assert_tables_equal(
        board.result().select("symbol", "worth", "high_price"), [("ASH", 20, 10)]
    )
    assert_tables_equal(
        report.result().select("line"), [("W: ASH = 20.00",), ("W: TOTAL = 20.00",)]
    )
    # The single trade emits worth, high, low and total records, plus two index updates.
    assert (
        spark.read.parquet(sink["path"]).count()
        == all_metrics.read("metric_log").count()
        == 6
    )


def test_corrections_reconcile_all_keys_and_are_written_once(spark, market, tmp_path):
    for _ in range(2):
        report = repairs.reconcile_metrics(market, f"{tmp_path}/first")
    log = market.read("metric_log")
    corrections_market = market.with_locations(
        metric_log=f"{tmp_path}/first/corrections"
    )
    corrections = corrections_market.read("metric_log")
    assert corrections.count() == report.filter("verdict != 'agrees'").count() > 0
    assert corrections.select("topic", "seq").distinct().count() == corrections.count()

    log.union(corrections).write.parquet(f"{tmp_path}/mended")
    repaired_market = market.with_locations(metric_log=f"{tmp_path}/mended")
    verdicts = repairs.reconcile_metrics(repaired_market, f"{tmp_path}/second").select(
        "verdict"
    )
    assert_tables_equal(verdicts.distinct(), [("agrees",)])


def test_trade_repair_requires_matching_key_and_is_idempotent(
    spark, market_of, tmp_path
):
    key_symbol_pairs = [
        (".CED.B", " .ced.b"),
        ("ASH", "ash "),
        ("BAY", "ash"),
        (None, "ash"),
        ("ASH", "aſh"),
    ]
    log = [
        (
            seq,
            timestamp_at(seq),
            key,
            trade_payload(symbol, -2, 0.0),
            request_headers("a"),
        )
        for seq, (key, symbol) in enumerate(
            [*key_symbol_pairs, ("ASH", "ash\t"), ("DOG", 41)]
        )
    ]
    market = market_of(trade_log=[*log, log[0]])
    ingest.ingest_trade_log(market, f"{tmp_path}/ingested")
    quarantine = f"{tmp_path}/ingested/quarantine"
    for _ in range(2):
        outcomes = repairs.replay_quarantine(
            market, f"{tmp_path}/out", quarantine
        ).orderBy("seq")
    assert [row.outcome for row in outcomes.collect()] == ["repaired"] * 2 + [
        "kept"
    ] * 5
    repaired = market.with_locations(trade_log=f"{tmp_path}/out/repaired").read(
        "trade_log"
    )
    assert_tables_equal(
        repaired.drop("headers"),
        [
            (0, timestamp_at(0), ".CED.B", trade_payload("CED", -2, 0.0)),
            (1, timestamp_at(1), "ASH", trade_payload("ASH", -2, 0.0)),
        ],
    )
    assert spark.read.parquet(
        f"{tmp_path}/out/repaired"
    ).first().headers == request_headers("a")


def test_feed_to_board_recovers_from_crash_at_each_stage(
    market_of, awkward_rows, awkward_tables, tmp_path, stop_at_commit
):
    first_batch, second_batch = markets.deliveries(awkward_rows, 2, in_order=False)
    feed_to_board(market_of(**first_batch), f"{tmp_path}/out")
    market = market_of(**second_batch)
    for stage in (
        "trades/log",
        "aggregator/stats",
        "aggregator/metrics",
        "board/table",
    ):
        with stop_at_commit(tmp_path, stage):
            feed_to_board(market, f"{tmp_path}/out")
    board = feed_to_board(market, f"{tmp_path}/out")
    assert_tables_equal(board, run_expected_sql(awkward_tables, "feed_to_board_job"))


def test_daily_stats_handle_overlapping_repeated_and_interrupted_loads(
    market, tmp_path, stop_at_commit
):
    def merge(condition):
        DailyStats(market, str(tmp_path)).merge(log.filter(condition))

    log = market.read("trade_log")
    merge("pmod(seq, 4) IN (3, 2)")
    with stop_at_commit(tmp_path, "landed/trades/batch"):
        merge("pmod(seq, 4) IN (2, 1)")
    merge("pmod(seq, 4) = 0")
    merge("pmod(seq, 4) = 0")
    actual = DailyStats(market, str(tmp_path)).read()
    assert_tables_equal(actual, run_expected_sql(market.folder, "daily_stats_merge"))


def test_late_trade_rewrites_only_its_date_partition(market_of, tmp_path):
    times_and_prices = [(100, 10.0), (90_000, 20.0), (50, 30.0)]
    market = market_of(
        trade_log=[
            (seq, timestamp_at(seconds), "ASH", trade_payload("ASH", 1, price), None)
            for seq, (seconds, price) in enumerate(times_and_prices)
        ]
    )
    stats = DailyStats(market, f"{tmp_path}/out")
    stats.merge(market.read("trade_log").filter("seq < 2"))
    stats.merge(market.read("trade_log"))
    assert stats.table.rewritten(1) == ["2024-03-04"]
    assert_tables_equal(
        stats.read().select("high_price", "close_price"), [(30, 10), (20, 20)]
    )
