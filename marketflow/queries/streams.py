"""Queries that run an incremental job over all available input and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from marketflow.functions.clock import DAY
from marketflow.jobs.daily_stats import merge_daily_stats
from marketflow.jobs.feed_to_board import feed_to_board
from marketflow.jobs.submissions import submit_feed
from marketflow.market import Market
from marketflow.plans.staging import create_scratch_folder
from marketflow.streaming import (
    aggregator,
    archive,
    bars,
    boards,
    caps,
    indexes,
    submissions,
)
from marketflow.streaming.forward import LogForwarder
from marketflow.streaming.job import StreamJob
from marketflow.streaming.publisher import FeedPublisher, FeedToIndexBoard


def _run_until_caught_up(
    job_cls: type[StreamJob], market: Market, **options
) -> StreamJob:
    root = create_scratch_folder(market.spark, "stream")
    job = job_cls(market, f"{root}/output", **options)
    job.run(f"{root}/progress")
    return job


def feed_publisher_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feeds to the trade and shares logs and return the published records."""
    return _run_until_caught_up(FeedPublisher, Market(spark, folder)).result()


def per_trade_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade log and return the traded value, high, low and both totals per trade."""
    return _run_until_caught_up(
        aggregator.PerTradeMetrics, Market(spark, folder)
    ).result()


def feed_submitter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Submit the live feed from two clients over shared logs and return their acknowledgements."""
    output_path = create_scratch_folder(spark, "desks")
    clients = ("desk-a", "desk-b")
    # The entire feed is processed as a single backlog, so give the receiver a one-year timeout.
    return submit_feed(
        Market(spark, folder), output_path, clients=clients, timeout_seconds=365 * DAY
    )


def log_forward_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forward all four logs to a broker record sink and return them with per-key send order."""
    return _run_until_caught_up(LogForwarder, Market(spark, folder)).result()


def feed_to_index_board_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed through both logs in three batches and return the index board."""
    return _run_until_caught_up(
        FeedToIndexBoard, Market(spark, folder), deliveries=3
    ).result()


def trade_aggregator_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aggregator's latest traded value, high, low, market cap and grand total."""
    return _run_until_caught_up(
        aggregator.TradeAggregator, Market(spark, folder)
    ).result()


def index_calculator_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade log and return the throttled index levels published from it."""
    return _run_until_caught_up(indexes.IndexCalculator, Market(spark, folder)).result()


def symbol_board_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the metric logs and return the instrument board."""
    return _run_until_caught_up(boards.SymbolBoard, Market(spark, folder)).result()


def index_board_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the index log and return the index board."""
    return _run_until_caught_up(boards.IndexBoard, Market(spark, folder)).result()


def worth_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the traded value logs and return the formatted report lines."""
    return _run_until_caught_up(boards.WorthReport, Market(spark, folder)).result()


def submission_receiver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming receiver and return each request's routing destination and reply."""
    return _run_until_caught_up(
        submissions.SubmissionReceiver, Market(spark, folder)
    ).result()


def submission_client_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming client and return each request's reply or timeout."""
    return _run_until_caught_up(
        submissions.SubmissionClient, Market(spark, folder)
    ).result()


def feed_to_board_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline from the feeds through the trade and metric logs and return the board."""
    return feed_to_board(Market(spark, folder), create_scratch_folder(spark, "chain"))


def daily_stats_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trade log in three incremental loads and return daily statistics per symbol."""
    return merge_daily_stats(
        Market(spark, folder), create_scratch_folder(spark, "daily"), loads=3
    )


def stream_request_reply(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored log through the receiver, run the client and return request outcomes."""
    market = Market(spark, folder)
    receiver = _run_until_caught_up(submissions.SubmissionReceiver, market, replay=True)
    client_market = market.with_locations(reply_log=receiver.replies.folder.path)
    return _run_until_caught_up(submissions.SubmissionClient, client_market).result()


def stream_trade_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade log into a typed archive and return its contents."""
    return _run_until_caught_up(archive.TradeArchive, Market(spark, folder)).result()


def stream_symbol_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return each symbol's traded value and high, low and latest price."""
    return _run_until_caught_up(
        aggregator.LiveSymbolStats, Market(spark, folder)
    ).result()


def stream_total_worth(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade log and return the simple and compounded grand totals of traded value."""
    return _run_until_caught_up(
        aggregator.LiveTotalWorth, Market(spark, folder)
    ).result()


def stream_new_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade log and return the alerts for new highs and lows."""
    return _run_until_caught_up(
        aggregator.ExtremeAlerts, Market(spark, folder)
    ).result()


def stream_market_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade and share feeds and return the market cap table."""
    return _run_until_caught_up(caps.LiveMarketCap, Market(spark, folder)).result()


def stream_market_cap_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade and shares logs and return the market cap published for each record."""
    return _run_until_caught_up(caps.LiveCapChangelog, Market(spark, folder)).result()


def stream_index_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade feed and return the throttled index levels published directly from it."""
    return _run_until_caught_up(
        indexes.FeedIndexCalculator, Market(spark, folder)
    ).result()


def stream_index_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade log and return each index's current level."""
    return _run_until_caught_up(indexes.IndexSnapshot, Market(spark, folder)).result()


def stream_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the metric logs and return the latest record per topic and key."""
    return _run_until_caught_up(boards.LatestByKey, Market(spark, folder)).result()


def stream_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trade log and return one-minute bars, updated for late-arriving trades."""
    return _run_until_caught_up(bars.MinuteBars, Market(spark, folder)).result()


def stream_sliding_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return the five most traded symbols per one-hour sliding window."""
    return _run_until_caught_up(bars.SlidingLeaders, Market(spark, folder)).result()


def stream_trading_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and return each symbol's bursts of trading activity."""
    return _run_until_caught_up(bars.TradingBursts, Market(spark, folder)).result()
