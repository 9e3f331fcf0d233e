"""End-to-end pipeline from the typed feeds to the instrument board."""

from pyspark.sql import DataFrame

from marketflow.jobs.publish import publish_shares, publish_trades
from marketflow.market import Market
from marketflow.plans.parallel import run_in_parallel
from marketflow.streaming.aggregator import TradeAggregator
from marketflow.streaming.boards import SymbolBoard


def feed_to_board(market: Market, output: str) -> DataFrame:
    """Publish both feeds, aggregate those logs into metric logs, and build the board from them.

    Each stage tracks its own progress, so a rerun resumes where the previous run stopped and then
    processes only the rows added to the feeds since.
    """
    run_in_parallel(
        market.spark,
        lambda: publish_trades(market, f"{output}/trades"),
        lambda: publish_shares(market, f"{output}/shares"),
    )
    market_with_logs = market.with_locations(
        trade_log=f"{output}/trades/log",
        shares_log=f"{output}/shares/log",
        metric_log=f"{output}/aggregator/metrics",
    )
    TradeAggregator(market_with_logs, f"{output}/aggregator").catch_up(
        f"{output}/progress/aggregator"
    )
    board = SymbolBoard(market_with_logs, f"{output}/board")
    board.catch_up(f"{output}/progress/board")
    return board.result()
