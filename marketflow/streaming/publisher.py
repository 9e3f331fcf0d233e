"""Streaming jobs that publish the feeds as logs and run the trade feed to index board pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from marketflow import topics
from marketflow.jobs.publish import (
    REJECTED_SHARES,
    REJECTED_TRADES,
    share_log,
    trade_log,
)
from marketflow.market import Market
from marketflow.operators import throttle, validation
from marketflow.plans.caching import cached
from marketflow.plans.parallel import run_in_parallel
from marketflow.sources.logs import TopicLog
from marketflow.sources.tables import AppendTable
from marketflow.streaming.boards import IndexBoard
from marketflow.streaming.indexes import IndexCalculator
from marketflow.streaming.job import StreamJob, select_feed, union_tagged_streams


class FeedPublisher(StreamJob):
    """Consume both typed feeds and append them, in order, to the trade and shares logs.

    The logs are ``output/trades/log`` and ``output/shares/log``, each next to its quarantine table.
    """

    def __init__(
        self,
        market: Market,
        output: str,
        trade_topic: str = topics.TRADES,
        shares_topic: str = topics.SHARES,
    ):
        super().__init__(market.unpaced(), output)
        spark = self.spark
        self.trade_topic = trade_topic
        self.shares_topic = shares_topic
        self.trades = TopicLog(spark, f"{output}/trades/log", in_order=True)
        self.shares = TopicLog(spark, f"{output}/shares/log", in_order=True)
        self.rejected_trades = AppendTable(
            spark, f"{output}/trades/quarantine", REJECTED_TRADES
        )
        self.rejected_shares = AppendTable(
            spark, f"{output}/shares/quarantine", REJECTED_SHARES
        )

    def source(self) -> DataFrame:
        read_stream = self.market.stream
        return union_tagged_streams(
            trades=read_stream("trades"), shares=read_stream("share_updates")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_in_parallel(
                self.spark,
                lambda: self.publish_trades(
                    select_feed(batch_df, "trades").drop("shares"), batch_id
                ),
                lambda: self.publish_shares(
                    select_feed(batch_df, "shares").drop("volume", "price"), batch_id
                ),
            )

    def result(self) -> DataFrame:
        logs_df = self.trades.read().union(self.shares.read())
        return logs_df.selectExpr(
            "topic", "seq", "ts", "record_key", "hex(payload) AS payload_hex"
        )

    def publish_trades(self, trades_df: DataFrame, batch_id: int) -> None:
        """Append a batch of trades to the log and quarantine the rejected rows."""
        instruments = self.market.instruments
        valid_df = validation.filter_valid_trades(trades_df, instruments)
        self.rejected_trades.append(
            validation.rejected_trades(trades_df, instruments), batch_id
        )
        self.trades.append(trade_log(valid_df, instruments, self.trade_topic), batch_id)

    def publish_shares(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a batch of share updates to the log and quarantine the rejected rows."""
        instruments = self.market.instruments
        self.rejected_shares.append(
            validation.filter_rejected_updates(updates_df, instruments), batch_id
        )
        self.shares.append(
            share_log(updates_df, instruments, self.shares_topic), batch_id
        )


class FeedToIndexBoard(StreamJob):
    """Publish the trade feed, compute throttled index levels from that log, and update the board.

    Each micro-batch is split by ``seq`` range into ``deliveries`` chunks. Every chunk runs through
    all three stages, so the board keeps updating while a backlog is processed. The downstream
    stages consume the written logs and keep their own checkpoints in ``output/progress``.
    """

    def __init__(
        self,
        market: Market,
        output: str,
        limit_seconds: int = throttle.DEFAULT_LIMIT_SECONDS,
        deliveries: int = 1,
    ):
        if deliveries < 1:
            raise ValueError("There must be at least one delivery.")
        super().__init__(market.unpaced(), output)
        self.deliveries = deliveries
        self.publisher = FeedPublisher(market, output)
        downstream_market = market.with_locations(
            trade_log=self.publisher.trades.path,
            metric_log=f"{output}/calculator/metrics",
        )
        self.calculator = IndexCalculator(
            downstream_market, f"{output}/calculator", limit_seconds
        )
        self.board = IndexBoard(downstream_market, f"{output}/board")

    def source(self) -> DataFrame:
        return self.market.stream("trades")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Chunk IDs are derived from the batch ID, so ``deliveries`` must not change between runs.
        self.publisher.rejected_trades.folder.claim(
            f"{self.deliveries} deliveries per batch"
        )
        with cached(batch_df):
            min_seq, max_seq = batch_df.agg(F.min("seq"), F.max("seq")).first()
            for chunk_index in range(0 if min_seq is None else self.deliveries):
                chunk_width = (max_seq - min_seq) // self.deliveries + 1
                chunk_df = batch_df.filter(
                    f"(seq - {min_seq}L) DIV {chunk_width} = {chunk_index}"
                )
                self.publisher.publish_trades(
                    chunk_df, batch_id * self.deliveries + chunk_index
                )
                self.calculator.catch_up(f"{self.output}/progress/calculator")
                self.board.catch_up(f"{self.output}/progress/board")

    def result(self) -> DataFrame:
        """Return the board with the number of levels published for each index."""
        grouped = self.calculator.log.read().groupBy(
            col("record_key").alias("index_name")
        )
        counts_df = grouped.agg(count("*").alias("releases"))
        return counts_df.join(
            self.board.result().select("index_name", "index_level"), "index_name"
        )
