"""Streaming trade aggregations: worth, high and low prices, and totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from marketflow import topics
from marketflow.market import Market
from marketflow.operators import (
    boards,
    capitalisation,
    metrics,
    records,
    validation,
    worth,
)
from marketflow.plans.parallel import run_in_parallel
from marketflow.sources import schemas
from marketflow.sources.logs import TopicLog, repartition_by_seq_range
from marketflow.sources.tables import AppendTable, VersionedTable
from marketflow.streaming.intake import SharesLogIngestor, TradeLogIngestor
from marketflow.streaming.job import (
    StreamJob,
    UpsertJob,
    select_feed,
    union_tagged_streams,
)
from marketflow.streaming.ordered import OrderedJob

_STATS_SCHEMA = (
    "symbol string, trade_count bigint, worth double, high_price double, low_price double,"
    " last_price double, last_seq bigint"
)
_TOTALS_SCHEMA = "trade_count bigint, total_worth double, compounded_worth double"
_ALERTS_SCHEMA = (
    "seq bigint, symbol string, kind string, price double, previous_extreme double"
)


class TradeAggregator(StreamJob):
    """Publish worth, high, low and market cap per ticker, and the grand total, from the live logs.

    Each micro-batch appends one record per changed value to the logs in ``output/metrics``, and a
    tombstone for each published market cap whose share count was deleted.
    """

    def __init__(self, market: Market, output: str):
        super().__init__(market, output)
        self.trades = TradeLogIngestor(market, output)
        self.shares = SharesLogIngestor(market, output)
        self.stats = VersionedTable(self.spark, f"{output}/stats", _STATS_SCHEMA)
        self.counts = VersionedTable(
            self.spark, f"{output}/counts", schemas.SHARE_UPDATES
        )
        self.log = TopicLog(self.spark, f"{output}/metrics")

    def source(self) -> DataFrame:
        return union_tagged_streams(
            trades=self.trades.stream(), shares=self.shares.stream()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self._add_trades(select_feed(batch_df, "trades"), batch_id),
            lambda: self._add_shares(select_feed(batch_df, "shares"), batch_id),
        )
        previous = self._metrics_before(batch_id)
        current = self._metrics_before(batch_id + 1)
        changes = metrics.diff_metrics(
            previous, current, self.log.next_position(batch_id)
        )
        self.log.append(records.encode_metric_records(changes), batch_id)

    def result(self) -> DataFrame:
        latest = boards.latest_by_key(self.log.read()).filter(
            "metric_value IS NOT NULL"
        )
        return latest.select("topic", "record_key", "metric_value")

    def _add_trades(self, log_df: DataFrame, batch_id: int) -> None:
        stats = worth.symbol_stats(self.trades.admit(log_df, batch_id))
        self.stats.merge(stats, worth.merge_symbol_stats, batch_id)

    def _add_shares(self, log_df: DataFrame, batch_id: int) -> None:
        updates = validation.listed(
            self.shares.admit(log_df, batch_id), self.market.instruments
        )
        get_latest = capitalisation.latest_updates
        self.counts.merge(get_latest(updates), get_latest, batch_id)

    def _metrics_before(self, batch_id: int) -> DataFrame:
        return metrics.current_metrics(
            self.stats.read(batch_id), self.counts.read(batch_id)
        )


class LiveSymbolStats(UpsertJob):
    """Maintain each symbol's worth and its high, low and latest price from the typed feed."""

    schema = _STATS_SCHEMA
    key = ("symbol",)

    def source(self) -> DataFrame:
        trades = validation.filter_valid_trades(
            self.market.stream("trades"), self.market.instruments
        )
        return worth.symbol_stats(trades)


class LiveTotalWorth(OrderedJob):
    """Maintain the plain and compounded grand totals from the trade log."""

    def __init__(self, market: Market, output: str):
        super().__init__(market, output)
        self.symbols = self.state_table("symbols", worth.SUMMARY_SCHEMA)
        self.total = VersionedTable(
            self.spark, f"{output}/table", f"record_key string, {_TOTALS_SCHEMA}"
        )

    def advance(self, trades: DataFrame, first_batch_id: int, batch_id: int) -> None:
        self.symbols.replace(
            worth.compute_symbol_summaries(trades, self.symbols.read(first_batch_id)),
            batch_id,
        )
        self.total.replace(worth.compute_grand_total(self.symbols.read()), batch_id)

    def result(self) -> DataFrame:
        return self.total.read()


class PerTradeMetrics(OrderedJob):
    """Publish worth, high, low and both grand totals after each trade in the trade log.

    The five logs are written to ``output/metrics``. Each record takes its trade's sequence number,
    which is also stored as ``trade_seq``. Values changed by a late-arriving trade are republished
    with higher sequence numbers.
    """

    def __init__(
        self,
        market: Market,
        output: str,
        compounded_topic: str = topics.TOTAL_WORTH,
        plain_topic: str = topics.PLAIN_TOTAL_WORTH,
    ):
        super().__init__(market, output)
        self.totals = {compounded_topic: "compounded_worth", plain_topic: "total_worth"}
        if len(metrics.SYMBOL_TOPICS | self.totals) < 5:
            raise ValueError("Each of the five logs needs a topic of its own.")
        self.symbols = self.state_table("symbols", worth.SUMMARY_SCHEMA)
        schema = f"{schemas.TOPIC_RECORDS}, trade_seq bigint"
        self.log = TopicLog(self.spark, f"{output}/metrics", schema, in_order=True)

    def advance(self, trades: DataFrame, first_batch_id: int, batch_id: int) -> None:
        running, new_state = worth.compute_running_metrics(
            trades, self.symbols.read(first_batch_id)
        )
        min_seq = trades.agg(F.min("seq")).first()[0] or 0
        seq_offset = max(self.log.next_position(batch_id) - min_seq, 0)
        encoded = records.encode_metric_records(
            metrics.trade_metrics(repartition_by_seq_range(running), self.totals)
        )
        seq_columns = {"seq": col("seq") + seq_offset, "trade_seq": col("seq")}
        self.log.append(encoded.withColumns(seq_columns), batch_id)
        self.symbols.replace(new_state, batch_id)

    def result(self) -> DataFrame:
        """Pivot the five published metrics into one row per trade."""
        metrics_df = records.decode_metric_log(self.standing_rows(self.log))

        def pivot_topic(topic: str, column: str) -> Column:
            return F.max(when(col("topic") == topic, col(column)))

        topic_columns = (metrics.SYMBOL_TOPICS | self.totals).items()
        return metrics_df.groupBy(col("trade_seq").alias("seq")).agg(
            pivot_topic(topics.WORTH, "record_key").alias("symbol"),
            *[
                pivot_topic(topic, "metric_value").alias(name)
                for topic, name in topic_columns
            ],
        )


class ExtremeAlerts(OrderedJob):
    """Append an alert whenever a symbol sets a new high or low in the trade log."""

    def __init__(self, market: Market, output: str):
        super().__init__(market, output)
        self.stats = self.state_table("stats", _STATS_SCHEMA)
        self.alerts = AppendTable(self.spark, f"{output}/alerts", _ALERTS_SCHEMA)

    def advance(self, trades: DataFrame, first_batch_id: int, batch_id: int) -> None:
        previous_stats = self.stats.read(before=first_batch_id)
        stats = worth.merge_symbol_stats(
            previous_stats.unionByName(worth.symbol_stats(trades))
        )
        run_in_parallel(
            self.spark,
            lambda: self.alerts.append(
                worth.find_new_extremes(trades, previous_stats), batch_id
            ),
            lambda: self.stats.replace(stats, batch_id),
        )

    def result(self) -> DataFrame:
        return self.standing_rows(self.alerts)
