"""Streaming event-time aggregations. Late trades update their aggregates and are never dropped.

The tables are partitioned by date, and each micro-batch rewrites only the affected partitions.
"""

from functools import partial

from pyspark.sql import DataFrame

from marketflow.functions.clock import MINUTE, time_bucket_start, utc_date
from marketflow.market import Market
from marketflow.operators import bars, validation
from marketflow.plans.staging import stage
from marketflow.sources.tables import VersionedTable
from marketflow.streaming.intake import TradeLogIngestor
from marketflow.streaming.job import StreamJob

_BARS_SCHEMA = f"date date, symbol string, bar_start timestamp, {bars.BAR_SCHEMA}"
_WINDOWS_SCHEMA = (
    "date date, window_start timestamp, symbol string, worth double, trade_count bigint"
)
_LEADERS_SCHEMA = (
    "window_start timestamp, place int, symbol string, worth double, trade_count bigint"
)


class MinuteBars(StreamJob):
    """Maintain one-minute price bars per symbol from the trade log."""

    def __init__(self, market: Market, output: str):
        super().__init__(market, output)
        self.trades = TradeLogIngestor(market, output)
        self.bars = VersionedTable(
            self.spark, f"{output}/table", _BARS_SCHEMA, partition_by="date"
        )

    def source(self) -> DataFrame:
        return self.trades.stream()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        trades = validation.positive_trades(self.trades.admit(batch_df, batch_id))
        bucketed = trades.withColumns(
            {"date": utc_date(), "bar_start": time_bucket_start(MINUTE)}
        )
        keys = ["date", "symbol", "bar_start"]
        self.bars.merge(
            bars.aggregate_bars(bucketed, keys),
            partial(bars.merge_bars, keys=keys),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.bars.read().drop("date", "open_order", "close_order")


class SlidingLeaders(StreamJob):
    """Rank the most traded symbols in one-hour windows that slide every 15 minutes."""

    def __init__(self, market: Market, output: str, places: int = 5):
        super().__init__(market, output)
        self.places = places
        self.sums = VersionedTable(
            self.spark, f"{output}/sums", _WINDOWS_SCHEMA, partition_by="date"
        )
        self.leaders = VersionedTable(
            self.spark, f"{output}/table", _LEADERS_SCHEMA, partition_by="date"
        )

    def source(self) -> DataFrame:
        trades = validation.filter_valid_trades(
            self.market.stream("trades"), self.market.instruments
        )
        return validation.positive_trades(trades).drop("seq")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def with_date(windows: DataFrame) -> DataFrame:
            return windows.withColumn("date", utc_date("window_start"))

        batch_sums = with_date(bars.window_worth(batch_df))
        self.sums.merge(
            batch_sums, lambda df: with_date(bars.merge_window_worth(df)), batch_id
        )
        affected_dates = self.sums.rewritten(batch_id)
        top_symbols = bars.top_symbols_per_window(
            self.sums.read(partitions=affected_dates), self.places
        )
        self.leaders.replace(with_date(top_symbols), batch_id, affected_dates)

    def result(self) -> DataFrame:
        return self.leaders.read()


class TradingBursts(StreamJob):
    """Sessionize each symbol's trades into bursts, merging new trades into existing bursts."""

    def __init__(self, market: Market, output: str, gap_seconds: int = MINUTE):
        super().__init__(market, output)
        self.gap_seconds = gap_seconds
        self.bursts = VersionedTable(
            self.spark, f"{output}/table", bars.BURST_SCHEMA, partition_by="end_date"
        )

    def source(self) -> DataFrame:
        trades = validation.filter_valid_trades(
            self.market.stream("trades"), self.market.instruments
        )
        return trades.select("symbol", "ts", "volume")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bursts = bars.find_trading_bursts(batch_df, self.gap_seconds)
        dates = list(self.bursts.folders(before=batch_id))
        if dates:
            bursts = stage(bursts)
            # Bursts that ended more than one session gap before the earliest new trade are unaffected.
            cutoff_expr = utc_date(
                f"min(first_ts) - INTERVAL {self.gap_seconds} SECONDS"
            )
            (cutoff_date,) = bursts.select(cutoff_expr.cast("string")).first()
            dates = [date for date in dates if cutoff_date and date >= cutoff_date]
            combined = bursts.unionByName(self.bursts.read(batch_id, dates))
            bursts = bars.merge_bursts(combined, self.gap_seconds)
        self.bursts.replace(
            bursts.withColumn("end_date", utc_date("last_ts")), batch_id, dates
        )

    def result(self) -> DataFrame:
        return self.bursts.read()
