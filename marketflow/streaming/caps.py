"""Streaming market capitalisation, updated by both trades and share count changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marketflow.market import Market
from marketflow.operators import capitalisation, metrics, records, validation
from marketflow.plans.parallel import run_in_parallel
from marketflow.sources.logs import TopicLog
from marketflow.sources.tables import AppendTable, VersionedTable
from marketflow.streaming.intake import SharesLogIngestor, TradeLogIngestor
from marketflow.streaming.job import (
    StreamJob,
    UpsertJob,
    select_feed,
    union_tagged_streams,
)

_LATEST_EVENTS_SCHEMA = (
    "symbol string, is_trade int, seq bigint, price double, shares int"
)
_CHANGES_SCHEMA = "side string, seq bigint, symbol string, clock_ts timestamp, market_cap double, step bigint"


class LiveMarketCap(UpsertJob):
    """Maintain a market cap table from the two typed feeds, applying upserts and deletes."""

    schema = (
        "symbol string, trade_seq bigint, last_price double, shares_seq bigint, shares int,"
        " market_cap double"
    )
    key = ("symbol",)
    keep_if = "market_cap IS NOT NULL"

    def source(self) -> DataFrame:
        instruments = self.market.instruments
        events = capitalisation.union_cap_events(
            validation.filter_valid_trades(self.market.stream("trades"), instruments),
            validation.listed(self.market.stream("share_updates"), instruments),
        )
        return capitalisation.latest_caps(events)


class LiveCapChangelog(StreamJob):
    """Publish a market cap for every record in the trade and shares logs.

    Each micro-batch reads all available files and merges their records by ``clock_ts``, as in the
    stored changelog. Published records are immutable, so records from later batches are ordered
    after them regardless of timestamp. An out-of-order record leaves the market cap unchanged if
    a later record for its symbol has already been processed from the same log.
    """

    def __init__(self, market: Market, output: str):
        super().__init__(market.unpaced(), output)
        self.trades = TradeLogIngestor(self.market, output)
        self.shares = SharesLogIngestor(self.market, output)
        self.latest = VersionedTable(
            self.spark, f"{output}/latest", _LATEST_EVENTS_SCHEMA
        )
        self.changes = AppendTable(self.spark, f"{output}/changes", _CHANGES_SCHEMA)
        self.log = TopicLog(self.spark, f"{output}/metrics")

    def source(self) -> DataFrame:
        return union_tagged_streams(
            trades=self.trades.stream(), shares=self.shares.stream()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        trades, updates = run_in_parallel(
            self.spark,
            lambda: self.trades.admit(select_feed(batch_df, "trades"), batch_id),
            lambda: self.shares.admit(select_feed(batch_df, "shares"), batch_id),
        )
        valid_updates = validation.listed(updates, self.market.instruments)
        events = capitalisation.union_cap_events(trades, valid_updates)
        compact = capitalisation.compact_cap_events
        run_in_parallel(
            self.spark,
            lambda: self._publish(events, batch_id),
            lambda: self.latest.merge(compact(events), compact, batch_id),
        )

    def result(self) -> DataFrame:
        return self.changes.read().drop("step")

    def _publish(self, events: DataFrame, batch_id: int) -> None:
        # Seed the changelog with the stored prices and share counts, timestamped to sort first.
        seed_ts = expr("TIMESTAMP '0001-01-01 00:00:00Z'")
        seed_events = self.latest.read(before=batch_id).withColumn("ts", seed_ts)
        state_df = seed_events.selectExpr(
            "symbol", "is_trade", "struct(seq, price, shares) AS known"
        )
        latest_values = {
            n: expr(f"if(seq < known.seq, known.{n}, {n})") for n in ("price", "shares")
        }
        resolved_df = events.join(state_df, ["symbol", "is_trade"], "left").withColumns(
            latest_values
        )
        changelog = capitalisation.cap_changelog(
            resolved_df.drop("known").unionByName(seed_events)
        )
        self.changes.append(changelog.filter(col("clock_ts") > seed_ts), batch_id)

        changes = self.changes.read_batches([batch_id])
        caps = metrics.cap_metrics(
            changes, self.market.instruments, self.log.next_position(batch_id)
        )
        self.log.append(records.encode_metric_records(caps), batch_id)
