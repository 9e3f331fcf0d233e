"""Raw log ingestion: decode and deduplicate records, and quarantine the rejected ones."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from marketflow.market import Market
from marketflow.operators import records, validation
from marketflow.sources import schemas
from marketflow.sources.tables import AppendTable
from marketflow.streaming.landing import LandingTable

_TRADE_RECORD_COLUMNS = ["seq", "ts", "payload"]


class TradeLogIngestor:
    """Ingest the trade log into landing and quarantine tables under a job's ``output`` path."""

    def __init__(self, market: Market, output: str):
        spark = market.spark
        self.market = market
        self.landing = LandingTable(
            spark, f"{output}/landed/trades", records.DECODED_TRADES_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine/trades", records.REJECTED_TRADES_SCHEMA
        )

    def stream(self) -> DataFrame:
        """Return the trade log stream, pruning unused keys and headers so Spark skips them."""
        return self.market.stream("trade_log").select(*_TRADE_RECORD_COLUMNS)

    def admit(self, log_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a batch of the raw log and return its previously unseen accepted trades."""
        self.land(log_df, batch_id)
        return self.sort_out(batch_id)

    def land(self, log_df: DataFrame, batch_id: int) -> None:
        """Decode the batch and store its new records (step 1 of :meth:`admit`)."""
        decoded_df = records.decode_trade_log(
            log_df.select(*_TRADE_RECORD_COLUMNS), self.market.instruments
        )
        self.landing.admit(decoded_df, batch_id)

    def sort_out(self, batch_id: int) -> DataFrame:
        """Quarantine a landed batch's rejects and return its trades (step 2 of :meth:`admit`)."""
        landed_df = self.landing.table.read_batches([batch_id])
        self.quarantine.append(
            records.filter_rejected_trade_records(landed_df), batch_id
        )
        return records.filter_accepted_trades(landed_df)

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the accepted trades from the given ingested batches."""
        return records.filter_accepted_trades(
            self.landing.table.read_batches(batch_ids)
        )


class TradeFeedIngestor:
    """Ingest the typed trade feed. Its ``seq`` values are unique, so no deduplication is needed."""

    def __init__(self, market: Market, output: str):
        self.market = market
        self.landing = LandingTable(
            market.spark, f"{output}/landed/trades", schemas.TRADES
        )

    def stream(self) -> DataFrame:
        """Return the stream of valid trades from the feed."""
        return validation.filter_valid_trades(
            self.market.stream("trades"), self.market.instruments
        )

    def admit(self, trades_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return a batch."""
        self.landing.table.append(trades_df, batch_id)
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Return the trades from the given ingested batches."""
        return self.landing.table.read_batches(batch_ids)


class SharesLogIngestor:
    """Ingest the shares log into landing and quarantine tables under a job's ``output`` path."""

    def __init__(self, market: Market, output: str):
        spark = market.spark
        self.market = market
        self.landing = LandingTable(
            spark, f"{output}/landed/shares", records.DECODED_SHARES_SCHEMA
        )
        self.quarantine = AppendTable(
            spark, f"{output}/quarantine/shares", records.REJECTED_SHARES_SCHEMA
        )

    def stream(self) -> DataFrame:
        """Return the shares log stream."""
        return self.market.stream("shares_log")

    def admit(self, log_df: DataFrame, batch_id: int) -> DataFrame:
        """Ingest a raw log batch and return its previously unseen share counts and deletes."""
        landed_df = self.landing.admit(records.decode_shares_log(log_df), batch_id)
        self.quarantine.append(
            records.filter_rejected_share_records(landed_df), batch_id
        )
        return records.share_updates(landed_df)
