"""Archive the trade log to a typed, date-partitioned table."""

from pyspark.sql import DataFrame

from marketflow.functions.clock import utc_date
from marketflow.market import Market
from marketflow.operators.records import TRADE_COLUMNS
from marketflow.sources.logs import repartition_by_seq_range
from marketflow.sources.tables import AppendTable
from marketflow.streaming.intake import TradeLogIngestor
from marketflow.streaming.job import StreamJob


class TradeArchive(StreamJob):
    """Append each valid trade from the trade log to its date partition exactly once."""

    def __init__(self, market: Market, output: str):
        super().__init__(market, output)
        self.trades = TradeLogIngestor(market, output)
        schema = f"{TRADE_COLUMNS}, trade_date date"
        self.archive = AppendTable(
            self.spark, f"{output}/archive", schema, "trade_date"
        )

    def source(self) -> DataFrame:
        return self.trades.stream()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        trades = self.trades.admit(batch_df, batch_id).withColumn(
            "trade_date", utc_date()
        )
        self.archive.append(repartition_by_seq_range(trades, "trade_date"), batch_id)

    def result(self) -> DataFrame:
        columns = ["seq", "trade_date", "ts", "code", "symbol", "volume", "price"]
        return self.archive.read().select(*columns)
