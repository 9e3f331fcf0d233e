"""A table of daily statistics per symbol, updated by incremental loads of the trade log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketflow.market import Market
from marketflow.operators import bars, daily
from marketflow.sources.tables import VersionedTable
from marketflow.streaming.intake import TradeLogIngestor


class DailyStats:
    """The daily statistics table in ``output/table``, partitioned by date.

    Loads may overlap, repeat or arrive out of order. New records are stored atomically before they
    are merged, so the next load merges any batches left pending by an interrupted run.
    """

    def __init__(self, market: Market, output: str):
        self.intake = TradeLogIngestor(market, output)
        schema = f"symbol string, trade_date date, {bars.BAR_SCHEMA}"
        self.table = VersionedTable(
            market.spark, f"{output}/table", schema, "trade_date"
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch of raw records, rewriting only the date partitions with new trades."""
        batch_id = max(self.intake.landing.table.batches(), default=-1) + 1
        self.intake.land(batch_df, batch_id)
        merge_fn = partial(bars.merge_bars, keys=daily.DAILY_KEY_COLUMNS)
        for pending_id in range(self.table.latest() + 1, batch_id + 1):
            self.table.merge(
                daily.daily_bars(self.intake.sort_out(pending_id)), merge_fn, pending_id
            )

    def read(self) -> DataFrame:
        measure_cols = [
            "trade_count",
            "volume",
            "worth",
            "high_price",
            "low_price",
            "close_price",
        ]
        return self.table.read().select(*daily.DAILY_KEY_COLUMNS, *measure_cols)


def merge_daily_stats(market: Market, output: str, loads: int = 1) -> DataFrame:
    """Merge the given trade log into the stored daily statistics.

    Set ``loads`` to split a large log into several ``seq`` ranges that are committed one at a time.
    """
    if loads < 1:
        raise ValueError("There must be at least one load.")
    stats = DailyStats(market, output)
    log_df = market.read("trade_log")
    min_seq, max_seq = log_df.agg(F.min("seq"), F.max("seq")).first()
    if min_seq is not None:
        range_size = (max_seq - min_seq) // loads + 1
        for start in range(min_seq, max_seq + 1, range_size):
            stats.merge(
                log_df.filter(
                    col("seq").between(start, min(start + range_size - 1, max_seq))
                )
            )
    return stats.read()
