"""Jobs that must process records in sequence order, regardless of file arrival order.

Each micro-batch reads all available files and sorts their records. If a later batch contains a
late-arriving record (a new record with a ``seq`` below one already processed), the job rolls back
to the state after the last batch that entirely precedes that record and replays from the landing
table. The replay supersedes the batches in between.
"""

import math
from abc import abstractmethod
from itertools import accumulate

from pyspark.sql import DataFrame

from marketflow.market import Market
from marketflow.sources.tables import AppendTable, VersionedTable
from marketflow.streaming.intake import TradeFeedIngestor, TradeLogIngestor
from marketflow.streaming.job import StreamJob


class OrderedJob(StreamJob):
    """A job that processes trades in ``seq`` order."""

    intake: type[TradeLogIngestor | TradeFeedIngestor] = TradeLogIngestor

    def __init__(self, market: Market, output: str):
        super().__init__(market.unpaced(), output)
        self.trades = self.intake(self.market, output)

    @abstractmethod
    def advance(self, trades_df: DataFrame, first_batch_id: int, batch_id: int) -> None:
        """Apply the trades from batches ``first_batch_id`` through ``batch_id``.

        Processing starts from the state as it was before ``first_batch_id``.
        """

    def source(self) -> DataFrame:
        return self.trades.stream()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.trades.admit(batch_df, batch_id)
        *earlier_batch_ids, _ = self._standing(batch_id)
        first_batch_id = max(earlier_batch_ids, default=-1) + 1
        self.advance(
            self.trades.read(range(first_batch_id, batch_id + 1)),
            first_batch_id,
            batch_id,
        )

    def standing_rows(self, table: AppendTable) -> DataFrame:
        """Read one of the job's output tables, excluding superseded batches."""
        batch_ids = table.batches()
        return table.read_batches(
            set(batch_ids).intersection(self._standing(max(batch_ids, default=-1)))
        )

    def state_table(self, name: str, schema: str) -> VersionedTable:
        """Return a small state table that retains a version per batch for rollback."""
        return VersionedTable(
            self.spark, f"{self.output}/{name}", schema, keep_versions=True
        )

    def _standing(self, last_batch_id: int) -> list[int]:
        """Return the batch IDs through ``last_batch_id`` that late data has not invalidated."""
        seq_ranges = (
            self.trades.landing.extents("seq", last_batch_id + 1)
            if last_batch_id > 0
            else {}
        )
        bounds = [
            seq_ranges.get(batch_id, (math.inf, -math.inf))
            for batch_id in range(last_batch_id + 1)
        ]
        prefix_max = accumulate((high for _, high in bounds), max)
        suffix_min = list(
            accumulate((low for low, _ in bounds[:0:-1]), min, initial=math.inf)
        )[::-1]
        return [
            batch_id
            for batch_id, (high, low) in enumerate(zip(prefix_max, suffix_min))
            if high < low
        ]
