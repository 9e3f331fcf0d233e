"""Streaming index levels, throttled or as a current snapshot. One job handles all indexes."""

from pyspark.sql import DataFrame

from marketflow.market import Market
from marketflow.operators import indexes, metrics, records, throttle, worth
from marketflow.plans.caching import kept_on_disk
from marketflow.plans.parallel import run_in_parallel
from marketflow.sources.logs import TopicLog
from marketflow.sources.tables import AppendTable, VersionedTable
from marketflow.streaming.intake import TradeFeedIngestor
from marketflow.streaming.job import STATE_PARTITIONS, UpsertJob
from marketflow.streaming.ordered import OrderedJob

_RELEASES_SCHEMA = (
    "index_name string, seq bigint, ts timestamp, released_symbol string, index_level double,"
    " step bigint"
)
_COMPONENTS_SCHEMA = (
    "index_name string, symbol string, weight int, last_seq bigint, last_price double,"
    " component double"
)
_LEVELS_SCHEMA = (
    "index_name string, index_level double, members_priced bigint, members_total bigint,"
    " last_seq bigint"
)


class IndexCalculator(OrderedJob):
    """Publish every index's level from the trade log, throttled by a timer per member.

    Levels are written to ``output/metrics`` and the members' latest weighted prices to
    ``output/components``.
    """

    def __init__(
        self,
        market: Market,
        output: str,
        limit_seconds: int = throttle.DEFAULT_LIMIT_SECONDS,
    ):
        super().__init__(market, output)
        self.limit_seconds = limit_seconds
        self.prices = self.state_table("prices", throttle.PRICES_SCHEMA)
        self.timers = self.state_table("timers", throttle.TIMERS_SCHEMA)
        self.components = VersionedTable(
            self.spark, f"{output}/components", _COMPONENTS_SCHEMA
        )
        self.releases = AppendTable(self.spark, f"{output}/releases", _RELEASES_SCHEMA)
        self.log = TopicLog(self.spark, f"{output}/metrics")

    def result(self) -> DataFrame:
        releases_df = self.standing_rows(self.releases)
        return releases_df.select("index_name", "seq", "released_symbol", "index_level")

    def advance(self, trades_df: DataFrame, first_batch_id: int, batch_id: int) -> None:
        state = throttle.ThrottleState(
            self.prices.read(first_batch_id), self.timers.read(first_batch_id)
        )
        members = self.market.members
        limits = [self.limit_seconds]
        with kept_on_disk(
            throttle.partition_member_trades(trades_df, members)
        ) as partitioned_df:
            releases_df, new_state = throttle.throttle(
                partitioned_df, members, limits, state, dealt=True
            )
            latest_df = new_state.prices.selectExpr(
                "symbol", "seq AS last_seq", "price AS last_price"
            )
            run_in_parallel(
                self.spark,
                lambda: self._publish(releases_df.drop("limit_seconds"), batch_id),
                lambda: self.prices.replace(new_state.prices, batch_id),
                lambda: self.timers.replace(new_state.timers, batch_id),
                lambda: self.components.replace(
                    indexes.index_components(latest_df, members), batch_id
                ),
            )

    def _publish(self, releases_df: DataFrame, batch_id: int) -> None:
        self.releases.append(releases_df, batch_id)
        stored_df = self.releases.read_batches([batch_id]).withColumnRenamed(
            "released_symbol", "symbol"
        )
        levels_df = metrics.index_metrics(
            stored_df, self.market.members, self.log.next_position(batch_id)
        )
        self.log.append(records.encode_metric_records(levels_df), batch_id)


class FeedIndexCalculator(IndexCalculator):
    """Publish throttled index levels directly from the typed trade feed."""

    intake = TradeFeedIngestor


class IndexSnapshot(UpsertJob):
    """Maintain every index's current level in the table ``output/levels``, without throttling."""

    schema = "symbol string, last_seq bigint, last_price double"
    key = ("symbol",)

    def __init__(
        self, market: Market, output: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(market, output, state_partitions)
        self.levels = VersionedTable(self.spark, f"{output}/levels", _LEVELS_SCHEMA)

    def source(self) -> DataFrame:
        decoded_df = records.decode_trade_log(
            self.market.stream("trade_log"), self.market.instruments
        )
        return worth.get_latest_prices(records.filter_accepted_trades(decoded_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.levels.replace(
            indexes.index_levels(self.rows(), self.market.members), batch_id
        )

    def result(self) -> DataFrame:
        return self.levels.read()
