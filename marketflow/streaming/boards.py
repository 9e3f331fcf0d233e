"""Metric log consumers: latest-value tables and append-only text reports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketflow import topics
from marketflow.market import Market
from marketflow.operators import boards
from marketflow.plans.parallel import run_in_parallel
from marketflow.sources.tables import AppendTable, VersionedTable
from marketflow.streaming.job import STATE_PARTITIONS, StreamJob, UpsertJob
from marketflow.streaming.landing import LandingTable

_LINES_SCHEMA = "line string"
_REPORT_VALUES_SCHEMA = "topic string, seq bigint, record_key string, bits bigint"


class LatestByKey(UpsertJob):
    """Maintain the latest record per topic and key across all metric logs."""

    schema = (
        "topic string, record_key string, seq bigint, ts timestamp, metric_value double"
    )
    key = ("topic", "record_key")

    def source(self) -> DataFrame:
        return boards.latest_by_key(self.market.stream("metric_log"))


class SymbolBoard(UpsertJob):
    """Maintain each instrument's latest worth, high, low and cap as a table and per-topic text."""

    schema = (
        "symbol string, code string, ordinal bigint,"
        " worth double, high_price double, low_price double, market_cap double"
    )
    key = ("symbol",)

    def __init__(
        self, market: Market, output: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(market, output, state_partitions)
        self.texts = {
            topic: VersionedTable(
                self.spark, f"{output}/text/{topic}", _LINES_SCHEMA, file_format="text"
            )
            for topic in topics.BOARD_COLUMNS
        }

    def source(self) -> DataFrame:
        return boards.symbol_board(
            self.market.stream("metric_log"), self.market.instruments
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        board = self.rows()
        write_tasks = [
            partial(
                self.texts[topic].replace,
                boards.format_symbol_board_lines(board, column),
                batch_id,
            )
            for topic, column in topics.BOARD_COLUMNS.items()
        ]
        run_in_parallel(self.spark, *write_tasks)


class IndexBoard(UpsertJob):
    """Maintain the latest level of each index as a table and as text."""

    schema = "index_name string, seq bigint, index_level double, line string"
    key = ("index_name",)

    def __init__(
        self, market: Market, output: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(market, output, state_partitions)
        self.text = VersionedTable(
            self.spark, f"{output}/text", _LINES_SCHEMA, file_format="text"
        )

    def source(self) -> DataFrame:
        return boards.index_board(self.market.stream("metric_log"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        lines = (
            self.rows().filter("line IS NOT NULL").orderBy("index_name").select("line")
        )
        self.text.replace(lines, batch_id)


class WorthReport(StreamJob):
    """Append one text line per worth log record to its topic's directory."""

    def __init__(
        self,
        market: Market,
        output: str,
        report_topics: Sequence[str] = boards.REPORT_TOPICS,
    ):
        super().__init__(market, output)
        self.landings = {
            topic: LandingTable(
                self.spark, f"{output}/landed/{topic}", _REPORT_VALUES_SCHEMA
            )
            for topic in report_topics
        }
        self.texts = {
            topic: AppendTable(
                self.spark, f"{output}/text/{topic}", _LINES_SCHEMA, file_format="text"
            )
            for topic in report_topics
        }

    def source(self) -> DataFrame:
        return boards.report_values(self.market.stream("metric_log"), list(self.texts))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        report_tasks = [
            partial(self._report, topic, batch_df, batch_id) for topic in self.texts
        ]
        run_in_parallel(self.spark, *report_tasks)

    def result(self) -> DataFrame:
        landing_dfs = [landing.table.read() for landing in self.landings.values()]
        return boards.format_report_lines(reduce(DataFrame.unionByName, landing_dfs))

    def _report(self, topic: str, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.landings[topic].admit(
            batch_df.filter(col("topic") == topic), batch_id
        )
        self.texts[topic].append(
            boards.format_report_lines(new_df.orderBy("seq")).select("line"), batch_id
        )
