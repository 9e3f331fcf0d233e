"""Latest-value boards and text reports built from a raw metric log, in batch or streaming mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, max_by

from marketflow import topics
from marketflow.functions import binary
from marketflow.functions.text import format_value_line
from marketflow.operators.records import extract_metric_updates
from marketflow.plans.lookup import lookup_join

REPORT_TOPICS = (topics.WORTH, topics.TOTAL_WORTH)
_REPORT_PREFIX = "W: "


def latest_by_key(log: DataFrame) -> DataFrame:
    """Return the latest valid record per topic and key. Tombstones are kept with a null value."""
    return (
        extract_metric_updates(log)
        .groupBy("topic", "record_key")
        .agg(
            F.max("seq").alias("seq"),
            max_by("ts", "seq").alias("ts"),
            max_by("metric_value", "seq").alias("metric_value"),
        )
    )


def symbol_board(log: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the latest worth, high, low and market cap per instrument, dropping unknown symbols."""
    updates = extract_metric_updates(
        log.filter(col("topic").isin(*topics.BOARD_COLUMNS))
    )
    lookup = instruments.select("symbol", "code", "ordinal")
    latest_metrics = [
        expr(f"max_by(metric_value, if(topic = '{topic}', seq, NULL))").alias(column)
        for topic, column in topics.BOARD_COLUMNS.items()
    ]
    enriched = lookup_join(
        updates.withColumnRenamed("record_key", "symbol"), lookup, "symbol"
    )
    return enriched.groupBy(*lookup.columns).agg(*latest_metrics)


def format_symbol_board_lines(board: DataFrame, column: str) -> DataFrame:
    """Format a batch :func:`symbol_board` column as ``code = value`` lines, sorted by ordinal."""
    sorted_board = (
        board.filter(isnotnull(column)).coalesce(1).sortWithinPartitions("ordinal")
    )
    return sorted_board.select(format_value_line("code", column).alias("line"))


def index_board(log: DataFrame) -> DataFrame:
    """Return the latest level per key in the index log, with a formatted ``name = value`` line."""
    return latest_by_key(log.filter(col("topic") == topics.INDEXES)).select(
        col("record_key").alias("index_name"),
        "seq",
        col("metric_value").alias("index_level"),
        format_value_line("record_key", "metric_value").alias("line"),
    )


def report_values(
    log: DataFrame, report_topics: Sequence[str] = REPORT_TOPICS
) -> DataFrame:
    """Extract the raw bits of every 8-byte payload in ``report_topics``, regardless of key."""
    records = log.filter(col("topic").isin(*report_topics)).filter(
        "length(payload) = 8"
    )
    return records.select(
        "topic", "seq", "record_key", binary.payload_bits("payload").alias("bits")
    )


def format_report_lines(values: DataFrame) -> DataFrame:
    """Format each row of :func:`report_values` as a ``W: key = value`` line."""
    decoded = values.withColumn("value", binary.float64_from_bits("bits"))
    line = format_value_line("record_key", "value", _REPORT_PREFIX)
    return decoded.select("topic", "seq", line.alias("line"))
