"""Build metric log rows with the schema ``seq, ts, topic, record_key, metric_value``.

Sequence numbers are unique within a topic and increase monotonically for each key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_trunc,
    expr,
    lit,
    pmod,
    row_number,
    stack,
)

from marketflow import topics

# Maps each per-symbol topic to the running aggregate column published after a trade.
SYMBOL_TOPICS = {
    topics.WORTH: "running_worth",
    topics.HIGH_PRICE: "running_high",
    topics.LOW_PRICE: "running_low",
}


def trade_metrics(running_stats: DataFrame, total_columns: dict[str, str]) -> DataFrame:
    """Unpivot worth, high, low and ``total_columns`` into records at each trade's ``seq``."""
    stack_args = []
    for key, columns in (
        (col("symbol"), SYMBOL_TOPICS),
        (lit(topics.TOTAL_KEY), total_columns),
    ):
        for topic, column in columns.items():
            stack_args += [lit(topic), key, col(column)]
    stacked = stack(lit(len(stack_args) // 3), *stack_args).alias(
        "topic", "record_key", "metric_value"
    )
    return running_stats.select("seq", "ts", stacked)


def cap_metrics(
    changelog: DataFrame, instruments: DataFrame, start_seq: int = 0
) -> DataFrame:
    """Build one record per market cap changelog row, numbered from ``start_seq``."""
    return _assign_interleaved_seq(
        changelog, instruments.select("symbol"), start_seq
    ).selectExpr(
        "seq",
        "clock_ts AS ts",
        f"'{topics.MARKET_CAP}' AS topic",
        "symbol AS record_key",
        "market_cap AS metric_value",
    )


def index_metrics(
    levels: DataFrame, members: DataFrame, start_seq: int = 0
) -> DataFrame:
    """Build one record per level update by a member ``symbol``, numbered from ``start_seq``."""
    return _assign_interleaved_seq(
        levels, members.select("index_name", "symbol"), start_seq
    ).selectExpr(
        "seq",
        "ts",
        f"'{topics.INDEXES}' AS topic",
        "index_name AS record_key",
        "index_level AS metric_value",
    )


def _assign_interleaved_seq(
    df: DataFrame, writers: DataFrame, start_seq: int, num_buckets: int = 32
) -> DataFrame:
    """Map each writer's increasing ``step`` to a ``seq`` that is unique across writers.

    Input sequence numbers collide when one trade produces several records or two feeds share one
    log. Interleaving the writers round-robin, each at its own offset, avoids a global sort.
    """
    keys = writers.columns
    bucket = pmod(F.hash(*keys), lit(num_buckets))
    row_index = row_number().over(Window.partitionBy(bucket).orderBy(*keys)) - 1
    writer_offsets = writers.withColumn("turn", row_index * num_buckets + bucket)
    stride = writer_offsets.agg(F.max("turn") + 1).scalar()
    seq = expr("step - 1") * stride + col("turn") + start_seq
    return df.join(writer_offsets, keys).withColumn("seq", seq)


def current_metrics(symbol_stats: DataFrame, share_counts: DataFrame) -> DataFrame:
    """Compute the five trade and market cap metrics from symbol stats and latest share counts."""
    per_symbol = symbol_stats.join(share_counts, "symbol", "left").selectExpr(f"""
        stack(4,
            '{topics.WORTH}', symbol, worth,
            '{topics.HIGH_PRICE}', symbol, high_price,
            '{topics.LOW_PRICE}', symbol, low_price,
            '{topics.MARKET_CAP}', symbol, last_price * shares
        ) AS (topic, record_key, metric_value)""")
    total = symbol_stats.groupBy(
        lit(topics.TOTAL_WORTH).alias("topic"),
        lit(topics.TOTAL_KEY).alias("record_key"),
    ).agg(F.sum("worth").alias("metric_value"))
    return per_symbol.unionByName(total)


def diff_metrics(before: DataFrame, after: DataFrame, start_seq: int) -> DataFrame:
    """Return the changelog records between two :func:`current_metrics` snapshots.

    A value that has become null produces a tombstone, unless it was never published.
    """
    published = before.withColumnRenamed("metric_value", "published")
    row_num = (
        row_number()
        .over(Window.partitionBy("topic").orderBy("record_key"))
        .cast("long")
    )
    return (
        after.join(published, ["topic", "record_key"], "left")
        .filter("NOT metric_value <=> published")
        .select(
            (row_num + (start_seq - 1)).alias("seq"),
            date_trunc("millisecond", current_timestamp()).alias("ts"),
            "topic",
            "record_key",
            "metric_value",
        )
    )
