"""Load and latency metrics for trade submission, computed from ``match_replies`` outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from marketflow.functions.clock import HOUR, MINUTE, time_bucket_start
from marketflow.operators.submissions import DEFAULT_TIMEOUT_SECONDS


def compute_hourly_service_levels(outcomes: DataFrame) -> DataFrame:
    """Compute request and timeout counts and mean, p95 and max latency per topic and hour.

    The percentile is exact, computed from a histogram with at most one row per millisecond.
    """
    keys = ["reply_topic", "hour_start"]
    histogram = (
        outcomes.withColumn("hour_start", time_bucket_start(HOUR))
        .groupBy(*keys, "latency_ms")
        .agg(count("*").alias("requests"), count("latency_ms").alias("replies"))
    )
    hour_window = Window.partitionBy(*keys)
    cumulative_histogram = histogram.withColumns(
        {
            "replied": F.sum("replies").over(hour_window),
            "this_fast": F.sum("replies").over(hour_window.orderBy("latency_ms")),
        }
    )
    reaches_p95 = expr("100 * this_fast >= 95 * replied")
    return cumulative_histogram.groupBy(*keys).agg(
        F.sum("requests").alias("requests"),
        expr("sum(requests - replies)").alias("timed_out"),
        expr("try_divide(sum(latency_ms * replies), sum(replies))").alias(
            "mean_latency_ms"
        ),
        F.min(when(reaches_p95, col("latency_ms"))).alias("p95_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def count_requests_in_flight(
    outcomes: DataFrame, timeout_seconds: int = DEFAULT_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute requests started and peak concurrency for each minute in which a request started.

    A request is in flight until its reply or timeout. Its interval is split at minute boundaries,
    so each minute is an independent sweep-line pass over at most one row per millisecond.
    """
    intervals = outcomes.select(
        "ts",
        expr(f"coalesce(reply.ts, ts + INTERVAL {timeout_seconds} SECONDS)").alias(
            "closed"
        ),
        time_bucket_start(MINUTE).alias("first_minute"),
    )
    minute_intervals = intervals.selectExpr(
        "*",
        "explode(sequence(first_minute, closed, INTERVAL 1 MINUTE)) AS minute_start",
    )
    deltas = minute_intervals.selectExpr(
        "minute_start",
        """stack(2,
            greatest(ts, minute_start), 1, int(minute_start = first_minute),
            least(closed, minute_start + INTERVAL 1 MINUTE), -1, 0
        ) AS (instant, change, started)""",
    )
    net_deltas = deltas.groupBy("minute_start", "instant").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started")
    )
    minute_window = Window.partitionBy("minute_start").orderBy("instant")
    return (
        net_deltas.withColumn("open", F.sum("change").over(minute_window))
        .groupBy("minute_start")
        .agg(F.sum("started").alias("started"), F.max("open").alias("peak_open"))
        .filter("started > 0")
    )
