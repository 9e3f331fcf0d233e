"""Data quality checks for the feeds and raw logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from marketflow import topics
from marketflow.functions.clock import MINUTE, utc_date
from marketflow.operators.records import decode_trade_log, extract_metric_updates
from marketflow.plans.running import Last, Max, with_running_aggregates
from marketflow.plans.staging import stage

_NON_DECREASING_TOPICS = (topics.WORTH, topics.TOTAL_WORTH, topics.HIGH_PRICE)
_NON_INCREASING_TOPIC = topics.LOW_PRICE


def trade_log_health(
    log: DataFrame, instruments: DataFrame, late_seconds: int = MINUTE
) -> DataFrame:
    """Count records, redeliveries, rejects by reason, key mismatches and late records per date.

    Lateness is how far a record's timestamp lags the running max timestamp in ``seq`` order.
    """
    validated = decode_trade_log(log, instruments).selectExpr(
        "seq",
        "unix_micros(ts) AS micros",
        "status",
        "status = 'accepted' AND NOT record_key <=> symbol AS wrong_key",
    )
    deduplicated = stage(
        validated.groupBy(*validated.columns).agg(count("*").alias("copies"))
    )
    with_lateness = with_running_aggregates(
        deduplicated, [], ["seq"], {"clock": Max("micros")}
    ).selectExpr(
        "*",
        "timestamp_micros(micros) AS ts",
        "(clock - micros) DIV 1000 AS lateness_ms",
    )
    reject_counts = [
        count_if(col("status") == reason).alias(reason)
        for reason in ("malformed", "unknown_instrument", "not_finite")
    ]
    return with_lateness.groupBy(utc_date().alias("log_date")).agg(
        count("*").alias("records"),
        expr("sum(copies - 1)").alias("redelivered"),
        *reject_counts,
        count_if("wrong_key").alias("wrong_key"),
        count_if(col("lateness_ms") > late_seconds * 1000).alias("late"),
        F.max("lateness_ms").alias("max_lateness_ms"),
    )


def metric_regressions(log: DataFrame) -> DataFrame:
    """Return records where a running sum or high decreased, or a running low increased.

    These monotonicity violations indicate lost state or replayed output.
    """
    monitored = log.filter(
        col("topic").isin(*_NON_DECREASING_TOPICS, _NON_INCREASING_TOPIC)
    )
    updates = stage(extract_metric_updates(monitored).drop("status").distinct())
    finite_updates = updates.filter("abs(metric_value) < double('Infinity')")
    with_previous = with_running_aggregates(
        finite_updates.selectExpr("*", "struct(seq, ts, metric_value) AS record"),
        ["record_key", "topic"],
        ["seq"],
        {"previous": Last("record", exclusive=True)},
    )
    is_regression = f"""
        if(topic = '{_NON_INCREASING_TOPIC}',
           metric_value > previous.metric_value,
           metric_value < previous.metric_value)"""
    return with_previous.filter(is_regression).selectExpr(
        "topic",
        "seq",
        "record_key",
        "metric_value",
        "previous.seq AS previous_seq",
        "previous.metric_value AS previous_value",
        "ts < previous.ts AS older_ts",
    )


def resent_trades(trades: DataFrame) -> DataFrame:
    """Return the count and total worth of resent trades for each symbol and date that has any.

    A resend duplicates a trade's timestamp, symbol, volume and price under a new ``seq``. It counts
    as a separate trade everywhere, so this is an upper bound on how much resends inflate totals.
    """
    send_counts = trades.groupBy("symbol", "ts", "volume", "price").agg(
        count("*").alias("sent")
    )
    return (
        send_counts.groupBy("symbol", utc_date().alias("trade_date"))
        .agg(
            F.sum("sent").alias("trade_count"),
            expr("sum(sent - 1)").alias("resent"),
            expr("sum((sent - 1) * price * volume)").alias("resent_worth"),
        )
        .filter("resent > 0")
    )
