"""Detect and repair incorrect published metrics and invalid instrument codes in the logs."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_trunc,
    expr,
    lit,
    pmod,
    row_number,
    translate,
    trim,
)

from marketflow import topics
from marketflow.functions.trade_json import decode_trade, encode_trade
from marketflow.operators.boards import latest_by_key
from marketflow.operators.records import encode_metric_records
from marketflow.operators.validation import FINITE_PRICE
from marketflow.plans.lookup import lookup_join

# Tolerance relative to the expected value, because floating-point sums depend on summation order.
TOLERANCE = 1e-9

_KEY_COLUMNS = ["topic", "record_key"]
_RECONCILED_TOPICS = (*topics.BOARD_COLUMNS, topics.TOTAL_WORTH)
# Hash buckets per topic, so corrections get interleaved sequence numbers in parallel.
_NUM_BUCKETS = 256


def reconciliation(expected: DataFrame, log: DataFrame) -> DataFrame:
    """Return the expected and published ``metric_value`` and a verdict for each key with either.

    The verdict is ``missing``, ``unexpected``, ``agrees`` or ``differs``.
    """
    published = latest_by_key(log.filter(col("topic").isin(*_RECONCILED_TOPICS)))
    joined = expected.withColumnRenamed("metric_value", "expected_value").join(
        published.selectExpr(*_KEY_COLUMNS, "metric_value AS published_value"),
        _KEY_COLUMNS,
        "full",
    )
    verdict = expr(
        f"""
        CASE WHEN published_value IS NULL THEN 'missing'
             WHEN expected_value IS NULL THEN 'unexpected'
             WHEN {_matches_expected_sql("published_value")} THEN 'agrees' ELSE 'differs' END"""
    )
    non_null_metrics = joined.filter(
        "coalesce(expected_value, published_value) IS NOT NULL"
    )
    return non_null_metrics.withColumn("verdict", verdict)


def build_corrections(
    report: DataFrame, log: DataFrame, prior_corrections: DataFrame
) -> DataFrame:
    """Build corrections for a :func:`reconciliation`, numbered after each topic's max ``seq``.

    A key is skipped if ``prior_corrections`` already has the expected value at a ``seq`` past the
    end of the log.
    """

    def max_seq_by_topic(records: DataFrame, alias: str) -> DataFrame:
        topic_records = records.filter(col("topic").isin(*_RECONCILED_TOPICS))
        return topic_records.groupBy("topic").agg(F.max("seq").alias(alias))

    is_pending = (
        f"seq >= coalesce(log_end + 1, seq) AND {_matches_expected_sql('metric_value')}"
    )
    bucket = pmod(F.hash("record_key"), lit(_NUM_BUCKETS))
    row_num = (
        row_number()
        .over(Window.partitionBy("topic", bucket).orderBy("record_key"))
        .cast("long")
    )
    next_seq = expr("coalesce(greatest(log_end, earlier_end) + 1, 0)")
    mismatches = (
        report.filter("verdict != 'agrees'")
        .join(max_seq_by_topic(log, "log_end"), "topic", "left")
        .join(max_seq_by_topic(prior_corrections, "earlier_end"), "topic", "left")
        .join(latest_by_key(prior_corrections), _KEY_COLUMNS, "left")
        .filter(f"({is_pending}) IS NOT TRUE")
    )
    return encode_metric_records(
        mismatches.select(
            *_KEY_COLUMNS,
            (next_seq + (row_num - 1) * _NUM_BUCKETS + bucket).alias("seq"),
            date_trunc("millisecond", current_timestamp()).alias("ts"),
            col("expected_value").alias("metric_value"),
        )
    )


def repair_instrument_codes(rejected: DataFrame, instruments: DataFrame) -> DataFrame:
    """Re-encode repairable rejected records as trade log records with the correct instrument code.

    The key must be a ticker, and the payload must identify the same instrument by code or ticker,
    ignoring ASCII case and surrounding spaces. Requiring both to match avoids guessing.
    """

    def normalize(column: str) -> Column:
        return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)

    unmatched = decode_trade(rejected.filter("reason = 'unknown_instrument'")).filter(
        FINITE_PRICE
    )
    tickers = instruments.selectExpr("symbol AS record_key", "code")
    candidates = lookup_join(
        unmatched.withColumnRenamed("code", "named"), tickers, "record_key"
    )
    return candidates.filter(
        normalize("named").isin(normalize("code"), normalize("record_key"))
    ).select("seq", "ts", "record_key", encode_trade().alias("payload"), "headers")


def _matches_expected_sql(value_col: str) -> str:
    both_finite = (
        f"greatest(abs({value_col}), abs(expected_value)) < double('Infinity')"
    )
    within_tolerance = (
        f"abs({value_col} - expected_value) <= {TOLERANCE} * abs(expected_value)"
    )
    return f"({value_col} <=> expected_value OR {both_finite} AND {within_tolerance})"
