"""Queries on stored requests and replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketflow.jobs import backfill
from marketflow.jobs.submissions import route_requests, submit_trades
from marketflow.market import Market
from marketflow.operators import records, service_levels, sketches, submissions
from marketflow.plans.copies import drop_duplicate_rows
from marketflow.plans.staging import create_scratch_folder


def _load_accepted_requests(spark: SparkSession, folder: str) -> DataFrame:
    market = Market(spark, folder)
    return drop_duplicate_rows(
        submissions.extract_accepted_requests(
            market.read("trade_log"), market.instruments
        )
    )


def _load_requests_and_replies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    market = Market(spark, folder)
    return submissions.stage_requests_and_replies(
        market.read("trade_log"), market.read("reply_log")
    )


def _load_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return submissions.match_replies(*_load_requests_and_replies(spark, folder))


def stamp_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each valid trade as a request with correlation ID and reply topic headers."""
    market = Market(spark, folder)
    encoded_trades = records.encode_trade_records(
        records.with_instrument_code(market.trades, market.instruments)
    )
    return submissions.extract_requests(
        submissions.with_request_headers(encoded_trades)
    ).selectExpr(
        "seq",
        "record_key",
        "correlation_id",
        "reply_topic",
        "string(payload) AS payload_text",
    )


def acknowledge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build an acknowledgement for each valid request in the stored trade log."""
    replies = submissions.extract_replies(
        submissions.build_acknowledgements(_load_accepted_requests(spark, folder))
    )
    return replies.select("seq", "correlation_id", "reply_topic", "record_key", "body")


def repeated_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find submissions that were retried and therefore routed more than once."""
    return submissions.find_retried_submissions(_load_accepted_requests(spark, folder))


def route_by_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """Route the stored requests by company and return the totals per destination."""
    routed_requests = route_requests(
        Market(spark, folder), create_scratch_folder(spark, "routing")
    )
    return submissions.compute_destination_totals(routed_requests)


def submission_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Submit, route and acknowledge each valid trade, and return its matching reply."""
    return submit_trades(
        Market(spark, folder), create_scratch_folder(spark, "submissions")
    )


def request_reply_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each request to its first reply within the timeout, or mark it as timed out."""
    reply_seq = col("reply.seq").alias("reply_seq")
    columns = [
        "seq",
        "ts",
        *submissions.CORRELATION_KEY,
        "status",
        reply_seq,
        "latency_ms",
    ]
    return _load_request_outcomes(spark, folder).select(*columns)


def reply_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each reply as used, duplicate, untimely, foreign or missing a correlation ID."""
    return submissions.audit_replies(*_load_requests_and_replies(spark, folder))


def submission_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute request volume, timeouts and reply latency per reply topic and hour."""
    return service_levels.compute_hourly_service_levels(
        _load_request_outcomes(spark, folder)
    )


def requests_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent in-flight requests per minute."""
    return service_levels.count_requests_in_flight(
        _load_request_outcomes(spark, folder)
    )


def approx_reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail latency per reply topic, daily and overall."""
    return sketches.estimate_latency_quantiles(_load_request_outcomes(spark, folder))


def approx_distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct submission counts per reply topic."""
    return backfill.summarise_requests(
        Market(spark, folder), create_scratch_folder(spark, "sketches")
    )
