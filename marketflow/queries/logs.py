"""Queries that publish, ingest, compact and validate the logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from marketflow.jobs import backfill, ingest, publish, repairs
from marketflow.market import Market
from marketflow.operators import boards, quality, records
from marketflow.plans.copies import drop_duplicate_rows
from marketflow.plans.staging import create_scratch_folder


def trade_log_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the trade feed to a log and return its records with payloads as JSON strings."""
    log = publish.publish_trades(
        Market(spark, folder), create_scratch_folder(spark, "trade-log")
    )
    return log.withColumn("payload_text", col("payload").cast("string")).drop("payload")


def shares_log_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the share feed to a log and return its records with hex-encoded payloads."""
    log = publish.publish_shares(
        Market(spark, folder), create_scratch_folder(spark, "shares-log")
    )
    return log.withColumn("payload_hex", F.hex("payload")).drop("payload")


def metric_log_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all six metric logs and return the record count and final value per key."""
    log = backfill.backfill_metrics(
        Market(spark, folder), create_scratch_folder(spark, "metric-log")
    )
    grouped_by_key = records.decode_metric_log(log).groupBy("topic", "record_key")
    return grouped_by_key.agg(
        count("*").alias("records"), max_by("metric_value", "seq").alias("final_value")
    )


def trade_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw trade log, returning typed trades and rejected records with their reasons."""
    return ingest.ingest_trade_log(
        Market(spark, folder), create_scratch_folder(spark, "trades")
    )


def shares_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw shares log, classifying each record as a share count, delete or reject."""
    return ingest.ingest_shares_log(
        Market(spark, folder), create_scratch_folder(spark, "shares")
    )


def metric_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw metric logs, classifying each record as a value, delete or reject."""
    return ingest.ingest_metric_log(
        Market(spark, folder), create_scratch_folder(spark, "metrics")
    )


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the metric logs to the latest record per key and return the retained records."""
    log = backfill.compact_metric_log(
        Market(spark, folder), create_scratch_folder(spark, "compacted")
    )
    return records.decode_metric_log(log).select(
        "topic", "record_key", "seq", "ts", "metric_value"
    )


def symbol_board(spark: SparkSession, folder: str) -> DataFrame:
    """Build the instrument board from the stored metric logs, sorted by ``ordinal``."""
    market = Market(spark, folder)
    return boards.symbol_board(market.read("metric_log"), market.instruments).orderBy(
        "ordinal"
    )


def metric_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the stored traded value logs and format them as report lines."""
    values = boards.report_values(Market(spark, folder).read("metric_log"))
    return boards.format_report_lines(drop_duplicate_rows(values))


def metric_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the latest published metrics against values recomputed from the raw logs."""
    return repairs.reconcile_metrics(
        Market(spark, folder), create_scratch_folder(spark, "reconciled")
    )


def quarantine_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay rejected trade records, marking each as repaired and republished, or quarantined."""
    market = Market(spark, folder)
    output_path = create_scratch_folder(spark, "replayed")
    ingest.ingest_trade_log(market, output_path)
    return repairs.replay_quarantine(market, output_path)


def trade_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the trade log's daily redeliveries, rejects, key mismatches and late records."""
    market = Market(spark, folder)
    return quality.trade_log_health(market.read("trade_log"), market.instruments)


def metric_log_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find monotonicity violations, where a published sum or high decreased or a low increased."""
    return quality.metric_regressions(Market(spark, folder).read("metric_log"))
