"""Repair jobs that reconcile published metrics and replay quarantined trades."""

from pyspark.sql import DataFrame

from marketflow.market import Market
from marketflow.operators import (
    capitalisation,
    metrics,
    records,
    repairs,
    validation,
    worth,
)
from marketflow.plans.copies import drop_duplicate_rows
from marketflow.plans.staging import scratch_scope, stage
from marketflow.sources import schemas
from marketflow.sources.logs import TopicLog
from marketflow.sources.tables import AppendTable, VersionedTable

_REPORT_SCHEMA = "topic string, record_key string, expected_value double, published_value double, verdict string"


def reconcile_metrics(market: Market, output: str) -> DataFrame:
    """Reconcile the latest published metrics against the raw logs and write corrections.

    The report is written to ``output/report``. ``output/corrections`` holds the records that
    resolve every mismatch when appended to the metric log. A rerun adds records only for
    mismatches that existing corrections do not cover.
    """
    spark = market.spark
    instruments_df = market.instruments
    metric_log_df = market.read("metric_log")
    payloads_df = market.read("trade_log").select("seq", "payload")
    trades_df = records.decode_trade_log(payloads_df, instruments_df)
    updates_df = records.share_updates(
        records.decode_shares_log(market.read("shares_log"))
    )
    expected_df = metrics.current_metrics(
        worth.symbol_stats(
            drop_duplicate_rows(records.filter_accepted_trades(trades_df))
        ),
        capitalisation.latest_updates(validation.listed(updates_df, instruments_df)),
    )
    report_table = VersionedTable(spark, f"{output}/report", _REPORT_SCHEMA)
    report_table.replace(repairs.reconciliation(expected_df, metric_log_df))

    corrections_log = TopicLog(spark, f"{output}/corrections")
    corrections_log.append_next(
        repairs.build_corrections(
            report_table.read(), metric_log_df, corrections_log.read()
        )
    )
    return report_table.read()


def replay_quarantine(market: Market, output: str, quarantine: str = "") -> DataFrame:
    """Republish quarantined trades whose instrument code can be repaired, and retain the rest.

    ``quarantine`` is the directory written by ``ingest-trade-log``, by default
    ``output/quarantine``. Repaired trades are appended to the trade log ``output/repaired`` exactly
    once across reruns. ``output/kept`` holds the rest, with their reject reason and raw payload.
    """
    spark = market.spark
    instruments_df = market.instruments
    trade_log_schema = schemas.TABLES["trade_log"]
    reader = spark.read.schema(f"{trade_log_schema}, status string")
    quarantine_df = reader.parquet(quarantine or f"{output}/quarantine")
    rejected_df = quarantine_df.withColumnRenamed("status", "reason").drop("batch")
    repaired_table = AppendTable(spark, f"{output}/repaired", trade_log_schema)
    unrepaired_table = VersionedTable(
        spark, f"{output}/kept", f"{trade_log_schema}, reason string"
    )
    with scratch_scope():
        deduped_df = stage(drop_duplicate_rows(rejected_df))
        repaired_table.append_new(
            repairs.repair_instrument_codes(deduped_df, instruments_df)
        )
        unrepaired_table.replace(
            deduped_df.join(repaired_table.read(), "seq", "left_anti")
        )

    republished_df = records.decode_trade_log(
        repaired_table.read(), instruments_df
    ).selectExpr(
        "seq",
        "'unknown_instrument' AS reason",
        "'repaired' AS outcome",
        "symbol",
        "code",
        "volume",
        "price",
    )
    unrepaired_df = unrepaired_table.read().selectExpr(
        "seq", "reason", "'kept' AS outcome"
    )
    return republished_df.unionByName(unrepaired_df, allowMissingColumns=True)
