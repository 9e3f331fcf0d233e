"""Ingest raw logs and feeds into ``output/table``, routing rejects to ``output/quarantine``.

Each job returns the union of both tables: one row per record, with its status.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketflow.jobs.publish import quarantine_feed_trades
from marketflow.market import Market
from marketflow.operators import records, worth
from marketflow.plans.copies import drop_duplicate_rows
from marketflow.plans.parallel import run_in_parallel
from marketflow.plans.staging import scratch_scope, stage
from marketflow.sources import schemas
from marketflow.sources.logs import RECORD_KEY, TopicLog
from marketflow.sources.tables import AppendTable

_METRIC_RECORD_SCHEMA = (
    "topic string, seq bigint, ts timestamp, record_key string, status string"
)


def ingest_trade_log(market: Market, output: str) -> DataFrame:
    """Decode and validate the raw trade log into typed trades. Rejected records keep all fields."""
    decoded_df = records.decode_trade_log(market.read("trade_log"), market.instruments)
    quarantine_only_cols = {
        name: expr(f"if(status = 'accepted', NULL, {name})")
        for name in ("record_key", "headers")
    }
    table = AppendTable(market.spark, f"{output}/table", records.TRADE_COLUMNS)
    quarantine_schema = f"{schemas.TABLES['trade_log']}, status string"
    quarantine = AppendTable(market.spark, f"{output}/quarantine", quarantine_schema)
    with scratch_scope():
        deduped_df = stage(
            drop_duplicate_rows(decoded_df.withColumns(quarantine_only_cols))
        )
        run_in_parallel(
            market.spark,
            lambda: table.append_new(
                records.filter_accepted_trades(deduped_df).drop(*quarantine_only_cols)
            ),
            lambda: quarantine.append_new(
                records.filter_rejected_trade_records(deduped_df)
            ),
        )
    accepted_df = table.read().selectExpr(
        "seq", "ts", "'accepted' AS status", "code", "symbol", "volume", "price"
    )
    reject_reasons_df = quarantine.read().select("seq", "ts", "status")
    return accepted_df.unionByName(reject_reasons_df, allowMissingColumns=True)


def ingest_shares_log(market: Market, output: str) -> DataFrame:
    """Decode the raw shares log into typed counts and deletes."""
    decoded_df = records.decode_shares_log(market.read("shares_log"))
    table = AppendTable(market.spark, f"{output}/table", records.SHARE_COLUMNS)
    quarantine = AppendTable(
        market.spark, f"{output}/quarantine", records.REJECTED_SHARES_SCHEMA
    )
    run_in_parallel(
        market.spark,
        lambda: table.append_new(
            drop_duplicate_rows(records.share_updates(decoded_df))
        ),
        lambda: quarantine.append_new(
            drop_duplicate_rows(records.filter_rejected_share_records(decoded_df))
        ),
    )
    return table.read().unionByName(
        quarantine.read().drop("payload"), allowMissingColumns=True
    )


def ingest_metric_log(market: Market, output: str) -> DataFrame:
    """Decode all raw metric logs into typed values and deletes, partitioned by topic."""
    log_df = market.read("metric_log")
    malformed_df = (
        records.decode_metric_log(log_df)
        .filter("status = 'malformed'")
        .drop("metric_value")
    )
    spark = market.spark
    table = TopicLog(
        spark, f"{output}/table", f"{_METRIC_RECORD_SCHEMA}, metric_value double"
    )
    quarantine = AppendTable(
        spark, f"{output}/quarantine", f"{_METRIC_RECORD_SCHEMA}, payload binary"
    )
    run_in_parallel(
        spark,
        lambda: table.append_new(
            drop_duplicate_rows(records.extract_metric_updates(log_df)), RECORD_KEY
        ),
        lambda: quarantine.append_new(drop_duplicate_rows(malformed_df), RECORD_KEY),
    )
    return table.read().unionByName(
        quarantine.read().drop("payload"), allowMissingColumns=True
    )


def ingest_trade_feed(market: Market, output: str) -> DataFrame:
    """Validate the typed trade feed and add the traded value (``worth``) to each valid trade."""
    table = AppendTable(
        market.spark, f"{output}/table", f"{schemas.TRADES}, worth double"
    )
    _, rejected_df = run_in_parallel(
        market.spark,
        lambda: table.append_new(worth.with_worth(market.trades)),
        lambda: quarantine_feed_trades(market, output),
    )
    reject_reasons_df = rejected_df.select("seq", "ts", "symbol", "reject_reason")
    return reject_reasons_df.unionByName(
        table.read().drop("volume"), allowMissingColumns=True
    )
