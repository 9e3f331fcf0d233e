"""Encode typed rows as log records and decode them, for both batch and streaming DataFrames.

Decoders preserve a record's other columns and add a ``status``. They retain ``payload`` only for
rejected records, so those can be quarantined, and they do not deduplicate redelivered records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from marketflow import topics
from marketflow.functions import binary
from marketflow.functions.trade_json import decode_trade, encode_trade
from marketflow.operators.validation import FINITE_PRICE
from marketflow.plans.lookup import lookup_join

TRADE_COLUMNS = (
    "seq bigint, ts timestamp, code string, symbol string, volume int, price double"
)
DECODED_TRADES_SCHEMA = f"{TRADE_COLUMNS}, status string, payload binary"
REJECTED_TRADES_SCHEMA = "seq bigint, ts timestamp, status string, payload binary"

SHARE_COLUMNS = "seq bigint, ts timestamp, symbol string, status string, shares int"
DECODED_SHARES_SCHEMA = f"{SHARE_COLUMNS}, payload binary"
REJECTED_SHARES_SCHEMA = (
    "seq bigint, ts timestamp, symbol string, status string, payload binary"
)


def with_instrument_code(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``code``, the instrument identifier used in trade payloads."""
    return lookup_join(trades, instruments.select("symbol", "code"), "symbol")


def encode_trade_records(trades: DataFrame, topic: str = topics.TRADES) -> DataFrame:
    """Encode trades as JSON records keyed by ticker, with the instrument code in the payload.

    ``trades`` must have the ``code`` column added by :func:`with_instrument_code`.
    """
    return trades.select(
        "seq",
        "ts",
        lit(topic).alias("topic"),
        col("symbol").alias("record_key"),
        encode_trade().alias("payload"),
    )


def encode_share_records(updates: DataFrame, topic: str = topics.SHARES) -> DataFrame:
    """Encode share counts as four-byte records keyed by ticker; a delete has a null payload."""
    return updates.select(
        "seq",
        "ts",
        lit(topic).alias("topic"),
        col("symbol").alias("record_key"),
        binary.encode_int32("shares").alias("payload"),
    )


def encode_metric_records(metrics: DataFrame) -> DataFrame:
    """Encode each ``metric_value`` as an eight-byte record; a null value becomes a tombstone."""
    payload = binary.encode_float64("metric_value").alias("payload")
    return metrics.select("seq", "ts", "topic", "record_key", payload)


def decode_trade_log(log: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add ``code, symbol, volume, price``, which are null unless the status is ``accepted``.

    The other statuses are ``malformed``, ``unknown_instrument`` and ``not_finite``. The instrument
    is looked up by the code in the payload; the record key is ignored.
    """
    enriched = lookup_join(
        decode_trade(log), instruments.select("code", "symbol"), "code", "left"
    )
    status = expr(f"""
        CASE WHEN NOT well_formed THEN 'malformed'
             WHEN symbol IS NULL THEN 'unknown_instrument'
             WHEN NOT {FINITE_PRICE} THEN 'not_finite'
             ELSE 'accepted' END""")
    columns = {
        name: expr(f"if(status = 'accepted', {name}, NULL)")
        for name in ("code", "symbol", "volume", "price")
    }
    columns["payload"] = expr("if(status = 'accepted', NULL, payload)")
    return (
        enriched.withColumn("status", status).withColumns(columns).drop("well_formed")
    )


def filter_accepted_trades(decoded: DataFrame) -> DataFrame:
    """Return the accepted records of a decoded trade log as typed trades."""
    return decoded.filter("status = 'accepted'").drop("status", "payload")


def filter_rejected_trade_records(decoded: DataFrame) -> DataFrame:
    """Return the rejected records of a decoded trade log, with their reason and raw payload."""
    return decoded.filter("status != 'accepted'").drop(
        "code", "symbol", "volume", "price"
    )


def decode_shares_log(log: DataFrame) -> DataFrame:
    """Add ``symbol`` and ``shares``. The status is ``count``, ``delete`` or ``malformed``."""
    shares = when(expr("status = 'count'"), binary.decode_int32("payload"))
    decoded = _with_payload_status(log, 4, "count").withColumn("shares", shares)
    return _clear_valid_payloads(decoded).withColumnRenamed("record_key", "symbol")


def share_updates(decoded: DataFrame) -> DataFrame:
    """Return the share counts and deletes from a decoded shares log."""
    return decoded.filter("status != 'malformed'").select(
        "seq", "ts", "symbol", "status", "shares"
    )


def filter_rejected_share_records(decoded: DataFrame) -> DataFrame:
    """Return the malformed records of a decoded shares log, with their raw payload."""
    return decoded.filter("status = 'malformed'").select(
        "seq", "ts", "symbol", "status", "payload"
    )


def decode_metric_log(log: DataFrame) -> DataFrame:
    """Add ``metric_value``. The status is ``value``, ``delete`` or ``malformed``."""
    bits = when(isnotnull("record_key"), binary.payload_bits("payload"))
    decoded = _with_payload_status(log, 8, "value").withColumn("_bits", bits)
    with_value = decoded.withColumn(
        "metric_value", binary.float64_from_bits("_bits")
    ).drop("_bits")
    return _clear_valid_payloads(with_value)


def extract_metric_updates(log: DataFrame) -> DataFrame:
    """Return the values and deletes from a raw metric log, skipping malformed records."""
    return decode_metric_log(log).filter("status != 'malformed'").drop("payload")


def _with_payload_status(
    log: DataFrame, expected_length: int, valid_status: str
) -> DataFrame:
    status = expr(f"""
        CASE WHEN record_key IS NULL OR length(payload) != {expected_length} THEN 'malformed'
             WHEN payload IS NULL THEN 'delete'
             ELSE '{valid_status}' END""")
    return log.withColumn("status", status)


def _clear_valid_payloads(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn(
        "payload", expr("if(status = 'malformed', payload, NULL)")
    )
