"""Explicit schemas for the input tables. Schema inference is never used.

``seq`` is a record's sequence number in its feed or topic and defines arrival order. ``ts`` is the
producer's timestamp, with millisecond precision; values may be tied or out of order. Within a log,
rows with the same ``seq`` are duplicates of one record.
"""

HEADERS = "array<struct<header_key: string, header_value: binary>>"

INSTRUMENTS = "symbol string, code string, ordinal bigint, company string, base_price double, base_shares int"
INDEX_DEFS = "index_name string, constituents array<string>, weights array<int>, base_level double"
TRADES = "seq bigint, ts timestamp, symbol string, volume int, price double"
SHARE_UPDATES = "seq bigint, ts timestamp, symbol string, shares int"

RECORDS = "seq bigint, ts timestamp, record_key string, payload binary"
TOPIC_RECORDS = (
    "seq bigint, ts timestamp, topic string, record_key string, payload binary"
)
MESSAGES = f"{TOPIC_RECORDS}, headers {HEADERS}"

TABLES = {
    "instruments": INSTRUMENTS,
    "index_defs": INDEX_DEFS,
    "trades": TRADES,
    "share_updates": SHARE_UPDATES,
    "trade_log": f"{RECORDS}, headers {HEADERS}",
    "shares_log": RECORDS,
    "metric_log": TOPIC_RECORDS,
    "reply_log": MESSAGES,
}
