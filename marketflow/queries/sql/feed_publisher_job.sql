-- uses: trade_log_publish, shares_log_publish
SELECT topic, seq, ts, record_key, hex(encode(payload_text)) AS payload_hex FROM trade_log_publish
UNION ALL
SELECT topic, seq, ts, record_key, payload_hex FROM shares_log_publish
