WITH records AS (
    SELECT 'trade_log' AS source_log, 't-raw-trades' AS topic, * FROM trade_log
    UNION BY NAME
    SELECT 'shares_log' AS source_log, 't-outstanding-shares' AS topic, * FROM shares_log
    UNION BY NAME
    SELECT 'metric_log' AS source_log, * FROM metric_log
    UNION BY NAME
    SELECT 'reply_log' AS source_log, * FROM reply_log
)
SELECT source_log, topic, seq, ts, record_key, hex(payload) AS payload_hex,
       coalesce(array_to_string([
           coalesce(h.header_key, 'null') || '=' || coalesce(decode(h.header_value), 'null')
           FOR h IN headers
       ], ';'), '') AS headers_text,
       row_number() OVER (PARTITION BY source_log, topic, record_key ORDER BY seq) AS key_position
FROM records
