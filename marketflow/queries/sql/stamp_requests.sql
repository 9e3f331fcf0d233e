-- uses: trade_log_publish
SELECT seq, record_key, 'client/t-raw-trades/' || seq AS correlation_id,
       topic || '-reply' AS reply_topic, payload_text
FROM trade_log_publish
