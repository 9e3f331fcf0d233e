-- uses: metric_log_ingest
SELECT topic, record_key, seq, ts, metric_value
FROM metric_log_ingest
WHERE status <> 'malformed'
QUALIFY seq = max(seq) OVER (PARTITION BY topic, record_key)
