-- uses: metric_log_ingest
SELECT topic, seq, record_key, metric_value,
       lag(seq) OVER history AS previous_seq,
       lag(metric_value) OVER history AS previous_value,
       ts < lag(ts) OVER history AS older_ts
FROM metric_log_ingest
WHERE isfinite(metric_value)
WINDOW history AS (PARTITION BY topic, record_key ORDER BY seq)
QUALIFY (topic = 't-min-symbol-price' AND metric_value > previous_value)
     OR (topic IN ('t-sum-trade-worth', 't-total-sum-trade-worth', 't-max-symbol-price')
         AND metric_value < previous_value)
