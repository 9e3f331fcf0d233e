-- uses: trade_log_ingest
SELECT timezone('UTC', ts)::DATE AS log_date,
       count(*) AS records,
       sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'unknown_instrument') AS unknown_instrument,
       count(*) FILTER (status = 'not_finite') AS not_finite,
       count(*) FILTER (status = 'accepted' AND record_key IS DISTINCT FROM symbol) AS wrong_key,
       count(*) FILTER (lateness > 60000) AS late,
       max(lateness) AS max_lateness_ms
FROM (
    SELECT *, max(epoch_ms(ts)) OVER (ORDER BY seq) - epoch_ms(ts) AS lateness
    FROM trade_log_ingest
    JOIN (SELECT seq, record_key, count(*) AS copies FROM trade_log GROUP BY ALL) USING (seq)
)
GROUP BY log_date
