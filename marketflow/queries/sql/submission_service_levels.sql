-- uses: request_reply_match
SELECT reply_topic, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
       count(*) AS requests, count(*) FILTER (status = 'timed_out') AS timed_out,
       avg(latency_ms) AS mean_latency_ms,
       list(latency_ms ORDER BY latency_ms)[(95 * count(latency_ms) + 99) // 100] AS p95_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM request_reply_match
GROUP BY reply_topic, hour_start
