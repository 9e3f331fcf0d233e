-- uses: request_reply_match
WITH spans AS (
    SELECT epoch_ms(ts) AS opened, opened + coalesce(latency_ms, 60000) AS closed,
           epoch_ms(date_trunc('minute', timezone('UTC', ts))) AS minute
    FROM request_reply_match
), instants AS (
    SELECT instant, sum(change = 1) AS started, sum(sum(change)) OVER (ORDER BY instant) AS waiting
    FROM (
        SELECT unnest([opened, closed, minute]) AS instant, unnest([1, -1, 0]) AS change FROM spans
    )
    GROUP BY instant
)
SELECT timezone('UTC', date_trunc('minute', epoch_ms(instant))) AS minute_start,
       sum(started)::BIGINT AS started, max(waiting)::BIGINT AS peak_open
FROM instants
GROUP BY minute_start
HAVING sum(started) > 0
