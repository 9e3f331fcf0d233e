-- uses: good_trades
WITH gaps AS (
    SELECT *, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY symbol ORDER BY ts) AS gap
    FROM good_trades
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS trade_count,
       sum(volume)::BIGINT AS volume
FROM (
    SELECT *, count(*) FILTER (gap > 60000) OVER (PARTITION BY symbol ORDER BY ts) AS burst
    FROM gaps
)
GROUP BY symbol, burst
