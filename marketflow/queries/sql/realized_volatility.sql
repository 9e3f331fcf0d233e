-- uses: positive_trades
WITH closes AS (
    SELECT symbol, trade_date, time_bucket(INTERVAL 5 MINUTE, utc) AS slot,
           last(price ORDER BY ts, seq) AS price
    FROM positive_trades
    GROUP BY ALL
)
SELECT symbol, trade_date, count(*) AS return_count, sqrt(sum(pow(ln(ratio), 2))) AS volatility
FROM (
    SELECT *, price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY slot) AS ratio
    FROM closes
)
WHERE ratio IS NOT NULL
GROUP BY symbol, trade_date
