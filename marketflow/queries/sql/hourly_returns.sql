-- uses: positive_trades
WITH closes AS (
    SELECT symbol, date_trunc('hour', utc) AS hour, last(price ORDER BY ts, seq) AS price
    FROM positive_trades
    GROUP BY ALL
)
SELECT a.symbol, a.hour, a.price, b.price AS previous, ln(a.price / b.price) AS log_return
FROM closes a
JOIN closes b ON a.symbol = b.symbol AND a.hour = b.hour + INTERVAL 1 HOUR
