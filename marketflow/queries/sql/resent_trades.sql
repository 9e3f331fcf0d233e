-- uses: good_trades
SELECT symbol, trade_date, count(*) AS trade_count, count(*) FILTER (is_resend) AS resent,
       sum(worth) FILTER (is_resend) AS resent_worth
FROM (
    SELECT *, seq > min(seq) OVER (PARTITION BY symbol, ts, volume, price) AS is_resend
    FROM good_trades
)
GROUP BY symbol, trade_date
HAVING resent > 0
