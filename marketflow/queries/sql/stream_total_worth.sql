-- uses: logged_trades
SELECT 'TOTAL' AS record_key, count(*) AS trade_count, sum(worth) AS total_worth,
       sum(so_far) AS compounded_worth
FROM (SELECT worth, sum(worth) OVER (PARTITION BY symbol ORDER BY seq) AS so_far FROM logged_trades)
HAVING count(*) > 0
