-- uses: running_worth
SELECT symbol, count(*) AS trade_count, sum(worth) AS total_worth,
       sum(running_worth) AS compounded_worth
FROM running_worth
GROUP BY symbol
