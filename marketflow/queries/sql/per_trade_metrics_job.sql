-- uses: logged_trades
SELECT seq, symbol, running_worth, running_high, running_low,
       sum(running_worth) OVER (ORDER BY seq) AS compounded_worth,
       sum(worth) OVER (ORDER BY seq) AS total_worth
FROM (
    SELECT seq, symbol, worth, sum(worth) OVER own AS running_worth,
           max(price) OVER own AS running_high, min(price) OVER own AS running_low
    FROM logged_trades
    WINDOW own AS (PARTITION BY symbol ORDER BY seq)
)
