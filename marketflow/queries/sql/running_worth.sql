-- uses: good_trades
SELECT seq, symbol, worth, sum(worth) OVER (PARTITION BY symbol ORDER BY seq) AS running_worth
FROM good_trades
