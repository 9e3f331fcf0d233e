-- uses: good_trades
SELECT seq, symbol, max(price) OVER so_far AS running_high, min(price) OVER so_far AS running_low
FROM good_trades
WINDOW so_far AS (PARTITION BY symbol ORDER BY seq)
