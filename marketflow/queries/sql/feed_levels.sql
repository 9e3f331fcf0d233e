-- Each index's level after every member trade, once for the typed feed and once for the trade log.
-- uses: good_trades, logged_trades, members
SELECT feed, index_name, seq, ts, symbol,
       fsum(weight * price - weight * coalesce(previous, 0)) OVER so_far / divisor AS index_level
FROM (
    SELECT *, lag(price) OVER (PARTITION BY feed, symbol ORDER BY seq) AS previous
    FROM (
        SELECT 'trades' AS feed, seq, ts, symbol, price FROM good_trades
        UNION ALL
        SELECT 'trade_log', seq, ts, symbol, price FROM logged_trades
    )
)
JOIN members USING (symbol)
WINDOW so_far AS (PARTITION BY feed, index_name ORDER BY seq)
