-- uses: logged_trades, shares_log_ingest
WITH stats AS (
    SELECT symbol, sum(worth) AS worth, max(price) AS high, min(price) AS low,
           arg_max(price, seq) AS price
    FROM logged_trades
    GROUP BY symbol
), counts AS (
    SELECT symbol, last(shares ORDER BY seq) AS shares
    FROM shares_log_ingest
    WHERE status <> 'malformed'
    GROUP BY symbol
)
SELECT 't-sum-trade-worth' AS topic, symbol AS record_key, worth AS metric_value FROM stats
UNION ALL
SELECT 't-max-symbol-price', symbol, high FROM stats
UNION ALL
SELECT 't-min-symbol-price', symbol, low FROM stats
UNION ALL
SELECT 't-symbol-market-cap', symbol, price * shares
FROM stats
JOIN counts USING (symbol)
WHERE shares IS NOT NULL
UNION ALL
SELECT 't-total-sum-trade-worth', 'TOTAL', sum(worth) FROM stats HAVING count(*) > 0
