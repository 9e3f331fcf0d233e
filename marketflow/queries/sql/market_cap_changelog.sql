-- uses: good_trades
WITH both_feeds AS (
    SELECT *, max(ts) OVER (PARTITION BY symbol, side ORDER BY seq) AS clock_ts
    FROM (
        SELECT 'trade' AS side, seq, ts, symbol, price, NULL AS held FROM good_trades
        UNION ALL
        SELECT 'shares', seq, ts, symbol, NULL, [shares] FROM share_updates
    )
), replayed AS (
    SELECT *,
           last_value(price IGNORE NULLS) OVER so_far AS price_now,
           (last_value(held IGNORE NULLS) OVER so_far)[1] AS shares_now,
           (lag(held IGNORE NULLS) OVER so_far)[1] AS shares_before
    FROM both_feeds
    WINDOW so_far AS (PARTITION BY symbol ORDER BY clock_ts, side, seq)
)
SELECT side, seq, symbol, clock_ts, price_now * shares_now AS market_cap
FROM replayed
WHERE price_now IS NOT NULL
  AND (shares_now IS NOT NULL OR (side = 'shares' AND shares_before IS NOT NULL))
