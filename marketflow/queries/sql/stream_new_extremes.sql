-- uses: logged_trades
SELECT seq, symbol, if(price > high, 'high', 'low') AS kind, price,
       if(price > high, high, low) AS previous_extreme
FROM (
    SELECT *, max(price) OVER earlier AS high, min(price) OVER earlier AS low
    FROM logged_trades
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
WHERE price > high OR price < low
