-- uses: positive_trades
SELECT *,
       CASE WHEN abs(from_base) <= 0.12 THEN 'previous'
            WHEN abs(from_previous) > 0.12 THEN 'both' ELSE 'base' END AS breach
FROM (
    SELECT seq, symbol, price, price / base_price - 1 AS from_base,
           price / lag(price) OVER (PARTITION BY symbol ORDER BY seq) - 1 AS from_previous
    FROM positive_trades
    JOIN instruments USING (symbol)
)
WHERE abs(from_base) > 0.12 OR abs(from_previous) > 0.12
