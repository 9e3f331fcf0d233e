-- uses: positive_trades
WITH moves AS (
    SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
           close_price / previous_close - 1 AS price_change,
           if(price_change > 0, 'up', 'down') AS direction
    FROM (
        SELECT symbol, trade_date, last(price ORDER BY ts, seq) AS close_price
        FROM positive_trades
        GROUP BY ALL
    )
)
SELECT trade_date, direction, (row_number() OVER ranking)::INT AS place,
       symbol, close_price, previous_close, price_change
FROM moves
WHERE price_change <> 0
WINDOW ranking AS (PARTITION BY trade_date, direction ORDER BY abs(price_change) DESC, symbol)
QUALIFY place <= 10
