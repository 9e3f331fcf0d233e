-- uses: daily_symbol_board
WITH ranked AS (
    SELECT day, trade_date, symbol, market_cap,
           row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, symbol)::INT AS place,
           market_cap / sum(market_cap) OVER (PARTITION BY day) AS market_share
    FROM (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day FROM daily_symbol_board)
    WHERE market_cap > 0
)
SELECT a.* EXCLUDE (day), b.place AS previous_place
FROM ranked a
LEFT JOIN ranked b ON a.symbol = b.symbol AND a.day = b.day + 1
