-- uses: good_trades
SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close
FROM (
    SELECT symbol, trade_date, last(price ORDER BY ts, seq) AS close_price
    FROM good_trades
    GROUP BY ALL
)
