-- uses: daily_closes, members
SELECT index_name, symbol, trade_date, close_price, previous_close,
       weight * (close_price - coalesce(previous_close, 0)) / divisor AS points
FROM daily_closes
JOIN members USING (symbol)
