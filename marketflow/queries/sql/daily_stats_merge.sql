-- uses: logged_trades
SELECT symbol, trade_date, count(*) AS trade_count, sum(volume)::BIGINT AS volume,
       sum(worth) AS worth, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, seq) AS close_price
FROM logged_trades
GROUP BY symbol, trade_date
