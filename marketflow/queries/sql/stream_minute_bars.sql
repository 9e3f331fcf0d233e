-- uses: logged_trades
SELECT symbol, timezone('UTC', date_trunc('minute', timezone('UTC', ts))) AS bar_start,
       first(price ORDER BY ts, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       count(*) AS trade_count, sum(volume)::BIGINT AS volume, sum(worth) AS worth
FROM logged_trades
WHERE volume > 0 AND price > 0
GROUP BY symbol, bar_start
