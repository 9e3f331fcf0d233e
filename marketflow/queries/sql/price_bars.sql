-- uses: positive_trades
SELECT symbol, bar_size, timezone('UTC', date_trunc(bar_size, utc)) AS bar_start,
       first(price ORDER BY ts, seq) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY ts, seq) AS close_price,
       count(*) AS trade_count, sum(volume)::BIGINT AS volume, sum(worth) / sum(volume) AS vwap
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS bar_size FROM positive_trades)
GROUP BY symbol, bar_size, bar_start
