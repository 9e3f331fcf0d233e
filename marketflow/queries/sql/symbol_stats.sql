-- uses: good_trades
SELECT symbol, count(*) AS trade_count, sum(worth) AS worth,
       max(price) AS high_price, min(price) AS low_price,
       arg_max(price, seq) AS last_price, max(seq) AS last_seq
FROM good_trades
GROUP BY symbol
