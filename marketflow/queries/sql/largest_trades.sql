-- uses: positive_trades
SELECT symbol, trade_date,
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY worth DESC, seq)::INT AS place,
       seq, volume, price, worth
FROM positive_trades
QUALIFY place <= 5
