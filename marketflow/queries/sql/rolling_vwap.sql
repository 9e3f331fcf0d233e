-- uses: positive_trades
SELECT seq, symbol, price, count(*) OVER recent AS window_trades,
       (sum(volume) OVER recent)::BIGINT AS window_volume,
       sum(worth) OVER recent / window_volume AS vwap
FROM positive_trades
WINDOW recent AS (PARTITION BY symbol ORDER BY epoch_ms(ts) RANGE 300000 PRECEDING)
