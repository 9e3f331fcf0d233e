-- uses: positive_trades
SELECT timezone('UTC', opening) AS window_start,
       row_number() OVER (PARTITION BY opening ORDER BY worth DESC, symbol)::INT AS place,
       symbol, worth, trade_count
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, utc) - to_minutes(back) AS opening, symbol,
           sum(worth) AS worth, count(*) AS trade_count
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM positive_trades)
    GROUP BY opening, symbol
)
QUALIFY place <= 5
