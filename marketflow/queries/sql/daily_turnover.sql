-- uses: positive_trades, closing_shares
SELECT symbol, trade_date, volume, worth / sum(worth) OVER (PARTITION BY trade_date) AS worth_share,
       shares, if(shares > 0, volume / shares, NULL) AS turnover
FROM (
    SELECT symbol, trade_date, sum(volume)::BIGINT AS volume, sum(worth) AS worth
    FROM positive_trades
    GROUP BY ALL
)
ASOF LEFT JOIN closing_shares USING (symbol, trade_date)
