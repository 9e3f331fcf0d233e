-- uses: good_trades, closing_shares
SELECT board.*, shares, last_price * shares AS market_cap
FROM (
    SELECT d.trade_date, symbol, sum(worth) AS worth,
           max(price) AS high_price, min(price) AS low_price,
           arg_max(price, (ts, seq)) AS last_price, max(t.trade_date) AS last_trade_date
    FROM (SELECT DISTINCT trade_date FROM good_trades) d
    JOIN good_trades t ON t.trade_date <= d.trade_date
    GROUP BY d.trade_date, symbol
) board
ASOF LEFT JOIN closing_shares USING (symbol, trade_date)
