-- uses: good_trades
SELECT t.seq, t.symbol, u.seq AS update_seq, shares, price * shares AS market_cap
FROM good_trades t
ASOF LEFT JOIN (
    SELECT * FROM share_updates QUALIFY seq = max(seq) OVER (PARTITION BY symbol, ts)
) u ON t.symbol = u.symbol AND t.ts >= u.ts
