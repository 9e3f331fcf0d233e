-- uses: symbol_stats, latest_shares
SELECT symbol, last_seq AS trade_seq, last_price, seq AS shares_seq, shares,
       last_price * shares AS market_cap
FROM symbol_stats
JOIN latest_shares USING (symbol)
