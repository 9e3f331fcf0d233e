-- uses: symbol_stats, latest_shares
SELECT symbol, last_price, shares, last_price * shares AS market_cap
FROM symbol_stats
JOIN latest_shares USING (symbol)
