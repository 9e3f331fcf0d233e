-- uses: symbol_stats, latest_shares
SELECT symbol, code, ordinal, worth, high_price, low_price, last_price * shares AS market_cap
FROM symbol_stats
JOIN instruments USING (symbol)
LEFT JOIN latest_shares USING (symbol)
