-- uses: symbol_stats
SELECT symbol, low_price FROM symbol_stats
