-- uses: symbol_stats
SELECT symbol, high_price FROM symbol_stats
