-- uses: symbol_stats
SELECT symbol, worth FROM symbol_stats
