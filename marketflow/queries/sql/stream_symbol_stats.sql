-- uses: symbol_stats
SELECT * FROM symbol_stats
