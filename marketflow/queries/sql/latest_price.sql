-- uses: symbol_stats
SELECT symbol, last_seq, last_price FROM symbol_stats
