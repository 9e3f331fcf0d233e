-- uses: symbol_stats, members
SELECT index_name, symbol, weight, last_seq, last_price, last_price * weight AS component
FROM symbol_stats
JOIN members USING (symbol)
