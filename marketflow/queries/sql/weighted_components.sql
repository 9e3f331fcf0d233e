-- uses: good_trades, members
SELECT index_name, seq, symbol, weight, price * weight AS component
FROM good_trades
JOIN members USING (symbol)
