-- uses: good_trades, members
SELECT seq, ts, symbol, volume, price, weight, price * weight AS component
FROM good_trades
JOIN members USING (symbol)
WHERE index_name = 'leaders-12'
