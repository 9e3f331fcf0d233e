-- uses: good_trades
SELECT * FROM good_trades WHERE volume > 0 AND price > 0
