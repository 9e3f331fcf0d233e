-- uses: good_trades
SELECT seq, ts, symbol, price FROM good_trades
