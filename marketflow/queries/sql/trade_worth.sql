-- uses: good_trades
SELECT seq, symbol, worth FROM good_trades
