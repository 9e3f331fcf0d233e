-- uses: logged_trades
SELECT seq, trade_date, ts, code, symbol, volume, price FROM logged_trades
