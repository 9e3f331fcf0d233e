-- uses: good_trades, price_texts
SELECT seq, ts, 't-raw-trades' AS topic, symbol AS record_key,
       printf('{"symbol":"%s","volume":%d,"price":%s}', code, volume, price_text) AS payload_text
FROM good_trades
JOIN instruments USING (symbol)
JOIN price_texts USING (price)
