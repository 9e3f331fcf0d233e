-- uses: good_trades, price_texts
SELECT seq, symbol AS record_key, 'client/t-raw-trades/' || seq AS correlation_id,
       't-raw-trades-reply' AS reply_topic,
       printf('Submitted: Trade{symbol=%s, volume=%d, price=%s}', code, volume, price_text) AS body
FROM good_trades
JOIN instruments USING (symbol)
JOIN price_texts USING (price)
