-- uses: requests, logged_trades, price_texts
SELECT seq, correlation_id, reply_topic, record_key,
       regexp_replace(company, '[^A-Za-z0-9._-]', '_', 'g') AS destination,
       printf('Submitted: Trade{symbol=%s, volume=%d, price=%s}', code, volume, price_text) AS body
FROM requests
JOIN logged_trades USING (seq)
JOIN instruments USING (symbol, code)
JOIN price_texts USING (price)
