-- Every price of the feed and the trade log as it is written in payloads and replies.
-- uses: good_trades, logged_trades
SELECT price,
       CASE WHEN price = 0 OR (abs(price) >= 0.001 AND abs(price) < 1e7) THEN price::VARCHAR
            ELSE if(price < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                 || 'E' || split_part(printf('%.15e', price), 'e', 2)::INT
       END AS price_text
FROM (
    SELECT price, trim(replace(split_part(abs(price)::VARCHAR, 'e', 1), '.', ''), '0') AS digits
    FROM (SELECT price FROM good_trades UNION SELECT price FROM logged_trades)
)
