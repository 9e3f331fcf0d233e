-- uses: logged_trades, members
SELECT index_name, sum(price * weight) / divisor AS index_level, count(*) AS members_priced,
       members_total, max(seq) AS last_seq
FROM (SELECT * FROM logged_trades QUALIFY seq = max(seq) OVER (PARTITION BY symbol))
JOIN members USING (symbol)
GROUP BY index_name, divisor, members_total
