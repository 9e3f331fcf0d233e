-- uses: symbol_stats, members
SELECT index_name, sum(last_price * weight) / divisor AS index_level,
       count(*) AS members_priced, members_total
FROM symbol_stats
JOIN members USING (symbol)
GROUP BY index_name, divisor, members_total
