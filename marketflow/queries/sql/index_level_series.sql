-- uses: good_trades, members
SELECT index_name, seq, symbol,
       fsum(weight * price - weight * coalesce(previous, 0)) OVER so_far / divisor AS index_level,
       count(*) FILTER (previous IS NULL) OVER so_far AS members_priced
FROM (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY seq) AS previous FROM good_trades)
JOIN members USING (symbol)
WINDOW so_far AS (PARTITION BY index_name ORDER BY seq)
