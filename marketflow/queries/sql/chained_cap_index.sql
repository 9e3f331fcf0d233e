-- uses: positive_trades, members, closing_shares
WITH closes AS (
    SELECT symbol, trade_date, last(price ORDER BY ts, seq) AS price
    FROM positive_trades
    GROUP BY ALL
), states AS (
    SELECT index_name, base_level, trade_date, price,
           lag(price) OVER history AS previous, lag(shares) OVER history AS held
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT trade_date) FROM closes)) AS trade_date FROM members
    )
    ASOF LEFT JOIN closes USING (symbol, trade_date)
    ASOF LEFT JOIN closing_shares USING (symbol, trade_date)
    WINDOW history AS (PARTITION BY index_name, symbol ORDER BY trade_date)
), moves AS (
    SELECT index_name, base_level, trade_date,
           sum(held * price) FILTER (used) / sum(held * previous) FILTER (used) AS move,
           count(*) FILTER (used) AS members_used
    FROM (SELECT *, previous IS NOT NULL AND held > 0 AS used FROM states)
    GROUP BY ALL
)
SELECT index_name, trade_date,
       base_level * product(coalesce(move, 1)) OVER so_far AS index_level, members_used
FROM moves
WINDOW so_far AS (PARTITION BY index_name ORDER BY trade_date)
