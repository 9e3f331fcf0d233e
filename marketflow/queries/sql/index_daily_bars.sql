-- uses: index_level_series
SELECT index_name, clock_date AS trade_date,
       arg_min(index_level, seq) AS open_level, max(index_level) AS high_level,
       min(index_level) AS low_level, arg_max(index_level, seq) AS close_level, count(*) AS updates
FROM (
    SELECT *, max(trade_date) OVER (PARTITION BY index_name ORDER BY seq) AS clock_date
    FROM index_level_series
    JOIN good_trades USING (seq, symbol)
)
GROUP BY index_name, clock_date
