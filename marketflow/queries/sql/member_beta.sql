-- uses: hourly_returns, members
SELECT index_name, symbol, count(*) AS return_count,
       if(count(DISTINCT index_return) > 1, regr_slope(log_return, index_return), NULL) AS beta
FROM (
    SELECT *,
           ln(sum(weight * price) OVER hourly / sum(weight * previous) OVER hourly) AS index_return
    FROM hourly_returns
    JOIN members USING (symbol)
    WINDOW hourly AS (PARTITION BY index_name, hour)
)
GROUP BY index_name, symbol
HAVING count(*) >= 20
