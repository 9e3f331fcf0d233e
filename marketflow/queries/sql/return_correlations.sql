-- uses: hourly_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_hours,
       CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
            THEN corr(a.log_return, b.log_return) END AS correlation
FROM hourly_returns a
JOIN hourly_returns b ON a.hour = b.hour AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 20
