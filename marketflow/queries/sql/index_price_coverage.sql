-- uses: good_trades, members
WITH traded AS (
    SELECT index_name, symbol, any_value(base_price * weight / base_worth) AS share,
           max(ts) AS last_ts, max(max(ts)) OVER (PARTITION BY index_name) AS clock_ts
    FROM members
    JOIN instruments USING (symbol)
    LEFT JOIN good_trades USING (symbol)
    GROUP BY index_name, symbol
)
SELECT index_name, clock_ts,
       count(*) FILTER (age IS NULL) AS members_unpriced,
       coalesce(sum(share) FILTER (age IS NULL), 0) AS unpriced_share,
       count(*) FILTER (age > 3600000) AS members_stale,
       coalesce(sum(share) FILTER (age > 3600000), 0) AS stale_share
FROM (SELECT *, epoch_ms(clock_ts) - epoch_ms(last_ts) AS age FROM traded)
GROUP BY index_name, clock_ts
