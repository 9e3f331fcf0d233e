-- The excess is spread over the uncapped members again and again, until none is above the cap.
-- uses: positive_trades, members
WITH RECURSIVE raw AS (
    SELECT index_name, symbol, weight,
           weight * price / sum(weight * price) OVER whole AS raw_share,
           greatest(0.1, 2 / count(*) OVER whole) AS cap
    FROM (SELECT symbol, arg_max(price, seq) AS price FROM positive_trades GROUP BY symbol)
    JOIN members USING (symbol)
    WINDOW whole AS (PARTITION BY index_name)
), spread AS (
    SELECT DISTINCT index_name, 1::DOUBLE AS factor FROM raw
    UNION ALL
    SELECT index_name,
           (1 - sum(if(factor * raw_share > cap, cap, 0)))
           / sum(if(factor * raw_share > cap, 0, raw_share)) AS next_factor
    FROM spread
    JOIN raw USING (index_name)
    GROUP BY index_name, factor
    HAVING next_factor > factor * (1 + 1e-13)
)
SELECT index_name, symbol, raw_share, least(cap, factor * raw_share) AS capped_share,
       weight * capped_share / raw_share AS new_weight
FROM raw
JOIN (SELECT index_name, max(factor) AS factor FROM spread GROUP BY index_name) USING (index_name)
