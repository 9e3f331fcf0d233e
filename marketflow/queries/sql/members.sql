-- One row per index and constituent.
SELECT index_name, symbol, weight, base_level,
       count(*) OVER whole AS members_total,
       sum(base_price * weight) OVER whole AS base_worth,
       sum(base_price * weight) OVER whole / base_level AS divisor
FROM (
    SELECT index_name, base_level, unnest(constituents) AS symbol, unnest(weights) AS weight
    FROM index_defs
)
JOIN instruments USING (symbol)
WINDOW whole AS (PARTITION BY index_name)
