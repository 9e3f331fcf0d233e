WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY seq)
           - row_number() OVER (PARTITION BY symbol, shares ORDER BY seq) AS run
    FROM share_updates
    WHERE symbol IS NOT NULL
), runs AS (
    SELECT symbol, shares, min(seq) AS from_seq, arg_min(ts, seq) AS from_ts, count(*) AS updates
    FROM numbered
    GROUP BY symbol, shares, run
)
SELECT symbol, from_seq, from_ts,
       lead(from_seq) OVER history AS to_seq, lead(from_ts) OVER history AS to_ts, shares, updates
FROM runs
WINDOW history AS (PARTITION BY symbol ORDER BY from_seq)
QUALIFY shares IS NOT NULL
