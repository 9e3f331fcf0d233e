SELECT seq,
       CASE WHEN a.symbol IS NOT NULL THEN 'ticker'
            WHEN b.symbol IS NOT NULL THEN 'code' ELSE 'none' END AS matched_by,
       coalesce(a.symbol, b.symbol) AS symbol,
       coalesce(a.code, b.code) AS code,
       coalesce(a.company, b.company) AS company
FROM trades t
LEFT JOIN instruments a ON a.symbol = t.symbol
LEFT JOIN instruments b ON b.code = t.symbol
