SELECT seq, ts, symbol, reject_reason,
       if(reject_reason IS NULL, t.price, NULL) AS price,
       if(reject_reason IS NULL, t.price * volume, NULL) AS worth
FROM (
    SELECT *,
           CASE WHEN volume IS NULL OR price IS NULL THEN 'malformed'
                WHEN code IS NULL THEN 'unknown_instrument'
                WHEN NOT isfinite(price) THEN 'not_finite' END AS reject_reason
    FROM trades
    LEFT JOIN instruments USING (symbol)
) t
