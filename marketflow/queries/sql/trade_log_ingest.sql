-- uses: trade_payloads
SELECT seq, ts,
       CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
            WHEN i.symbol IS NULL THEN 'unknown_instrument'
            WHEN NOT isfinite(t.price) THEN 'not_finite' ELSE 'accepted' END AS status,
       if(status = 'accepted', i.code, NULL) AS code,
       if(status = 'accepted', i.symbol, NULL) AS symbol,
       if(status = 'accepted', t.volume, NULL) AS volume,
       if(status = 'accepted', t.price, NULL) AS price
FROM trade_payloads t
LEFT JOIN instruments i ON i.code = t.code
