-- uses: trade_log_ingest, trade_payloads
WITH repaired AS (
    SELECT seq, i.symbol, i.code, p.volume, p.price
    FROM trade_payloads p
    JOIN (SELECT DISTINCT seq, record_key FROM trade_log) USING (seq)
    JOIN instruments i ON i.symbol = record_key
    WHERE seq IN (SELECT seq FROM trade_log_ingest WHERE status = 'unknown_instrument')
      AND isfinite(p.price)
      AND translate(trim(p.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
          IN (upper(i.code), upper(i.symbol))
)
SELECT seq, status AS reason, if(r.symbol IS NULL, 'kept', 'repaired') AS outcome,
       r.symbol, r.code, r.volume, r.price
FROM trade_log_ingest
LEFT JOIN repaired r USING (seq)
WHERE status <> 'accepted'
