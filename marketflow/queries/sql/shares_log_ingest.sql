SELECT seq, ts, record_key AS symbol,
       CASE WHEN record_key IS NULL OR octet_length(payload) <> 4 THEN 'malformed'
            WHEN payload IS NULL THEN 'delete' ELSE 'count' END AS status,
       CASE WHEN status = 'count' THEN payload::BIT::INT END AS shares
FROM (SELECT DISTINCT * FROM shares_log)
